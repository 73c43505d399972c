"""Reads the files of a landing folder, with every line's number in its file.

Files lie under ``<root>/<entity>/dt=<day>/``. Spark splits large ones between
tasks, and a task knows only where its split starts. So lines are first stored
in the order in which they were read; a line's number is its place within its
split, after all lines of the splits before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storehouse.sources.landing import LANDED_ENTITIES, landed_records
from storehouse.sources.warehouse import Warehouse

_FILE = ["entity", "dt", "file_path"]


def read_landing_lines(spark: SparkSession, root: str, staging: str) -> DataFrame:
    """All lines under ``root``: ``entity``, ``dt``, ``file_path`` (below ``root``), ``line_no`` (from 1) and ``line``.

    Only a line feed ends a line; blank lines count. Files that lie elsewhere
    than in an entity's day folder are not read. ``staging`` is a new folder for
    the raw lines. The result has the columns of stored landing lines, so every
    reader of those takes it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    path = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/")
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substring(name, F.instr(name, f"{path}/") + len(path) + 1, F.length(name))
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
             .select(below.alias("file_path"), F.col("_metadata.file_block_start").alias("split"),
                     F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))
    lines.write.parquet(staging)
    lines = spark.read.parquet(staging)

    before = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
              .withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0))).drop("lines"))
    day = r"^([^/]+)/dt=(\d{4}-\d{2}-\d{2})/."
    return lines.join(splits, ["file_path", "split"]).where(F.col("file_path").rlike(day)).select(
        F.regexp_extract("file_path", day, 1).alias("entity"), F.regexp_extract("file_path", day, 2).cast("date").alias("dt"), "file_path",
        (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def deliver_landing(wh: Warehouse, landing_lines: DataFrame) -> DataFrame:
    """Store what has landed: typed rows in the bronze layer, unreadable lines in the quarantine.

    All four entities are replaced by what the lines hold; one bad line affects
    no other. Returns one row per file with the number of records in readable
    lines (``records_read``) and the numbers of the others (``rejected_lines``).
    """
    counts = [landing_lines.select(*_FILE, F.lit(0).alias("records"), F.lit(None).cast("long").alias("rejected"))]
    for entity in LANDED_ENTITIES:
        landed = wh.write(landed_records(landing_lines, entity), "landed", entity)
        wh.write(landed.where(~F.col("malformed")).select(F.inline("records")), "bronze", entity.removesuffix("_api"))
        wh.write(landed.where("malformed").select(*_FILE, "line_no", "line"), "quarantine", entity)
        counts.append(landed.select(*_FILE, F.coalesce(F.size("records"), F.lit(0)).alias("records"),
                                    F.when(F.col("malformed"), F.col("line_no")).alias("rejected")))
    return reduce(DataFrame.unionByName, counts).groupBy(*_FILE).agg(
        F.sum("records").alias("records_read"), F.sort_array(F.collect_list("rejected")).alias("rejected_lines"))
