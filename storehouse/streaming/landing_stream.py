"""Continuous load of landed order and order-line files into bronze.

The stream reads landing files (rows of entity, dt, file_path, line_no, line)
as they appear in a folder. Each micro-batch parses its lines with the same
typed reader as the batch jobs, appends well-formed rows to the bronze table
of their entity and malformed lines to the quarantine. Progress lives in the
stream's checkpoint. Every batch writes into a folder named by its batch id
with overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it: a stop and restart loses and repeats no file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storehouse.sources.landing import parse_lines
from storehouse.sources.schemas import ENTITY_SCHEMAS

def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


LANDING_FILE_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("dt", T.DateType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STREAM_ENTITIES = ("orders", "order_items")


def _write_batch(batch: DataFrame, batch_id: int, bronze_root: str) -> None:
    tasks = batch.sparkSession.sparkContext.defaultParallelism
    for entity in STREAM_ENTITIES:
        # A batch has few files, so its lines are dealt out to all cores. Each is parsed once for both tables.
        lines = batch.where(F.col("entity") == entity).repartition(tasks)
        parsed = parse_lines(lines, ENTITY_SCHEMAS[entity]).withColumn("line", F.when(F.col("_malformed"), F.col("line"))).persist()
        good = parsed.where(~F.col("_malformed")).select("_record.*")
        bad = parsed.where(F.col("_malformed")).select("entity", "dt", "file_path", "line_no", "line")
        good.write.mode("overwrite").parquet(f"{bronze_root}/bronze/{entity}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{bronze_root}/quarantine/{entity}/batch={batch_id}")
        parsed.unpersist()


def load_landing_stream(spark: SparkSession, source_dir: str, bronze_root: str, checkpoint_dir: str,
                        max_files_per_trigger: int = 8) -> None:
    """Load every landing file not yet processed, then stop (``availableNow``).

    Calling it again with the same checkpoint resumes where the last run
    stopped.
    """
    stream = (
        spark.readStream.schema(LANDING_FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
        .where(F.col("entity").isin(*STREAM_ENTITIES))
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: _write_batch(df, batch_id, bronze_root))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_loaded(spark: SparkSession, bronze_root: str, layer: str, entity: str, schema: T.StructType) -> DataFrame:
    """Every row the stream has written for ``entity`` in ``layer`` ('bronze' or 'quarantine')."""
    path = f"{bronze_root}/{layer}/{entity}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def load_summary(spark: SparkSession, bronze_root: str) -> DataFrame:
    """(entity, rows_loaded, rows_quarantined) over everything the stream has loaded."""
    parts = []
    for entity in STREAM_ENTITIES:
        loaded = read_loaded(spark, bronze_root, "bronze", entity, ENTITY_SCHEMAS[entity]).count()
        quarantined = read_loaded(spark, bronze_root, "quarantine", entity, LANDING_FILE_SCHEMA).count()
        parts.append((entity, loaded, quarantined))
    return spark.createDataFrame(parts, "entity string, rows_loaded bigint, rows_quarantined bigint")
