"""Consecutive ranks without a single-partition window.

``row_number() over (order by ...)`` with no partition runs in one task. Here
rows are stored in ranges of the order, and each range is ranked by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_stored(df: DataFrame, order_by: Sequence[Column], folder: str, rank_name: str) -> DataFrame:
    """Add ``rank_name``, the position of each row in ``order_by`` from 1, to a table of any size.

    The rows are stored in ``folder``, a new one, in ranges of the order. Each
    range is ranked by itself, after the rows of the ranges before it; only the
    number of rows in each range is added up in one place.
    """
    part = F.spark_partition_id().alias("_range")
    df.repartitionByRange(*order_by).select("*", part).write.parquet(folder)
    stored = df.sparkSession.read.parquet(folder)
    counts = stored.groupBy("_range").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    return stored.join(F.broadcast(offsets), "_range").withColumn(rank_name, F.col("_before") + inside).drop("_range", "_before")
