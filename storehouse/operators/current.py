"""Latest row per key.

Bronze appends every load, so a key can have several records: twice-loaded
files repeat rows exactly and correction loads re-send a record later. The
current record of a key is the one with the greatest load time; records that
tie on key and load time are identical copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str | Column = "ingestion_ts") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    A single hash aggregation with ``max_by`` over the whole row: one shuffle
    on the key, with partial aggregation before it. Rows with a NULL key form
    one group, as in SQL ``GROUP BY``.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order_col).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others]).select(*df.columns)


def latest_in_group(df: DataFrame, group: str, key: str, order_col: str = "ingestion_ts") -> DataFrame:
    """The latest row of each ``key``, with rows dealt out by ``group`` alone.

    Every key belongs to one group, so a join or window on the group needs no
    further shuffle of these rows.
    """
    newest = Window.partitionBy(*dict.fromkeys((group, key))).orderBy(F.col(order_col).desc_nulls_last())
    return df.repartition(F.col(group)).withColumn("_newest", F.row_number().over(newest)).where("_newest = 1").drop("_newest")


def current_orders(orders: DataFrame) -> DataFrame:
    """Current order records: the latest load of each ``order_id``."""
    return latest_per_key(orders, ["order_id"])


def current_order_items(items: DataFrame) -> DataFrame:
    """Current order lines: the latest load of each ``order_item_id``."""
    return latest_per_key(items, ["order_item_id"])



def last_landed(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` of a table with a ``landed`` column: the last one by load time, then by where it landed.

    A missing load time counts as earliest. Rows without a key are left out, and so is ``landed``.
    """
    return latest_per_key(df.where(F.col(key).isNotNull()), [key], F.struct("ingestion_ts", "landed")).drop("landed")
