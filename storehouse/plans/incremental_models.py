"""Incremental versions of the fact and the two aggregates.

* The fact takes order and line records loaded after its own watermark,
  keeps the latest record of each key, and merges them on ``order_item_id``.
  Matched lines update every column except the two surrogate keys. A line
  loaded after its order was processed is not picked up until a full
  refresh, because both sides are filtered by the same watermark.
* An aggregate recomputes whole days from its latest stored day minus a
  lookback onward and upserts them; older days and vanished groups stay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.operators.incremental import (
    after_watermark,
    is_empty,
    merge_upsert,
    reject_duplicate_keys,
    watermark,
    within_lookback,
)
from storehouse.operators.lookups import keys_found
from storehouse.plans import gold


def fact_delta(previous: DataFrame | None, orders: DataFrame, items: DataFrame, customer_keys: DataFrame,
               products: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda hashes: hashes) -> DataFrame:
    """Fact rows built from records loaded after the previous fact's watermark.

    The allocation denominator still sums every current line of each order, so
    earlier lines of the orders touched are read as well. They are few, and the
    other earlier lines stay where they are. ``store`` keeps hashes of a large
    delta's orders, which are read twice.
    """
    since = watermark(previous)
    new = after_watermark(items, previous)
    earlier = items.where(F.col("ingestion_ts") <= since)
    touched = keys_found(new.select("order_id"), earlier, store)
    lines = new.unionByName(earlier.join(touched, "order_id", "left_semi"))
    return gold.fct_sales(after_watermark(orders, previous), lines, customer_keys, products, loaded_after=since)


def staged_fact_delta(previous: DataFrame, orders: DataFrame, items: DataFrame, customer_keys: DataFrame,
                      products: DataFrame, staging) -> DataFrame:
    """The fact delta after ``previous``'s watermark, stored once in ``staging`` and checked for repeated keys."""
    delta = staging.write(fact_delta(previous, orders, items, customer_keys, products,
                                     lambda hashes: staging.write(hashes, "staging", "fct_sales_order_hashes")), "staging", "fct_sales_delta")
    reject_duplicate_keys(delta, ["order_item_id"])
    return delta


def aggregate_incremental(previous: DataFrame | None, fact: DataFrame, aggregate: Callable[[DataFrame], DataFrame],
                          keys: Sequence[str], lookback_days: int = 1) -> DataFrame:
    """Recompute the groups of days inside the lookback window and upsert them.

    A missing or empty previous aggregate is a first build.
    """
    if previous is None or is_empty(previous):
        return aggregate(fact)
    recomputed = aggregate(within_lookback(fact, "order_date", previous, "sale_date", lookback_days))
    return merge_upsert(previous, recomputed, keys)


def agg_daily_sales_incremental(previous: DataFrame | None, fact: DataFrame, lookback_days: int = 1) -> DataFrame:
    return aggregate_incremental(previous, fact, gold.agg_daily_sales, ["sale_date"], lookback_days)


def agg_sales_by_category_incremental(previous: DataFrame | None, fact: DataFrame,
                                      lookback_days: int = 1) -> DataFrame:
    return aggregate_incremental(previous, fact, gold.agg_sales_by_category, ["sale_date", "category"], lookback_days)
