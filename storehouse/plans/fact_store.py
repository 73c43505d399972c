"""Storage of the sales fact: a merge stores only the lines that it changes or adds.

They become visible as a whole, once they are complete, so a failed merge
leaves the fact before it in place. A changed line carries the number of its
merge and takes the place of older rows with its id when the fact is read. Once
such lines are too many for that, the whole fact is stored anew.

Files are sorted by order date, so readers of recent days skip the pages of all
other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.operators.incremental import merge_update
from storehouse.operators.lookups import LOOKUP_ROWS, as_lookup, keys_found
from storehouse.sources.schemas import FACT_COLUMNS, FACT_UPDATE_COLUMNS
from storehouse.sources.warehouse import Warehouse

LAYER, NAME = "gold", "fct_sales"
KEY = "order_item_id"


def store_fact(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Store a whole fact as a new version and return the stored table."""
    first = fact.select(*FACT_COLUMNS, F.lit(0).alias("_merge"), F.lit(False).alias("_replaces"))
    wh.write(first.sortWithinPartitions("order_date"), LAYER, NAME)
    return read_fact(wh)


def _replacing(stored: DataFrame) -> DataFrame:
    return stored.where("_replaces").groupBy(KEY).agg(F.max("_merge").alias("_last"))


def _latest(stored: DataFrame, replacing: DataFrame) -> DataFrame:
    return stored.join(replacing, KEY, "left").where("_last is null or _merge = _last")


def read_fact(wh: Warehouse) -> DataFrame | None:
    """The fact as the last merge left it: one row per line."""
    stored = wh.read(LAYER, NAME)
    if stored is None:
        return None
    if not stored.where("_replaces").isEmpty():
        # merge_fact bounds the number of replacing rows.
        stored = _latest(stored, F.broadcast(_replacing(stored)))
    return stored.select(*FACT_COLUMNS)


def merge_fact(wh: Warehouse, delta: DataFrame, most_replaced: int = LOOKUP_ROWS) -> DataFrame:
    """Merge a (stored, duplicate-free) delta into the stored fact on ``order_item_id``.

    Matched lines take the delta's values for the updatable columns and keep
    their surrogate keys. Nothing is written for an empty delta. With more than
    ``most_replaced`` replacing rows the whole fact is stored anew.
    """
    fact = read_fact(wh)
    if fact is None:
        return store_fact(wh, delta)
    if delta.isEmpty():
        return fact
    kept = [c for c in FACT_COLUMNS if c not in FACT_UPDATE_COLUMNS]
    found = keys_found(delta.select(KEY), fact, lambda hashes: wh.write(hashes, "staging", "fct_sales_hashes"), LOOKUP_ROWS)
    matched = wh.write(fact.select(*kept).join(found, KEY, "left_semi"), "staging", "fct_sales_matched")
    # Every other column of a matched line comes from the delta.
    old = matched.select(*(F.col(f.name) if f.name in kept else F.lit(None).cast(f.dataType).alias(f.name) for f in fact.schema),
                         F.lit(True).alias("_replaces"))
    new = delta.select(*FACT_COLUMNS, F.lit(False).alias("_replaces"))
    ids = as_lookup(matched.select(KEY))
    changed = merge_update(old, new.join(ids, KEY, "left_semi"), [KEY], FACT_UPDATE_COLUMNS)
    number = wh.read(LAYER, NAME).agg(F.coalesce(F.max("_merge"), F.lit(0)) + 1).first()[0]
    rows = changed.unionByName(new.join(ids, KEY, "left_anti")).withColumn("_merge", F.lit(number))
    stored = wh.add(rows.sortWithinPartitions("order_date"), LAYER, NAME)
    if stored.where("_replaces").count() > most_replaced:
        return store_fact(wh, _latest(stored, _replacing(stored)))
    return read_fact(wh)
