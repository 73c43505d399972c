"""The whole daily job: load everything that has landed into bronze, then build all models from it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storehouse.operators.current import last_landed
from storehouse.plans.models import Bronze
from storehouse.plans.refresh import refresh
from storehouse.sources.landing import LANDED_ENTITIES, landed_records
from storehouse.sources.loads import add_audit_columns, bronze_entity, count_landed, load_landed
from storehouse.sources.schemas import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, PRODUCT_RECORD_SCHEMA, USER_RECORD_SCHEMA
from storehouse.sources.warehouse import Warehouse

# The hour at which a day's files are loaded, on the day after.
LOAD_HOUR = 2


def loaded_bronze(wh: Warehouse) -> Bronze:
    """The bronze tables that loads from the landing area have filled, with one record per order, line, user and product.

    The last record of a key counts: by load time, then by where it landed.
    Records without a key are left out. A table that nothing was loaded into is empty.
    """
    def table(name: str, key: str, schema: T.StructType, last_core: str | None = None) -> DataFrame:
        stored = wh.read("bronze", name)
        if stored is not None:
            return last_landed(stored, key)
        empty = wh.spark.createDataFrame([], schema)
        return empty if last_core is None else bronze_entity(add_audit_columns(empty, "", _dt.datetime.min), last_core)

    return Bronze(table("orders", "order_id", ORDERS_SCHEMA), table("order_items", "order_item_id", ORDER_ITEMS_SCHEMA),
                  table("users", "id", USER_RECORD_SCHEMA, "role"), table("products", "id", PRODUCT_RECORD_SCHEMA, "stock"))


def landing_to_gold(wh: Warehouse, landing_lines: DataFrame) -> dict[str, DataFrame]:
    """Load every landed day in order, then build all models; returns them by name.

    The result equals one ``ingest_day`` after the other, but the JSON of all
    days is read only once. Days are few (the landing area keeps a month). The
    models are built only once every load has succeeded. The order in which
    ``landing_lines`` is stored doesn't matter.
    """
    landed = {entity: wh.write(landed_records(landing_lines, entity), "landed", entity) for entity in LANDED_ENTITIES}
    counts = {entity: count_landed(lines) for entity, lines in landed.items()}
    for day in sorted(set().union(*counts.values())):
        loaded_at = _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time(LOAD_HOUR))
        for entity, lines in landed.items():
            if day in counts[entity]:
                load_landed(wh, entity, lines.where(F.col("dt") == F.lit(day)), *counts[entity][day], loaded_at)
    return refresh(wh, loaded_bronze(wh), full_refresh=True)
