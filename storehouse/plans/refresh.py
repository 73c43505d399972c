"""The model build: bronze to silver views, history, dimensions, fact and aggregates.

``refresh`` runs the models in dependency order and stores each gold table
and the history in its layer of a ``Warehouse``. Silver is published as
views only. The history is the one table that cannot be rebuilt from bronze
(the users table is replaced on every load), so it is kept across runs even
by a full refresh; a fresh warehouse backfills it from the stacked extracts.
Each stored table is read back before the next model uses it, which cuts the
lineage and lets a lost executor recompute from stored tables only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.functions.calendar import ntz_literal
from storehouse.operators.history import (
    dim_customers_update,
    latest_customer_keys,
    scd2_replay,
    scd2_step,
    user_snapshots,
)
from storehouse.operators.lookups import as_lookup
from storehouse.plans import fact_store, gold, silver
from storehouse.plans.incremental_models import (
    agg_daily_sales_incremental,
    agg_sales_by_category_incremental,
    staged_fact_delta,
)
from storehouse.plans.models import Bronze
from storehouse.sources.bronze import loaded_after
from storehouse.sources.warehouse import Warehouse

# Relations in build order.
MODEL_ORDER = [
    "stg_orders", "stg_order_items", "stg_users", "stg_products",
    "scd_customers", "dim_products", "dim_date", "dim_customers",
    "fct_sales", "agg_daily_sales", "agg_sales_by_category",
]


def update_history(wh: Warehouse, bronze: Bronze) -> DataFrame:
    """Apply every user extract that the stored history has not seen, in load order; a new history is backfilled.

    The time of the last applied extract is stored too, because an extract
    without changes leaves no trace in the history.
    """
    extracts = bronze.user_extracts
    history = wh.read("snapshots", "scd_customers")
    applied = wh.read("snapshots", "scd_customers_applied")
    last = applied.agg(F.max("as_of")).first()[0] if applied is not None else None
    if history is None:
        history = wh.write(scd2_replay(user_snapshots(extracts)), "snapshots", "scd_customers")
        newest = extracts.agg(F.max("ingestion_ts")).first()[0]
    else:
        waiting = extracts if last is None else loaded_after(extracts, last)
        times = [row[0] for row in waiting.select("ingestion_ts").distinct().orderBy("ingestion_ts").collect()]
        for as_of in times:
            source = user_snapshots(extracts.where(F.col("ingestion_ts") == ntz_literal(as_of)))
            following = scd2_step(history, source, as_of)
            if following is not history:
                history = wh.write(following, "snapshots", "scd_customers")
        newest = times[-1] if times else None
    if newest is not None:
        wh.write(wh.spark.createDataFrame([(newest,)], "as_of timestamp_ntz"), "snapshots", "scd_customers_applied")
    return history


def stored_customer_keys(wh: Warehouse, dim: DataFrame) -> DataFrame:
    """The latest key of every user, stored: the fact's join with a plain table can be split where one user has very many orders."""
    return wh.write(latest_customer_keys(dim), "staging", "customer_keys")


def refresh(wh: Warehouse, bronze: Bronze, full_refresh: bool = False,
            until: str | None = None) -> dict[str, DataFrame]:
    """Build every model; returns the relations by name (silver lazily, gold as stored).

    ``full_refresh`` rebuilds the dimension, fact and aggregates from scratch;
    otherwise they are maintained incrementally from their stored versions.
    ``until`` stops after the named relation (in ``MODEL_ORDER``). Running it
    twice over the same bronze gives the same tables. The silver views are
    published by a complete build of current bronze alone.
    """
    out: dict[str, DataFrame] = {}

    def done(name: str) -> bool:
        return until is not None and MODEL_ORDER.index(name) >= MODEL_ORDER.index(until)

    out["stg_orders"] = silver.stg_orders(bronze.orders)
    out["stg_order_items"] = silver.stg_order_items(bronze.items)
    out["stg_users"] = silver.stg_users(bronze.users())
    out["stg_products"] = silver.stg_products(bronze.products())
    if bronze.is_current and until is None:
        for name, relation in out.items():
            wh.publish_view(relation, name)

    if done("stg_products"):
        return out
    out["scd_customers"] = update_history(wh, bronze)
    out["dim_products"] = wh.write(gold.dim_products(out["stg_products"]), "gold", "dim_products")
    if until is None or until == "dim_date":
        # Only the date checks read it; partial builds for the fact skip it.
        out["dim_date"] = wh.write(gold.dim_date(out["stg_orders"]), "gold", "dim_date")
    if done("dim_date"):
        return out

    def previous(name: str) -> DataFrame | None:
        return None if full_refresh else wh.read("gold", name)

    out["dim_customers"] = wh.write(
        dim_customers_update(previous("dim_customers"), out["scd_customers"]), "gold", "dim_customers"
    )
    if done("dim_customers"):
        return out
    keys, products = as_lookup(stored_customer_keys(wh, out["dim_customers"])), as_lookup(out["dim_products"])
    prev_fact = None if full_refresh else fact_store.read_fact(wh)
    if prev_fact is None:
        fact = gold.fct_sales(out["stg_orders"], out["stg_order_items"], keys, products)
        out["fct_sales"] = fact_store.store_fact(wh, fact)
    else:
        delta = staged_fact_delta(prev_fact, out["stg_orders"], out["stg_order_items"], keys, products, staging=wh)
        out["fct_sales"] = fact_store.merge_fact(wh, delta)
    if done("fct_sales"):
        return out
    out["agg_daily_sales"] = wh.write(
        agg_daily_sales_incremental(previous("agg_daily_sales"), out["fct_sales"]), "gold", "agg_daily_sales"
    )
    if done("agg_daily_sales"):
        return out
    out["agg_sales_by_category"] = wh.write(
        agg_sales_by_category_incremental(previous("agg_sales_by_category"), out["fct_sales"]),
        "gold", "agg_sales_by_category",
    )
    return out


def relation_counts(spark, relations: dict[str, DataFrame]) -> DataFrame:
    """One row per relation with its row count, in build order."""
    rows = [(name, int(relations[name].count())) for name in MODEL_ORDER if name in relations]
    return spark.createDataFrame(rows, "relation string, rows bigint")


def load_days(bronze: Bronze) -> list:
    """Calendar days on which any bronze table received a load, ascending (one small row per day)."""
    days = None
    for df in (bronze.orders, bronze.items, bronze.user_extracts, bronze.product_extracts):
        d = df.select(F.to_date("ingestion_ts").alias("load_day"))
        days = d if days is None else days.unionByName(d)
    return [r[0] for r in days.distinct().orderBy("load_day").collect()]


def replay_load_days(wh: Warehouse, bronze: Bronze, days: list | None = None) -> dict[str, DataFrame]:
    """Backfill: run the incremental refresh once per load day, in order, as the daily job would have.

    Each step sees bronze as it stood at the end of that day, so late lines,
    lookback windows and key assignment behave exactly as in daily operation.
    The cost is one refresh per day; returns the tables after the last day.
    """
    out: dict[str, DataFrame] = {}
    for day in days if days is not None else load_days(bronze):
        end = _dt.datetime.combine(day, _dt.time(23, 59, 59, 999999))
        out = refresh(wh, bronze.as_of(end))
    return out
