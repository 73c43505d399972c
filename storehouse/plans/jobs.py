"""Runnable jobs: each takes a Spark session and the folder holding the bronze
Parquet tables, and returns its result as a DataFrame.

Jobs that store tables write them under the session's shared checkpoint
folder (see ``storehouse.session.shared_root``), each run in a new folder.
Parameters a job needs beyond its tables (a cut time, a seed, a clock) have
defaults here and keyword overrides.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storehouse.functions.calendar import ntz_literal
from storehouse.functions.money import allocate_usd, cents_to_double, round_micros_to_cents, to_micros
from storehouse.operators.current import current_order_items, current_orders
from storehouse.operators import history as history_ops
from storehouse.operators import incremental
from storehouse.operators.history import (
    dim_customers,
    dim_customers_update,
    scd2_step,
    user_snapshots,
    version_as_of,
)
from storehouse.operators import quality, rules
from storehouse.operators.lookups import as_lookup
from storehouse.operators.sequence import rank_stored
from storehouse.plans import checks, daily_job, fact_store, generator, gold, incremental_models, refresh, replay, reports, silver
from storehouse.plans.models import Bronze, build_models, customer_history
from storehouse.plans.parameters import BATCH_TIME, CUT_TIME, FRESHNESS_NOW, REPLAY_DAYS, SEED
from storehouse.session import new_run_folder
from storehouse.sources import landing, loads
from storehouse.sources.bronze import (
    FX_RATES,
    LANDING_LINES,
    PROMO_WINDOWS,
    loaded_after,
    loaded_up_to,
    read_table,
)
from storehouse.sources.warehouse import Warehouse



def _models(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return build_models(Bronze.read(spark, sf_dir))


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, name))


def _stored(spark: SparkSession, sf_dir: str, name: str, until: str | None = None,
            cut: str | None = None) -> dict[str, DataFrame]:
    """Models built into a new warehouse up to ``until``; gold tables are read back from storage.

    Later steps read the stored tables, so nothing upstream is computed twice.
    ``cut`` builds from bronze as it stood at that time.
    """
    bronze = Bronze.read(spark, sf_dir)
    if cut is not None:
        bronze = bronze.as_of(cut)
    return refresh.refresh(_warehouse(spark, name), bronze, full_refresh=True, until=until)


def _stored_fact(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return _stored(spark, sf_dir, name, "fct_sales")["fct_sales"]


# ---------------------------------------------------------------- silver ----

def stg_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver orders: the 11 bronze order columns, unchanged."""
    return silver.stg_orders(Bronze.read(spark, sf_dir).orders)


def stg_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver order lines: the 10 bronze line columns, unchanged."""
    return silver.stg_order_items(Bronze.read(spark, sf_dir).items)


def stg_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver users from the latest extract, secrets dropped."""
    return silver.stg_users(Bronze.read(spark, sf_dir).users())


def stg_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver catalog from the latest extract."""
    return silver.stg_products(Bronze.read(spark, sf_dir).products())


# --------------------------------------------------------- dimensions ----

def dim_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product dimension with MD5 keys."""
    return _models(spark, sf_dir)["dim_products"]


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar attributes of every observed order date."""
    return _models(spark, sf_dir)["dim_date"]


def scd_customers_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 user history over every stored extract, stored in the snapshots layer."""
    wh = _warehouse(spark, "scd_customers")
    return wh.write(customer_history(Bronze.read(spark, sf_dir)), "snapshots", "scd_customers")


def dim_customers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer dimension over the full history with consecutive sequence keys."""
    return dim_customers(scd_customers_snapshot(spark, sf_dir))


# --------------------------------------------------------------- fact ----

def fct_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full build of the sales fact, stored in the gold layer."""
    return _stored_fact(spark, sf_dir, "fct_sales")


def fct_sales_all_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact joined to every version of its customer (one row per line and version)."""
    bronze = Bronze.read(spark, sf_dir)
    m = _stored(spark, sf_dir, "fct_sales_all_versions", "dim_customers")
    all_keys = m["dim_customers"].select("user_id", "customer_key")
    return gold.fct_sales(bronze.orders, bronze.items, all_keys, m["dim_products"])


def agg_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily orders, units and USD revenue (full build), stored for the daily dashboard."""
    return _stored(spark, sf_dir, "agg_daily_sales", "agg_daily_sales")["agg_daily_sales"]


def agg_sales_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily sales per category (full build), stored for the category dashboard."""
    return _stored(spark, sf_dir, "agg_sales_by_category")["agg_sales_by_category"]


# ---------------------------------------------------------- allocation ----

def order_line_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per order: exact line total (the allocation denominator), lines and priced lines."""
    lines = current_order_items(Bronze.read(spark, sf_dir).items.select("order_item_id", "order_id", "final_price",
                                                                        "ingestion_ts"))
    totals = gold.order_line_totals(lines)
    return totals.select(
        "order_id",
        cents_to_double(round_micros_to_cents(F.col("line_total_micros"))).alias("line_total"),
        "lines",
        "priced_lines",
    )


def allocate_order_usd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each line's share of its order's USD total, without dimensions."""
    b = Bronze.read(spark, sf_dir)
    orders = current_orders(b.orders.select("order_id", "total_amount_usd", "ingestion_ts"))
    lines = current_order_items(b.items.select("order_item_id", "order_id", "final_price", "ingestion_ts"))
    joined = lines.join(orders.drop("ingestion_ts"), "order_id", "inner")
    total = F.sum(to_micros("final_price")).over(Window.partitionBy("order_id"))
    return joined.select(
        "order_item_id", "order_id", "final_price",
        allocate_usd("final_price", total, "total_amount_usd").alias("final_price_usd"),
    )


def allocation_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per order: USD total against the sum of its allocated lines, with the gap in cents."""
    b = Bronze.read(spark, sf_dir)
    fact = _stored_fact(spark, sf_dir, "allocation_reconciliation")
    orders = current_orders(b.orders.select("order_id", "total_amount_usd", "ingestion_ts")).drop("ingestion_ts")
    per_order = fact.groupBy("order_id").agg(
        F.sum(to_micros("final_price_usd")).alias("_alloc_micros"),
        F.count(F.lit(1)).alias("lines"),
    )
    joined = per_order.join(orders, "order_id", "inner")
    return joined.select(
        "order_id",
        "total_amount_usd",
        cents_to_double(round_micros_to_cents(F.col("_alloc_micros"))).alias("allocated_usd"),
        "lines",
        round_micros_to_cents(
            round_micros_to_cents(F.col("_alloc_micros")) * F.lit(10000) - to_micros("total_amount_usd")
        ).alias("gap_cents"),
    )



# -------------------------------------------------------------- rules ----

def _current_lines(b: Bronze, *cols: str) -> DataFrame:
    return current_order_items(b.items.select("order_item_id", *[c for c in cols if c != "order_item_id"],
                                              "ingestion_ts"))


def price_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Net and discount amounts of each current line at the catalog price in force on its order date."""
    b = Bronze.read(spark, sf_dir)
    lines = _current_lines(b, "product_id", "quantity", "discount_pct", "order_date")
    return rules.price_lines(lines, b.product_extracts, b.items.agg(F.max(F.to_date("order_date"))).scalar())


def apply_promotions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promotion points added to each current line's discount on matching month and day."""
    b = Bronze.read(spark, sf_dir)
    lines = _current_lines(b, "order_date", "discount_pct")
    return rules.apply_promotions(lines, read_table(spark, sf_dir, PROMO_WINDOWS))


def rollup_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order net and discount totals from unrounded line values."""
    b = Bronze.read(spark, sf_dir)
    return rules.rollup_orders(_current_lines(b, "order_id", "unit_price", "quantity", "discount_pct"))


def _order_days(orders: DataFrame, name: str) -> DataFrame:
    return orders.select(F.to_date("order_date").alias(name)).where(F.col(name).isNotNull()).distinct()


def resolve_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """USD, EUR and LKR rates for every order day: live when EUR and LKR both exist, else the fallback."""
    b = Bronze.read(spark, sf_dir)
    return rules.resolve_rates(_order_days(b.orders, "rate_date"), read_table(spark, sf_dir, FX_RATES))


def convert_to_usd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each current order's local total in USD at its day's resolved rate."""
    b = Bronze.read(spark, sf_dir)
    rates = rules.resolve_rates(_order_days(b.orders, "rate_date"), read_table(spark, sf_dir, FX_RATES))
    orders = current_orders(b.orders.select("order_id", "order_date", "currency", "total_amount_local",
                                            "ingestion_ts"))
    return rules.convert_to_usd(orders, rates)


def expected_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected daily order attempts beside the actual distinct orders of each order day."""
    b = Bronze.read(spark, sf_dir)
    actual = (
        b.orders.select(F.to_date("order_date").alias("order_day"), "order_id")
        .where(F.col("order_day").isNotNull())
        .groupBy("order_day").agg(F.count_distinct("order_id").alias("actual_orders"))
    )
    return rules.expected_volume(actual).select("order_day", "expected_orders", "actual_orders")


def _latest_products(b: Bronze) -> DataFrame:
    return b.products().dropDuplicates(["id"])


def _ranked_products(spark: SparkSession, b: Bronze) -> DataFrame:
    return rules.rank_by_price(_latest_products(b).select("id", "price"), new_run_folder(spark, "ranked_products"))


def price_tier_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pick weights of the latest catalog: the dearest fifth shares 0.6, the rest 0.4."""
    return rules.price_tier_weights(_ranked_products(spark, Bronze.read(spark, sf_dir)))


def weighted_product_assign(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """A reproducible product draw for every order line id, by the catalog's price-tier weights."""
    b = Bronze.read(spark, sf_dir)
    ids = b.items.select("order_item_id").distinct()
    return rules.pick_by_price_tier(ids, "order_item_id", seed, _ranked_products(spark, b), "assigned_product_id")


def weighted_currency_assign(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """A reproducible currency draw (0.7 USD, 0.2 EUR, 0.1 LKR) for every order id."""
    ids = Bronze.read(spark, sf_dir).orders.select("order_id").distinct()
    return rules.weighted_assign(ids, "order_id", seed, rules.CURRENCY_WEIGHTS, "assigned_currency").select(
        "order_id", "u", "assigned_currency")


def _segments(b: Bronze, seed: int) -> DataFrame:
    users = b.users().select(F.col("id").alias("user_id")).distinct()
    return rules.assign_segments(users, seed)


def assign_segments(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """High, medium or low segment for each user of the latest extract, by a reproducible draw."""
    return _segments(Bronze.read(spark, sf_dir), seed).select("user_id", "u", "segment")


def sample_by_segment(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Orders kept with probability 0.7, 0.4 or 0.15 by their customer's segment."""
    b = Bronze.read(spark, sf_dir)
    orders = current_orders(b.orders.select("order_id", "user_id", "ingestion_ts")).drop("ingestion_ts")
    return rules.sample_by_segment(orders, _segments(b, seed), seed)


def return_risk(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Orders flagged for return by a draw, with a higher rate when the last line is electronics."""
    b = Bronze.read(spark, sf_dir)
    lines = _current_lines(b, "order_id", "product_id")
    cats = _latest_products(b).select(F.col("id").alias("product_id"), "category")
    return rules.return_risk(lines, cats, seed)


# ------------------------------------------------------------- checks ----

def _check_tables(spark: SparkSession, sf_dir: str, until: str | None = None, gold: bool = True) -> dict[str, DataFrame]:
    """The tables of the checks. Gold tables are built and stored up to ``until``, or not at all."""
    b = Bronze.read(spark, sf_dir)
    models = _stored(spark, sf_dir, "checks", until) if gold else {
        "stg_orders": silver.stg_orders(b.orders), "stg_order_items": silver.stg_order_items(b.items),
        "stg_users": silver.stg_users(b.users()), "stg_products": silver.stg_products(b.products())}
    return checks.check_tables(models, b.users(), b.products(), b.orders, b.items)


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL counts of every column declared not null on bronze and silver tables."""
    return checks.check_not_null(_check_tables(spark, sf_dir, gold=False))


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated values of every column declared unique, with their counts."""
    return checks.check_unique(_check_tables(spark, sf_dir))


def check_accepted_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact lines whose order status is not exactly 'completed' or 'returned'."""
    return checks.check_accepted_status(_check_tables(spark, sf_dir, "fct_sales"))


def check_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Child keys without a parent across bronze, silver and gold relationships."""
    return checks.check_relationships(_check_tables(spark, sf_dir, "fct_sales"))


def check_date_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dates used by the fact or aggregates that the date dimension or the fact lacks."""
    return checks.check_date_coverage(_check_tables(spark, sf_dir))


def check_positive_quantity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact lines whose quantity is missing, zero or negative."""
    return checks.check_positive_quantity(_check_tables(spark, sf_dir, "fct_sales"))


def check_positive_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver orders and lines with a zero or negative USD total or line price."""
    b = Bronze.read(spark, sf_dir)
    return quality.positive_amounts(silver.stg_orders(b.orders), silver.stg_order_items(b.items))


def check_non_negative_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days whose aggregated USD revenue is negative."""
    return checks.check_non_negative_revenue(_check_tables(spark, sf_dir, "agg_daily_sales"))


def check_freshness(spark: SparkSession, sf_dir: str, now: str = FRESHNESS_NOW) -> DataFrame:
    """Age of each bronze table's newest load graded pass (24 h), warn (48 h) or error."""
    b = Bronze.read(spark, sf_dir)
    newest = reduce(DataFrame.unionByName, [
        df.agg(F.max("ingestion_ts").alias("newest")).select(F.lit(name).alias("table_name"), "newest")
        for name, df in [("orders", b.orders), ("order_items", b.items), ("users", b.users()),
                         ("products", b.products())]
    ])
    return quality.freshness(newest, ntz_literal(now))


def run_checks(spark: SparkSession, sf_dir: str, layer: str = "all") -> DataFrame:
    """Failure count of every declared check instance, optionally for one layer."""
    return checks.run_checks(_check_tables(spark, sf_dir, gold=layer in ("gold", "all")), layer)


def build_and_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store all models, then run every check declared on them against the stored tables."""
    return checks.model_checks(_stored(spark, sf_dir, "build_and_check"))


# --------------------------------------------------------- incremental ----

def _fact_at_cut_and_now(spark: SparkSession, sf_dir: str, cut: str, wh: Warehouse):
    """The fact stored in ``wh`` as built at ``cut``, and the dimensions built from all extracts."""
    b = Bronze.read(spark, sf_dir)
    previous = refresh.refresh(wh, b.as_of(cut), full_refresh=True, until="fct_sales")["fct_sales"]
    now = _stored(spark, sf_dir, "dimensions_now", "dim_customers")
    return b, previous, as_lookup(refresh.stored_customer_keys(wh, now["dim_customers"])), as_lookup(now["dim_products"])


def fct_sales_incremental(spark: SparkSession, sf_dir: str, cut: str = CUT_TIME) -> DataFrame:
    """The fact stored at ``cut`` brought up to date by one incremental merge on ``order_item_id``."""
    wh = _warehouse(spark, "fct_sales_incremental")
    b, previous, keys, products = _fact_at_cut_and_now(spark, sf_dir, cut, wh)
    delta = incremental_models.staged_fact_delta(previous, b.orders, b.items, keys, products, staging=wh)
    return fact_store.merge_fact(wh, delta)


def _agg_incremental(spark: SparkSession, sf_dir: str, cut: str, name: str, full, incremental) -> DataFrame:
    wh = _warehouse(spark, name)
    b, previous_fact, keys, products = _fact_at_cut_and_now(spark, sf_dir, cut, wh)
    previous = wh.write(full(previous_fact), "gold", name)
    delta = incremental_models.staged_fact_delta(previous_fact, b.orders, b.items, keys, products, staging=wh)
    fact = fact_store.merge_fact(wh, delta)
    return wh.write(incremental(previous, fact), "gold", name)


def agg_daily_sales_incremental(spark: SparkSession, sf_dir: str, cut: str = CUT_TIME) -> DataFrame:
    """Daily sales stored at ``cut``, refreshed from its latest day minus one onward."""
    return _agg_incremental(spark, sf_dir, cut, "agg_daily_sales", gold.agg_daily_sales,
                            incremental_models.agg_daily_sales_incremental)


def agg_sales_by_category_incremental(spark: SparkSession, sf_dir: str, cut: str = CUT_TIME) -> DataFrame:
    """Per-category daily sales stored at ``cut``, refreshed inside the one-day lookback."""
    return _agg_incremental(spark, sf_dir, cut, "agg_sales_by_category", gold.agg_sales_by_category,
                            incremental_models.agg_sales_by_category_incremental)


def after_watermark(spark: SparkSession, sf_dir: str, cut: str = CUT_TIME) -> DataFrame:
    """Bronze order lines loaded strictly after the watermark of the fact stored at ``cut``."""
    b = Bronze.read(spark, sf_dir)
    target = _stored(spark, sf_dir, "after_watermark", "fct_sales", cut=cut)["fct_sales"]
    return incremental.after_watermark(silver.stg_order_items(b.items), target)


def within_lookback(spark: SparkSession, sf_dir: str, cut: str = CUT_TIME, days: int = 1) -> DataFrame:
    """Fact rows inside the refresh window of the daily aggregate stored at ``cut``."""
    target = _stored(spark, sf_dir, "within_lookback_target", "agg_daily_sales", cut=cut)["agg_daily_sales"]
    fact = _stored_fact(spark, sf_dir, "within_lookback")
    rows = incremental.within_lookback(fact, "order_date", target, "sale_date", days)
    return rows.select("order_item_id", "order_id", "order_date", "final_price_usd")


def dim_customers_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply each stored user extract in load order to the history, then update the dimension in place."""
    wh = _warehouse(spark, "dim_customers_incremental")
    extracts = Bronze.read(spark, sf_dir).user_extracts
    load_times = [r[0] for r in extracts.select("ingestion_ts").distinct().orderBy("ingestion_ts").collect()]
    history = None
    dim = None
    for as_of in load_times:
        source = user_snapshots(extracts.where(F.col("ingestion_ts") == ntz_literal(as_of)))
        history = wh.write(scd2_step(history, source, as_of), "snapshots", "scd_customers")
        dim = wh.write(dim_customers_update(dim, history), "gold", "dim_customers")
    if dim is None:
        return dim_customers(customer_history(Bronze.read(spark, sf_dir)))
    return dim


def user_latest_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Last known record of every user ever extracted (an upsert by id that never deletes)."""
    extracts = Bronze.read(spark, sf_dir).user_extracts
    return history_ops.latest_state(
        extracts.select("id", "firstName", "lastName", "email", "phone", "role", "ingestion_ts"), ["id"]
    )


def order_status_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First-loaded orders updated with the status and load time of their latest re-sent record."""
    return reports.status_corrections(Bronze.read(spark, sf_dir).orders)


# --------------------------------------------------------------- loads ----

def load_append_orders(spark: SparkSession, sf_dir: str, cut: str = CUT_TIME) -> DataFrame:
    """Bronze orders as stored at ``cut`` with every later batch appended, repeats kept."""
    wh = _warehouse(spark, "load_append_orders")
    orders = silver.stg_orders(Bronze.read(spark, sf_dir).orders)
    loads.load_replace(wh, loaded_up_to(orders, cut), "orders")
    return loads.load_append(wh, loaded_after(orders, cut), "orders")


def load_replace_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the bronze users table with each stacked extract in load order; the last one remains."""
    wh = _warehouse(spark, "load_replace_users")
    return loads.replay_replace(wh, Bronze.read(spark, sf_dir).user_extracts, "users")


def load_replace_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the bronze products table with each stacked catalog extract; the last one remains."""
    wh = _warehouse(spark, "load_replace_products")
    return loads.replay_replace(wh, Bronze.read(spark, sf_dir).product_extracts, "products")


def add_audit_columns(spark: SparkSession, sf_dir: str, source: str = loads.CATALOG_SOURCE,
                      batch_time: str = BATCH_TIME) -> DataFrame:
    """The latest catalog extract stamped with one source label and one load time."""
    products = Bronze.read(spark, sf_dir).products()
    stamped = loads.add_audit_columns(products, source, batch_time)
    return stamped.select("id", "title", "category", "price", "source", "ingestion_ts")


# ------------------------------------------------------------- reports ----

def bronze_high_water(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest load time, rows and loads of each bronze table."""
    b = Bronze.read(spark, sf_dir)
    return reports.bronze_high_water({
        "bronze_orders": b.orders, "bronze_order_items": b.items,
        "user_extracts": b.user_extracts, "product_extracts": b.product_extracts,
    })


def twice_loaded_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order and line load batches holding repeated rows."""
    b = Bronze.read(spark, sf_dir)
    return reports.twice_loaded_batches(b.orders, "bronze_orders").unionByName(
        reports.twice_loaded_batches(b.items, "bronze_order_items"))


def late_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines loaded after their order's first load: skipped by watermark increments until a full refresh."""
    b = Bronze.read(spark, sf_dir)
    lines = _current_lines(b, "order_id")
    orders = current_orders(b.orders.select("order_id", "ingestion_ts"))
    return reports.late_lines(lines, orders, b.orders.select("order_id", "ingestion_ts"))


def order_total_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders whose stated local total differs from the rolled-up net of their lines by more than a cent."""
    b = Bronze.read(spark, sf_dir)
    orders = current_orders(b.orders.select("order_id", "total_amount_local", "ingestion_ts")).drop("ingestion_ts")
    net = rules.rollup_orders(_current_lines(b, "order_id", "unit_price", "quantity", "discount_pct"))
    joined = orders.join(net.select("order_id", F.col("net_total").alias("line_net")), "order_id", "left")
    diff_cents = round_micros_to_cents(to_micros("total_amount_local") - to_micros("line_net"))
    bad = (F.col("total_amount_local").isNull() | F.col("line_net").isNull() | (F.abs(diff_cents) > 1))
    return joined.where(bad).select("order_id", "total_amount_local", "line_net",
                                    cents_to_double(diff_cents).alias("difference"))


def first_products_by_id(spark: SparkSession, sf_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` products with the smallest ids in the latest catalog extract (the extract's ordered cap)."""
    products = _latest_products(Bronze.read(spark, sf_dir)).select("id", "title", "category", "price")
    return products.orderBy("id").limit(n)


def sales_by_customer_version_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each sale with the customer version valid at its order time."""
    m = _stored(spark, sf_dir, "sales_by_customer_version", "fct_sales")
    facts = m["fct_sales"].select("order_item_id", "user_id", "order_date")
    joined = version_as_of(facts, m["scd_customers"].select("user_id", "scd_id", "valid_from", "valid_to", "email"),
                           "order_date")
    return joined.select("order_item_id", "user_id", "order_date", "scd_id", "email")


def segment_daily_sales(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Daily orders and USD revenue per customer segment."""
    b = Bronze.read(spark, sf_dir)
    return reports.segment_daily_sales(_stored_fact(spark, sf_dir, "segment_daily_sales"), _segments(b, seed))


def category_return_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of orders returned per product category."""
    return reports.category_return_rates(_stored_fact(spark, sf_dir, "category_return_rates"))


def approx_daily_distinct_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct orders per day from mergeable HLL sketches."""
    return reports.approx_daily_distinct_orders(_stored_fact(spark, sf_dir, "approx_daily_distinct_orders"))


def refresh_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full model build into a new warehouse; one row per relation with its row count."""
    wh = _warehouse(spark, "refresh_models")
    built = refresh.refresh(wh, Bronze.read(spark, sf_dir), full_refresh=True)
    return refresh.relation_counts(spark, built)


# -------------------------------------------------------------- landing ----

def _landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, LANDING_LINES)


def read_landing_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed bronze order rows from every well-formed landed order line."""
    return landing.read_landing(_landing(spark, sf_dir), "orders")


def read_landing_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed bronze line rows from every well-formed landed order-line line."""
    return landing.read_landing(_landing(spark, sf_dir), "order_items")


def quarantine_landing_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed order and line records that cannot be read, with file and line number."""
    return landing.quarantine(_landing(spark, sf_dir))


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unknown fields in landed order and line records, and known fields they lack."""
    return landing.schema_drift(_landing(spark, sf_dir))


def unwrap_user_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One typed row per user record in the saved user API pages."""
    return landing.unwrap_user_pages(_landing(spark, sf_dir))


def unwrap_product_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One typed row per product record in the saved catalog API pages."""
    return landing.unwrap_product_pages(_landing(spark, sf_dir))


def infer_landing_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inferred top-level fields and types of each landed entity's well-formed JSON lines."""
    found = landing.infer_schemas(_landing(spark, sf_dir))
    rows = [(entity, f.name, f.dataType.simpleString(), f.nullable) for entity in sorted(found, key=str) for f in found[entity].fields]
    return spark.createDataFrame(rows, "entity string, field_name string, data_type string, nullable boolean")


def land_orders_day(spark: SparkSession, sf_dir: str, load_date: str | None = None) -> DataFrame:
    """Write one load day's bronze orders as NDJSON under orders/dt=<day before> and read them back."""
    orders = silver.stg_orders(Bronze.read(spark, sf_dir).orders)
    if load_date is None:
        load_date = orders.agg(F.max(F.to_date("ingestion_ts"))).first()[0]
    day = orders.where(F.to_date("ingestion_ts") == F.lit(str(load_date)).cast("date"))
    business_day = _dt.date.fromisoformat(str(load_date)) - _dt.timedelta(days=1)
    path = landing.write_landing(day, new_run_folder(spark, "landing"), "orders", business_day)
    return landing.read_landed_json(spark, path)


def ingest_day(spark: SparkSession, sf_dir: str, day: str | None = None, batch_time: str | None = None) -> DataFrame:
    """Load one landing day into a new warehouse: append orders and lines, replace users and products."""
    lines = _landing(spark, sf_dir)
    if day is None:
        day = lines.agg(F.max("dt")).first()[0]
    day = _dt.date.fromisoformat(str(day))
    if batch_time is None:
        batch_time = _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time(2, 0))
    wh = _warehouse(spark, "ingest_day")
    return loads.ingest_day(wh, lines, day, batch_time)


def landed_records_not_loaded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order and line records in the landing area that bronze lacks, with the day whose files expire first."""
    lines, bronze = _landing(spark, sf_dir), Bronze.read(spark, sf_dir)
    parts = [reports.not_loaded(landing.landed_records(lines, entity).select("dt", F.inline("records")), table, entity, key)
             for entity, table, key in (("orders", bronze.orders, "order_id"), ("order_items", bronze.items, "order_item_id"))]
    return parts[0].unionByName(parts[1])


def landing_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole daily job on everything landed: all loads, all models; returns daily sales per category."""
    return daily_job.landing_to_gold(_warehouse(spark, "landing_to_gold"), _landing(spark, sf_dir))["agg_sales_by_category"]


def _replayed(spark: SparkSession, sf_dir: str, name: str, days: int) -> dict[str, DataFrame]:
    return replay.replay_latest_days(_warehouse(spark, name), Bronze.read(spark, sf_dir), days)


def daily_refresh_replay(spark: SparkSession, sf_dir: str, days: int = REPLAY_DAYS) -> DataFrame:
    """A full build followed by the daily refresh of each of the latest ``days`` load days; rows of every relation after the last."""
    return refresh.relation_counts(spark, _replayed(spark, sf_dir, "daily_refresh_replay", days))


def fct_sales_category_drift(spark: SparkSession, sf_dir: str, days: int = REPLAY_DAYS) -> DataFrame:
    """Fact lines that daily refreshes left with a category other than their product's current one."""
    stored = _replayed(spark, sf_dir, "fct_sales_category_drift", days)
    return replay.category_drift(stored["fct_sales"], stored["dim_products"])


def daily_sales_restatement(spark: SparkSession, sf_dir: str, days: int = REPLAY_DAYS) -> DataFrame:
    """Days whose daily sales after the latest refreshes differ from those of a full build, with both figures."""
    models = _replayed(spark, sf_dir, "daily_sales_restatement", days)
    return replay.daily_restatement(models["agg_daily_sales"], replay.rebuilt_daily_sales(Bronze.read(spark, sf_dir), models))


def daily_revenue_by_currency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily orders with local and USD revenue per order currency."""
    return reports.daily_revenue_by_currency(_stored_fact(spark, sf_dir, "daily_revenue_by_currency"))


def customer_order_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders, lines, USD revenue and first and last order time of every customer on the fact."""
    return reports.customer_order_summary(_stored_fact(spark, sf_dir, "customer_order_summary"))


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per first-order month: how many of its customers ordered again in each later month."""
    return reports.cohort_retention(_stored_fact(spark, sf_dir, "cohort_retention"))


def line_load_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines by how many days after their order they were loaded, to choose the lookback of refreshes."""
    b = Bronze.read(spark, sf_dir)
    return reports.line_load_delays(b.items, b.orders)


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of products in the same order, with their lift, for offers and shelf planning."""
    wh = _warehouse(spark, "baskets")
    b = Bronze.read(spark, sf_dir)
    lines = _current_lines(b, "order_id", "product_id").where("product_id is not null")
    sold = lines.select("order_id", "product_id").distinct().join(b.orders.select("order_id").distinct(), "order_id", "left_semi")
    return reports.bought_together(wh.write(sold, "staging", "baskets"))


def generate_sales(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Made-up orders and lines for every order day, drawn from the current users and catalog by the shop's rules."""
    b = Bronze.read(spark, sf_dir)
    days = _order_days(b.orders, "order_day")
    users = rank_stored(b.users().select(F.col("id").alias("user_id")).distinct(), [F.col("user_id").asc()],
                        new_run_folder(spark, "ranked_users"), "user_rank")
    catalog = rules.rank_by_price(_latest_products(b).select("id", "price", "category"), new_run_folder(spark, "ranked_products"))
    rates = rules.resolve_rates(days.withColumnRenamed("order_day", "rate_date"), read_table(spark, sf_dir, FX_RATES))
    return generator.generate_sales(days, users, catalog, read_table(spark, sf_dir, PROMO_WINDOWS), rates, seed)
