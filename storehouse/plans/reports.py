"""Operational reports over bronze and gold: load health, late data and sales breakdowns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.functions.money import sum_money

# DataSketches HLL precision: 2^14 buckets, about 0.8% standard error, and
# exact coupon counting for small cardinalities.
SKETCH_LG_K = 14


def bronze_high_water(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: newest load time, row count (repeats included) and number of loads."""
    parts = [
        df.agg(
            F.max("ingestion_ts").alias("high_water"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ingestion_ts").alias("loads"),
        ).select(F.lit(name).alias("table_name"), "high_water", "rows", "loads")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def twice_loaded_batches(df: DataFrame, table_name: str) -> DataFrame:
    """Load batches (rows sharing one load time) in which some whole row occurs more than once.

    Identical rows are counted with one aggregation over every column (NULLs
    group together), then summarised per batch.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_batch = copies.groupBy("ingestion_ts").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.max("_n").alias("_max")
    )
    return per_batch.where(F.col("_max") > 1).select(
        F.lit(table_name).alias("table_name"), "ingestion_ts", "rows", "distinct_rows"
    )


def late_lines(current_lines: DataFrame, current_orders: DataFrame, all_orders: DataFrame) -> DataFrame:
    """Current lines of current orders loaded after the order's first load, with the delay in hours."""
    first_load = all_orders.groupBy("order_id").agg(F.min("ingestion_ts").alias("order_loaded"))
    lines = current_lines.select("order_item_id", "order_id", F.col("ingestion_ts").alias("line_loaded"))
    joined = lines.join(current_orders.select("order_id"), "order_id", "left_semi").join(first_load, "order_id")
    delay = F.timestamp_diff("MICROSECOND", F.col("order_loaded"), F.col("line_loaded")).cast("double") / 3.6e9
    return joined.where(F.col("line_loaded") > F.col("order_loaded")).select(
        "order_item_id", "order_id", "order_loaded", "line_loaded", delay.alias("delay_hours")
    )


def segment_daily_sales(fact: DataFrame, segments: DataFrame) -> DataFrame:
    """Daily distinct orders and USD revenue per customer segment ('unknown' without one)."""
    f = fact.where(F.col("order_date").isNotNull()).join(segments.select("user_id", "segment"), "user_id", "left")
    return f.groupBy(
        F.to_date("order_date").alias("sale_date"), F.coalesce(F.col("segment"), F.lit("unknown")).alias("segment")
    ).agg(F.count_distinct("order_id").alias("total_orders"), sum_money("final_price_usd").alias("total_amount_usd"))


def category_return_rates(fact: DataFrame) -> DataFrame:
    """Per category ('Unknown' for NULL): orders, returned orders and their share.

    Orders are first reduced to one row per (category, order) so the final
    aggregation only counts.
    """
    per_order = fact.groupBy(
        F.coalesce(F.col("category"), F.lit("Unknown")).alias("category"), "order_id"
    ).agg(F.max((F.col("order_status") == "returned").cast("int")).alias("_returned"))
    per_order = per_order.where(F.col("order_id").isNotNull())
    agg = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("_returned"), F.lit(0)).cast("bigint").alias("returned_orders")
    )
    return agg.select("category", "orders", "returned_orders",
                      (F.col("returned_orders") / F.col("orders")).cast("double").alias("return_rate"))


def daily_order_sketches(fact: DataFrame) -> DataFrame:
    """Per non-NULL sale date: a mergeable HLL sketch of its order ids.

    Sketches from separate batches combine with ``hll_union_agg``, which is how
    a stream keeps an approximate distinct count without holding order ids.
    """
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("sale_date"))
        .agg(F.hll_sketch_agg("order_id", SKETCH_LG_K).alias("sketch"))
    )


def approx_daily_distinct_orders(fact: DataFrame) -> DataFrame:
    """Per sale date: estimated distinct orders from the day's sketch."""
    return daily_order_sketches(fact).select(
        "sale_date", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_orders")
    )


def daily_revenue_by_currency(fact: DataFrame) -> DataFrame:
    """Per order day and order currency: distinct orders, local revenue and USD revenue, exact in cents.

    Local amounts of different currencies are never added together; NULL
    currency and NULL day form their own groups.
    """
    return fact.groupBy(F.to_date("order_date").alias("sale_date"), "currency").agg(
        F.count_distinct("order_id").alias("total_orders"),
        sum_money("final_price_local").alias("revenue_local"),
        sum_money("final_price_usd").alias("revenue_usd"),
    )


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per user on the fact: distinct orders, lines, USD revenue (exact in cents), first and last order time."""
    return fact.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        sum_money("final_price_usd").alias("revenue_usd"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def status_corrections(orders: DataFrame) -> DataFrame:
    """First-loaded orders with the status and load time of their latest record; other columns stay as first loaded."""
    updated = ["order_status", "ingestion_ts"]
    found = orders.groupBy("order_id").agg(
        F.min_by(F.struct(*orders.columns), "ingestion_ts").alias("first"), F.max_by(F.struct(*updated), "ingestion_ts").alias("last"))
    return found.select(*(F.col(f"last.{c}" if c in updated else f"first.{c}").alias(c) for c in orders.columns))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers of each first-order month who ordered ``months_since`` months later, and their share of the cohort.

    Lines are first reduced to one row per customer and month, so a customer
    with very many orders costs no more than any other.
    """
    months = F.year("order_date") * 12 + F.month("order_date") - 1
    active = fact.where("user_id is not null and order_date is not null").select("user_id", months.alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("first"))
    sizes = cohorts.groupBy("first").agg(F.count("*").alias("cohort_size"))
    counts = active.join(cohorts, "user_id").groupBy("first", (F.col("month") - F.col("first")).cast("bigint").alias("months_since")).agg(
        F.count("*").alias("active_customers"))
    name = F.concat_ws("-", F.floor(F.col("first") / 12).cast("string"), F.lpad((F.col("first") % 12 + 1).cast("string"), 2, "0"))
    return counts.join(sizes, "first").select(
        name.alias("cohort_month"), "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"))


def not_loaded(landed: DataFrame, bronze: DataFrame, entity: str, key: str) -> DataFrame:
    """Distinct landed records that ``bronze`` holds less often than they landed, equal in every column.

    ``landed`` has the columns of ``bronze`` and ``dt``, the day under which a
    record landed. Bronze is read only from the earliest landed load time on.
    """
    columns = [c for c in landed.columns if c != "dt"]
    loaded_at = F.col("ingestion_ts")
    recent = bronze.where(loaded_at.isNull() | (loaded_at >= landed.agg(F.min("ingestion_ts")).scalar()))
    both = landed.select(*columns, "dt", F.lit(1).alias("_landed"), F.lit(0).alias("_loaded")).unionByName(
        recent.select(*columns, F.lit(None).cast("date").alias("dt"), F.lit(0).alias("_landed"), F.lit(1).alias("_loaded")))
    counted = both.groupBy(*columns).agg(F.min("dt").alias("first_dt"), F.sum("_landed").alias("landed"), F.sum("_loaded").alias("loaded"))
    return counted.where("landed > loaded").select(
        F.lit(entity).alias("entity"), F.col(key).alias("record_id"), "ingestion_ts", "first_dt", "landed", "loaded")


def line_load_delays(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines by the days between the first load of their order and their own load.

    An incremental refresh that looks back n days misses the lines with longer
    delays. Lines of orders that were never loaded are left out.
    """
    first = orders.groupBy("order_id").agg(F.to_date(F.min("ingestion_ts")).alias("order_loaded"))
    loaded = lines.select("order_id", "order_item_id", F.to_date("ingestion_ts").alias("line_loaded")).distinct()
    delay = F.date_diff("line_loaded", "order_loaded").cast("bigint")
    return loaded.join(first, "order_id").groupBy(delay.alias("delay_days")).agg(F.count_distinct("order_item_id").alias("lines"))


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance (``lift``).

    ``baskets`` has one row per order and product, each pair of which is
    counted before the shuffle by product. It should be a stored table: it is
    read for the pairs, for the orders of each product, and for all orders.
    """
    one, other = (baskets.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = one.join(other, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"))
    per_product = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    for side in "ab":
        pairs = pairs.join(per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    orders = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
