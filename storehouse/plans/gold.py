"""Gold star schema: product and date dimensions, the sales fact and its aggregates.

Every function is a pure DataFrame transformation; storing is left to the
caller (see ``storehouse.plans.refresh``).

Plan shape of the fact: orders and lines are each shuffled once, by
``order_id``. Picking the latest records, joining lines to their order and
summing the order's line total (the allocation denominator) all work within
that partitioning. The two dimension lookups are left joins that adaptive execution
turns into broadcasts when the dimension measures below the broadcast
threshold at run time, and into skew-split sort-merge joins otherwise (one
product or one user can hold a large share of all lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storehouse.functions.keys import surrogate_key
from storehouse.functions.money import allocate_usd, sum_money, to_micros
from storehouse.operators.current import latest_in_group
from storehouse.sources.schemas import FACT_COLUMNS

# Bronze columns the fact reads; projecting them before the latest-row
# aggregation keeps the Parquet scans narrow.
FACT_ORDER_COLUMNS = [
    "order_id", "user_id", "order_date", "order_status", "currency", "total_amount_usd", "ingestion_ts",
]
FACT_LINE_COLUMNS = [
    "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct", "final_price",
    "ingestion_ts",
]


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Current-state product dimension keyed by MD5 of the product id's decimal text."""
    return stg_products.dropDuplicates(["product_id"]).select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "title",
        "category",
        "brand",
        "price",
        "discount_percentage",
        "rating",
        "stock",
    )


def dim_date(stg_orders: DataFrame) -> DataFrame:
    """Calendar attributes for each observed order date (gaps are not filled)."""
    days = stg_orders.select(F.to_date("order_date").alias("date_day")).where(F.col("date_day").isNotNull()).distinct()
    return days.select(
        "date_day",
        F.year("date_day").cast("bigint").alias("year_num"),
        F.month("date_day").cast("bigint").alias("month_num"),
        F.dayofmonth("date_day").cast("bigint").alias("day_of_month"),
        F.date_format("date_day", "EEEE").alias("day_of_week_name"),
        F.dayofweek("date_day").cast("bigint").alias("day_of_week_num"),
        F.date_format("date_day", "yyyy-MM").alias("year_month"),
    )


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per order: exact sum of line prices in micro-units, line count and priced-line count."""
    return lines.groupBy("order_id").agg(
        F.sum(to_micros("final_price")).alias("line_total_micros"),
        F.count(F.lit(1)).alias("lines"),
        F.count("final_price").alias("priced_lines"),
    )


def _fact_rows(lines: DataFrame, orders: DataFrame, loaded_after: Column | None) -> DataFrame:
    o = orders.select(
        "order_id", "user_id", "order_date", "order_status", "currency", "total_amount_usd", "ingestion_ts",
    )
    i = lines.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct", "final_price",
        *([] if loaded_after is None else [F.col("ingestion_ts").alias("_line_loaded")]),
    )
    rows = i.join(o, "order_id", "inner").withColumn(
        "_line_total", F.sum(to_micros("final_price")).over(Window.partitionBy("order_id"))
    )
    return rows if loaded_after is None else rows.where(F.col("_line_loaded") > loaded_after)


def _finish_fact(rows: DataFrame, customer_keys: DataFrame, products: DataFrame) -> DataFrame:
    prod = products.select("product_id", "product_key", "category")
    with_dims = rows.join(customer_keys, "user_id", "left").join(prod, "product_id", "left")
    return with_dims.select(
        "order_item_id", "order_id", "user_id", "customer_key", "product_id", "product_key", "category",
        "order_date", "order_status", "currency", "quantity", "unit_price", "discount_pct",
        F.col("final_price").alias("final_price_local"),
        allocate_usd("final_price", F.col("_line_total"), "total_amount_usd").alias("final_price_usd"),
        "ingestion_ts",
    ).select(*FACT_COLUMNS)


def fct_sales(orders: DataFrame, lines: DataFrame, customer_keys: DataFrame, products: DataFrame,
              loaded_after: Column | None = None, already_current: bool = False) -> DataFrame:
    """Line-level sales fact.

    ``orders`` and ``lines`` are bronze (every load) unless ``already_current``;
    the latest record of each key is used. ``customer_keys`` maps ``user_id``
    to ``customer_key`` (one row per user for one fact row per line, or every
    version to join all of them). ``products`` is ``dim_products``.
    ``lines`` must hold all lines of each order, whose sum is the allocation
    denominator. With ``loaded_after``, as in an incremental run, lines loaded
    up to then count in that sum alone and don't become rows.
    """
    if not already_current:
        # Rows without an order never join. Rows of one line id are copies, so they share an order.
        orders = latest_in_group(orders.select(*FACT_ORDER_COLUMNS), "order_id", "order_id")
        lines = latest_in_group(lines.select(*FACT_LINE_COLUMNS).where("order_id is not null"), "order_id", "order_item_id")
    return _finish_fact(_fact_rows(lines, orders, loaded_after), customer_keys, products)


def _sales_aggregates():
    return [
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_items"),
        sum_money("final_price_usd").alias("total_amount_usd"),
    ]


def agg_daily_sales(fact: DataFrame) -> DataFrame:
    """Per calendar day: distinct orders, units and USD revenue (returned orders included)."""
    return fact.groupBy(F.to_date("order_date").alias("sale_date")).agg(*_sales_aggregates())


def agg_sales_by_category(fact: DataFrame) -> DataFrame:
    """Per day and category (NULL becomes 'Unknown'): distinct orders, units and USD revenue."""
    return fact.groupBy(
        F.to_date("order_date").alias("sale_date"),
        F.coalesce(F.col("category"), F.lit("Unknown")).alias("category"),
    ).agg(*_sales_aggregates())
