"""Jobs whose result has no exact SQL statement: checked against brute force or by their laws."""

import datetime as dt

from pyspark.sql import functions as F

from storehouse.plans import jobs, reports
from storehouse.plans.reports import approx_daily_distinct_orders
from tests.compare import data_dir


def test_approximate_distinct_orders_are_close_and_exact_for_small_days(spark):
    folder = data_dir("sf0.01")
    approx = jobs.approx_daily_distinct_orders(spark, folder)
    exact = jobs.agg_daily_sales(spark, folder).where(F.col("sale_date").isNotNull())
    rows = approx.join(exact, "sale_date", "full_outer").collect()
    assert rows and all(r.approx_orders is not None and r.total_orders is not None for r in rows)
    for r in rows:
        if r.total_orders <= 100:
            assert r.approx_orders == r.total_orders
        else:
            assert abs(r.approx_orders - r.total_orders) <= 0.05 * r.total_orders


def test_approximate_distinct_on_large_made_up_groups(spark):
    # Made-up order ids: one day with 5,000 orders, one with 37, one order repeated on many lines.
    big = spark.range(5000).select(F.lit("2025-01-01").cast("timestamp_ntz").alias("order_date"),
                                   F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_id"))
    small = spark.range(3700).select(F.lit("2025-01-02").cast("timestamp_ntz").alias("order_date"),
                                     F.concat(F.lit("s"), (F.col("id") % 37).cast("string")).alias("order_id"))
    got = {str(r.sale_date): r.approx_orders for r in approx_daily_distinct_orders(big.unionByName(small)).collect()}
    assert got["2025-01-02"] == 37
    assert abs(got["2025-01-01"] - 5000) <= 250


def test_inferred_landing_schema_lists_every_entity(spark):
    rows = jobs.infer_landing_schema(spark, data_dir("sf0.01")).collect()
    fields = {(r.entity, r.field_name) for r in rows}
    assert {("orders", "order_id"), ("order_items", "order_item_id")} <= fields
    assert any(r.entity == "users_api" and r.field_name == "users" and r.data_type.startswith("array<struct")
               for r in rows)


def test_records_changed_or_missing_on_their_way_are_reported(spark):
    schema = "order_id string, currency string, ingestion_ts timestamp_ntz"
    t, day = dt.datetime(2025, 1, 2), dt.date(2025, 1, 1)
    landed = [("a", "USD", t), ("a", "USD", t), ("b", None, t), ("c", "USD", None), ("d", "EUR", t)]
    bronze = spark.createDataFrame([("a", "USD", t), ("b", None, t), ("b", None, t), ("d", "eur", t), ("e", "USD", t)], schema)
    frame = spark.createDataFrame([(*row, day) for row in landed], schema + ", dt date")
    got = reports.not_loaded(frame, bronze, "orders", "order_id")
    assert {tuple(r)[1:] for r in got.collect()} == {("a", t, day, 2, 1), ("c", None, day, 1, 0), ("d", t, day, 1, 0)}
    missing = spark.createDataFrame([landed[0], landed[3], landed[4]], schema)
    assert reports.not_loaded(frame, bronze.union(missing), "orders", "order_id").count() == 0
