"""Plan shape: built-in expressions only, and filters and projections reach the scans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storehouse.operators import incremental
from storehouse.operators.history import scd2_replay, user_snapshots
from storehouse.operators.incremental import within_lookback
from storehouse.operators.lookups import as_lookup, keys_found
from storehouse.plans import gold, incremental_models, jobs, refresh
from storehouse.plans.models import Bronze
from storehouse.sources import landing
from storehouse.sources.schemas import ORDERS_SCHEMA
from storehouse.sources.warehouse import Warehouse
from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_evaluation(spark):
    plan = _plan(jobs.fct_sales_all_versions(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.fct_sales_all_versions(spark, data_dir("sf0.001")))
    assert "payment_method" not in plan
    assert "discount_amount" not in plan


def test_latest_extract_filter_is_pushed_into_the_scan(spark):
    plan = _plan(jobs.stg_users(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(ingestion_ts)" in plan


def test_the_fact_shuffles_its_lines_once(spark):
    b = Bronze.read(spark, data_dir("sf0.001"))
    keys = spark.createDataFrame([], "user_id long, customer_key long")
    products = spark.createDataFrame([], "product_id long, product_key string, category string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(gold.fct_sales(b.orders, b.items, keys, products))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_order = [line for line in plan.splitlines() if "Exchange hashpartitioning(order_id" in line]
    assert len(by_order) == 2  # orders and lines, once each
    assert "order_item_id" not in "".join(line for line in plan.splitlines() if "Exchange" in line)
    assert "SortAggregate" not in plan


def test_a_merge_shuffles_its_lines_once_and_leaves_other_lines_where_they_are(spark):
    first, second = (dt.datetime(2025, 1, day) for day in (1, 2))
    orders = spark.createDataFrame([(o, 1, first, "completed", "USD", 10.0, t) for o, t in (("kept", first), ("sent again", first), ("sent again", second))],
                                   "order_id string, user_id long, order_date timestamp_ntz, order_status string, currency string, "
                                   "total_amount_usd double, ingestion_ts timestamp_ntz")
    lines = spark.createDataFrame([(i, o, 7, 1, p, 0, p, t) for i, o, p, t in (
        ("a", "kept", 9.0, first), ("b", "sent again", 3.0, first), ("c", "sent again", 1.0, second))],
        "order_item_id string, order_id string, product_id long, quantity long, unit_price double, discount_pct long, "
        "final_price double, ingestion_ts timestamp_ntz")
    keys = spark.createDataFrame([], "user_id long, customer_key long")
    products = spark.createDataFrame([], "product_id long, product_key string, category string")
    delta = incremental_models.fact_delta(lines.where("order_item_id <> 'c'"), orders, lines, as_lookup(keys), as_lookup(products))
    moved = [line for line in _plan(delta).splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 2 and all("hashpartitioning(order_id" in line for line in moved)  # orders and lines, once each
    assert [(r.order_item_id, r.final_price_usd) for r in delta.collect()] == [("c", 2.5)]  # 1 of the order's 4
    found = keys_found(lines.select("order_id"), orders.where("order_id = 'kept'"), lambda hashes: hashes, most=0)
    assert [r.order_id for r in found.collect()] == ["kept"]


def test_a_history_shuffles_its_extracts_once(spark):
    plan = _plan(scd2_replay(user_snapshots(Bronze.read(spark, data_dir("sf0.001")).user_extracts)))
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line]) == 1


def test_merged_ids_are_checked_for_repeats_by_hash(spark, monkeypatch):
    ids = spark.createDataFrame([("a",), ("b",), (None,)], "order_item_id string")
    monkeypatch.setattr(type(ids), "collect", lambda self: pytest.fail("whole ids were grouped"))
    incremental.reject_duplicate_keys(ids, ["order_item_id"])


def test_a_daily_refresh_reads_only_recent_days(spark):
    fact = spark.read.parquet(f"{data_dir('sf0.001')}/bronze_orders.parquet")
    stored = spark.createDataFrame([(dt.date(2025, 6, 1),)], "sale_date date")
    plan = _plan(within_lookback(fact, "order_date", stored))
    assert "GreaterThanOrEqual(order_date,2025-05-31T00:00" in plan


def test_lines_of_a_very_active_user_are_spread_over_tasks(spark, tmp_path):
    n = 60_000
    ids = spark.range(n).select(F.col("id").cast("string").alias("order_id"), F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("user_id"))
    time = F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")
    orders = ids.select("*", time.alias("order_date"), F.lit("completed").alias("order_status"), F.lit("USD").alias("currency"),
                        F.lit(5.0).alias("total_amount_usd"), time.alias("ingestion_ts"))
    lines = ids.select(F.col("order_id").alias("order_item_id"), "order_id", F.lit(7).cast("long").alias("product_id"), F.lit(1).alias("quantity"),
                       F.lit(5.0).alias("unit_price"), F.lit(0).alias("discount_pct"), F.lit(5.0).alias("final_price"), time.alias("ingestion_ts"))
    versions = spark.range(n).select(F.col("id").alias("user_id"), (F.col("id") + 1).alias("customer_key"), time.alias("valid_from"))
    keys = refresh.stored_customer_keys(Warehouse(spark, str(tmp_path)), versions)
    settings = {"autoBroadcastJoinThreshold": "-1", "adaptive.autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "64k",
                "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "adaptive.coalescePartitions.enabled": "false", "shuffle.partitions": "16"}
    before = {name: spark.conf.get(f"spark.sql.{name}", None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        products = spark.createDataFrame([(7, "k", "c")], "product_id long, product_key string, category string")
        fact = gold.fct_sales(orders, lines, keys, products)
        assert len(fact.collect()) == n
        joins = [line for line in _plan(fact).split("== Initial Plan")[0].splitlines() if "SortMergeJoin" in line and "user_id" in line]
        assert joins and all("skew=true" in line for line in joins)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(f"spark.sql.{name}")
            else:
                spark.conf.set(f"spark.sql.{name}", value)


def test_a_filter_on_landed_lines_does_not_parse_them_again(spark):
    lines = spark.createDataFrame([("orders", "{}")], "entity string, line string")
    plan = landing.parse_lines(lines, ORDERS_SCHEMA).where("not _malformed").select("_record.*")._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan and not [x for x in plan.splitlines() if "Filter" in x and "from_json" in x]
