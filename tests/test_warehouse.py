"""Stored tables: empty ones, interrupted replacements, late refreshes and published views."""

import datetime as dt

from storehouse.plans.refresh import refresh
from storehouse.sources.warehouse import Warehouse
from tests.compare import spark_rows
from tests.test_scenario import B1, B2, _bronze, _user


def test_an_empty_table_reads_back_with_its_schema(spark, tmp_path):
    frame = spark.createDataFrame([], "day date, n long, tags array<string>")
    for part in (None, ["day"]):
        Warehouse(spark, str(tmp_path)).write(frame, "gold", "t", partition_by=part)
        again = Warehouse(spark, str(tmp_path)).read("gold", "t")
        assert again.count() == 0 and [(f.name, f.dataType) for f in again.schema] == [(f.name, f.dataType) for f in frame.schema]
    assert Warehouse(spark, str(tmp_path)).read("gold", "other") is None


def test_one_late_refresh_equals_daily_ones(spark, tmp_path):
    both = _bronze(spark, 2)
    third = spark.createDataFrame([_user(1, "one@x", dt.datetime(2025, 1, 8, 2))], both.user_extracts.schema)
    late = type(both)(both.orders, both.items, both.user_extracts.unionByName(third), both.product_extracts)
    daily, once = Warehouse(spark, f"{tmp_path}/daily"), Warehouse(spark, f"{tmp_path}/once")
    for time in (B1, B2, dt.datetime(2025, 1, 8, 2)):
        by_day = refresh(daily, late.as_of(time))
    refresh(once, late.as_of(B1))
    caught_up = refresh(once, late)
    assert caught_up["scd_customers"].count() > 4
    for name in ("scd_customers", "dim_customers"):
        drop = [c for c in ("customer_key",) if c in by_day[name].columns]  # keys follow the order of arrival
        assert spark_rows(caught_up[name].drop(*drop)) == spark_rows(by_day[name].drop(*drop))


def test_views_show_current_bronze_only(spark, tmp_path):
    refresh(Warehouse(spark, f"{tmp_path}/a"), _bronze(spark, 2))
    assert spark.table("stg_orders").count() == 5
    refresh(Warehouse(spark, f"{tmp_path}/b"), _bronze(spark, 2).as_of(B1))
    refresh(Warehouse(spark, f"{tmp_path}/c"), _bronze(spark, 1), until="stg_products")
    assert spark.table("stg_orders").count() == 5


def test_random_ids_take_little_more_than_their_digits(spark, tmp_path):
    ids = spark.range(20_000).selectExpr("md5(string(id)) as order_id").coalesce(1)
    Warehouse(spark, str(tmp_path)).write(ids, "gold", "ids")
    stored = sum(f.stat().st_size for f in tmp_path.glob("gold/ids/*/*.parquet"))
    assert stored < 20_000 * 20  # 32 hex digits hold 16 bytes
