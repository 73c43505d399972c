"""Data-quality checks find injected defects and pass clean rows."""

import datetime as dt

from pyspark.sql import functions as F

from storehouse.operators import quality as q


def test_row_checks_on_injected_defects(spark):
    fact = spark.createDataFrame(
        [("l1", 1, "completed"), ("l2", 0, "cancelled"), ("l3", -1, None), ("l4", None, "Completed "),
         ("l5", 2, "returned")],
        "order_item_id string, quantity long, order_status string")
    assert sorted(r.order_item_id for r in q.positive_quantity(fact).collect()) == ["l2", "l3", "l4"]
    bad_status = q.accepted_values(fact, "order_status", ["completed", "returned"])
    assert sorted(r.order_item_id for r in bad_status.collect()) == ["l2", "l4"]


def test_amounts_and_revenue(spark):
    orders = spark.createDataFrame([("o1", 0.0), ("o2", -5.0), ("o3", None), ("o4", 1.0)],
                                   "order_id string, total_amount_usd double")
    lines = spark.createDataFrame([("l1", 0.0), ("l2", 3.0)], "order_item_id string, final_price double")
    got = sorted((r.model_name, r.record_id) for r in q.positive_amounts(orders, lines).collect())
    assert got == [("stg_order_items", "l1"), ("stg_orders", "o1"), ("stg_orders", "o2")]
    daily = spark.createDataFrame([(dt.date(2025, 1, 1), -0.01), (dt.date(2025, 1, 2), 0.0),
                                   (dt.date(2025, 1, 3), None)], "sale_date date, total_amount_usd double")
    assert [r.sale_date for r in q.non_negative_revenue(daily).collect()] == [dt.date(2025, 1, 1)]


def test_unique_and_relationships_count_repeats_and_skip_nulls(spark):
    child = spark.createDataFrame([("a", 1), ("a", 1), ("b", 99), ("c", None), ("d", 99)], "id string, p long")
    parent = spark.createDataFrame([(1,), (2,)], "p long")
    dup = q.unique(child, "t", "id").collect()
    assert [(r.value, r.occurrences) for r in dup] == [("a", 2)]
    missing = q.relationships(child, F.col("p"), parent, F.col("p"), "child_to_parent").collect()
    assert [(r.child_key, r.occurrences) for r in missing] == [("99", 2)]


def test_not_null_counts_every_column_in_one_pass(spark):
    df = spark.createDataFrame([(None, "x"), ("", None), (None, None)], "a string, b string")
    got = {r.column_name: r.failures for r in q.not_null_counts(df, "t", ["a", "b"]).collect()}
    assert got == {"a": 2, "b": 2}
