"""Jobs on small made-up bronze tables with results worked out by hand."""

import datetime as dt
import hashlib

import pytest

from storehouse.plans import jobs
from storehouse.plans.parameters import SEED
from storehouse.sources.schemas import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA
from tests.test_scenario import PRODUCTS, USERS, _user


def at(day, hour=2):
    return dt.datetime(2025, 1, day, hour)


def order(name, user, day, currency, local, status="completed", loaded=None, usd=None):
    return (name, user, at(day), currency, local, usd, 0.0, "card", status, "shop", loaded or at(day + 1))


def line(name, of, product, quantity, price, discount, day, loaded=None):
    paid = None if price is None else price * quantity * (100 - discount) / 100
    return (name, of, product, quantity, price, discount, paid, at(day), "shop", loaded or at(day + 1))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("bronze")
    tables = {
        "bronze_orders": spark.createDataFrame([
            order("A", 1, 4, "EUR", 19.0, usd=20.0), order("A", None, 4, "EUR", 99.0, "returned", at(8)),
            order("B", 2, 5, "LKR", 610.0, usd=1.97), order("C", 3, 6, "usd", 5.0), order("D", 9, 6, "USD", None)], ORDERS_SCHEMA),
        "bronze_order_items": spark.createDataFrame([
            line("a1", "A", 11, 2, 9.99, 5, 4), line("a2", "A", 10, 1, 0.01, 50, 4), line("b1", "B", 10, 3, 1.0, 0, 5, at(9)),
            line("b2", "B", 11, 1, None, 0, 5), line("c1", "C", 99, 1, 5.0, 0, 6), line("x1", "X", 10, 1, 5.0, 0, 6)], ORDER_ITEMS_SCHEMA),
        "user_extracts": spark.createDataFrame([_user(1, "one@x", at(1)), _user(2, "two@x", at(1)), _user(3, "three@x", at(1)),
                                                _user(1, "one@x", at(5, 3)), _user(2, "new@x", at(5, 3)), _user(3, "new@x", at(5, 3))], USERS),
        "product_extracts": spark.createDataFrame([(10, "Soap", "beauty", "b", 10.0, 0.0, 4.0, 5, "api", at(1)),
                                                   (11, "Phone", "Electronics", "b", 20.0, 0.0, 4.0, 5, "api", at(1))], PRODUCTS),
        "fx_rates": spark.createDataFrame([(at(4).date(), "USD", "EUR", 0.95, at(4)), (at(4).date(), "USD", "LKR", 300.0, at(4)),
                                           (at(5).date(), "USD", "EUR", 0.5, at(5))],
                                          "rate_date date, base_currency string, currency string, rate double, fetched_ts timestamp_ntz"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def rows(frame, *columns):
    return {tuple(row) for row in frame.select(*columns).collect()}


def test_convert_to_usd(spark, folder):
    # 4 January has live rates (99 / 0.95); 5 January lacks one, so all fall back (610 / 310); codes match exactly.
    assert rows(jobs.convert_to_usd(spark, folder), "order_id", "rate", "usd_amount") == {
        ("A", 0.95, 104.21), ("B", 310.0, 1.97), ("C", None, None), ("D", None, None)}


def test_rollup_orders(spark, folder):
    # A: 2 x 9.99 x 0.95 + 0.005 = 18.986, of which 0.999 + 0.005 off. B: the line without a price counts as a line alone.
    assert rows(jobs.rollup_orders(spark, folder), "order_id", "net_total", "discount_total", "lines") == {
        ("A", 18.99, 1.0, 2), ("B", 3.0, 0.0, 2), ("C", 5.0, 0.0, 1), ("X", 5.0, 0.0, 1)}


def test_status_corrections_touch_two_columns(spark, folder):
    assert ("A", 1, 19.0, "returned", at(8)) in rows(
        jobs.order_status_corrections(spark, folder), "order_id", "user_id", "total_amount_local", "order_status", "ingestion_ts")


def test_late_lines(spark, folder):
    assert rows(jobs.late_line_report(spark, folder), "order_item_id", "delay_hours") == {("b1", 72.0)}


def test_versions_at_the_time_of_sale(spark, folder):
    # The second extract came on 5 January at 3:00, an hour after order B. A's latest record has no user; c1's user changed by then.
    assert rows(jobs.sales_by_customer_version_as_of(spark, folder), "order_item_id", "email") == {
        ("a1", None), ("a2", None), ("b1", "two@x"), ("b2", "two@x"), ("c1", "new@x")}


def draw(key):
    return int(hashlib.md5(f"{key}|{SEED}".encode()).hexdigest()[:8], 16) / 2**32


def test_draws_decide_samples_and_returns(spark, folder):
    rate = {u: 0.7 if draw(u) < 0.2 else 0.4 if draw(u) < 0.7 else 0.15 for u in (1, 2, 3)}
    assert rows(jobs.sample_by_segment(spark, folder), "order_id") == {(o,) for o, u in (("B", 2), ("C", 3)) if draw(o) <= rate[u]}
    risk = {"A": 0.05, "B": 0.08, "C": 0.05, "X": 0.05}  # by the category of the order's last line
    assert rows(jobs.return_risk(spark, folder), "order_id", "rate", "flagged") == {(o, r, draw(o) < r) for o, r in risk.items()}


def test_cohorts(spark, folder):
    assert rows(jobs.customer_cohort_retention(spark, folder), "cohort_month", "months_since", "active_customers", "cohort_size",
                "retention_rate") == {("2025-01", 0, 2, 2, 1.0)}


def test_build_and_check_reports_every_check(spark, folder):
    report = {tuple(r)[:3]: (r.failures, r.passed) for r in jobs.build_and_check(spark, folder).collect()}
    assert len(report) == 44
    failed = {key: failures for key, (failures, passed) in report.items() if not passed}
    assert failed == {
        ("stg_orders", "not_null", "user_id"): 1, ("stg_orders", "unique", "order_id"): 1, ("stg_orders", "relationships", "user_id"): 1,
        ("stg_order_items", "relationships", "order_id"): 1, ("stg_order_items", "relationships", "product_id"): 1,
        ("fct_sales", "not_null", "user_id"): 2, ("fct_sales", "relationships", "product_id"): 1}
