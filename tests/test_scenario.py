"""A hand-worked two-batch scenario through the stored, incremental model refresh.

Expected values are worked out by hand from the allocation, history and
refresh rules. Product 10 is beauty at 10.00, product 11 electronics at 20.00;
product 99 does not exist. All names and ids are made up for the test.
"""

import datetime as dt

from storehouse.plans.models import Bronze
from storehouse.plans.refresh import refresh
from storehouse.sources.schemas import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA
from storehouse.sources.warehouse import Warehouse

B1 = dt.datetime(2025, 1, 6, 2)
B2 = dt.datetime(2025, 1, 7, 2)
USERS = ("id long, firstName string, lastName string, email string, phone string, gender string, age long, "
         "birthDate date, role string, source string, ingestion_ts timestamp_ntz")
PRODUCTS = ("id long, title string, category string, brand string, price double, discountPercentage double, "
            "rating double, stock long, source string, ingestion_ts timestamp_ntz")


def _day(d):
    return dt.datetime(2025, 1, d, 2)


def _order(oid, user, day, cur, local, usd, status, ts):
    return (oid, user, _day(day), cur, local, usd, 0.0, "card", status, "shop", ts)


def _line(lid, oid, product, qty, price, day, ts):
    return (lid, oid, product, qty, price, 0, price, _day(day), "shop", ts)


def _user(uid, email, ts):
    return (uid, f"First{uid}", "Last", email, "1-1", "x", 30, dt.date(1995, 1, 1), "user", "api", ts)


BATCH1_ORDERS = [_order("A", 1, 4, "EUR", 30.0, 32.61, "completed", B1),
                 _order("B", 2, 4, "LKR", 30.0, 0.10, "returned", B1),
                 _order("C", 3, 5, "USD", 0.0, 0.0, "completed", B1)]
BATCH1_LINES = [_line("a1", "A", 10, 1, 10.0, 4, B1), _line("a2", "A", 11, 1, 20.0, 4, B1),
                _line("b1", "B", 10, 1, 10.0, 4, B1), _line("b2", "B", 10, 1, 10.0, 4, B1),
                _line("b3", "B", 10, 1, 10.0, 4, B1), _line("c1", "C", 99, 2, 0.0, 5, B1)]
BATCH2_ORDERS = [_order("D", 1, 6, "USD", 20.0, 20.0, "completed", B2),
                 _order("E", 2, 2, "USD", 10.0, 10.0, "completed", B2)]
BATCH2_LINES = [_line("d1", "D", 11, 1, 20.0, 6, B2), _line("e1", "E", 10, 1, 10.0, 2, B2),
                _line("a3", "A", 10, 1, 10.0, 4, B2)]
BATCH1_USERS = [_user(1, "one@x", B1), _user(2, "two@x", B1), _user(3, "three@x", B1)]
BATCH2_USERS = [_user(1, "ONE@x", B2), _user(2, "two@x", B2), _user(4, "four@x", B2)]


def _products(ts):
    return [(10, "Soap", "beauty", "b", 10.0, 0.0, 4.0, 5, "api", ts),
            (11, "Phone", "electronics", "b", 20.0, 0.0, 4.0, 5, "api", ts)]


def _bronze(spark, batches):
    orders, lines, users, products = [], [], [], []
    if batches >= 1:
        orders += BATCH1_ORDERS
        lines += BATCH1_LINES
        users += BATCH1_USERS
        products += _products(B1)
    if batches >= 2:
        orders += BATCH2_ORDERS
        lines += BATCH2_LINES
        users += BATCH2_USERS
        products += _products(B2)
    return Bronze(
        orders=spark.createDataFrame(orders, ORDERS_SCHEMA),
        items=spark.createDataFrame(lines, ORDER_ITEMS_SCHEMA),
        user_extracts=spark.createDataFrame(users, USERS),
        product_extracts=spark.createDataFrame(products, PRODUCTS),
    )


def _daily(tables):
    return {str(r.sale_date): (r.total_orders, r.total_items, r.total_amount_usd)
            for r in tables["agg_daily_sales"].collect()}


def _usd(tables):
    return {r.order_item_id: r.final_price_usd for r in tables["fct_sales"].collect()}


def test_batch_one(spark, tmp_path):
    out = refresh(Warehouse(spark, str(tmp_path)), _bronze(spark, 1))
    assert _usd(out) == {"a1": 10.87, "a2": 21.74, "b1": 0.03, "b2": 0.03, "b3": 0.03, "c1": 0.0}
    assert _daily(out) == {"2025-01-04": (2, 5, 32.7), "2025-01-05": (1, 2, 0.0)}
    cats = {(str(r.sale_date), r.category): (r.total_orders, r.total_items, r.total_amount_usd)
            for r in out["agg_sales_by_category"].collect()}
    assert cats == {("2025-01-04", "beauty"): (2, 4, 10.96), ("2025-01-04", "electronics"): (1, 1, 21.74),
                    ("2025-01-05", "Unknown"): (1, 2, 0.0)}
    assert sorted(r.customer_key for r in out["dim_customers"].collect()) == [1000001, 1000002, 1000003]
    assert {r.day_of_week_num for r in out["dim_date"].collect()} == {7, 1}


def test_batch_two_incremental_and_full(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    refresh(wh, _bronze(spark, 1))
    inc = refresh(wh, _bronze(spark, 2))
    dim = {r.customer_key: (r.user_id, r.valid_to, r.is_current) for r in inc["dim_customers"].collect()}
    assert dim == {
        1000001: (1, dt.date(2025, 1, 7), False), 1000002: (2, dt.date(9999, 12, 31), True),
        1000003: (3, dt.date(2025, 1, 7), False), 1000004: (1, dt.date(9999, 12, 31), True),
        1000005: (4, dt.date(9999, 12, 31), True),
    }
    fact = {r.order_item_id: r for r in inc["fct_sales"].collect()}
    assert len(fact) == 8 and "a3" not in fact
    assert (fact["a1"].final_price_usd, fact["a2"].final_price_usd) == (10.87, 21.74)
    assert (fact["a1"].customer_key, fact["d1"].customer_key) == (1000001, 1000004)
    daily = _daily(inc)
    assert "2025-01-02" not in daily
    assert daily["2025-01-04"] == (2, 5, 32.7) and daily["2025-01-06"] == (1, 1, 20.0)

    full = refresh(wh, _bronze(spark, 2), full_refresh=True)
    usd = _usd(full)
    assert len(usd) == 9 and (usd["a1"], usd["a2"], usd["a3"]) == (8.15, 16.31, 8.15)
    keys = {r.order_item_id: r.customer_key for r in full["fct_sales"].collect()}
    assert keys["a1"] == keys["d1"] == 1000004
    daily = _daily(full)
    assert daily["2025-01-02"] == (1, 1, 10.0) and daily["2025-01-04"] == (2, 6, 32.7)

    again = refresh(wh, _bronze(spark, 2), full_refresh=True)
    assert {k: v.count() for k, v in again.items()} == {k: v.count() for k, v in full.items()}


def test_replaying_load_days_equals_running_the_daily_job(spark, tmp_path):
    from storehouse.plans.refresh import load_days, replay_load_days
    bronze = _bronze(spark, 2)
    assert load_days(bronze) == [dt.date(2025, 1, 6), dt.date(2025, 1, 7)]
    replayed = replay_load_days(Warehouse(spark, str(tmp_path / "replay")), bronze)
    wh = Warehouse(spark, str(tmp_path / "daily"))
    refresh(wh, _bronze(spark, 1))
    daily = refresh(wh, bronze)
    for name in ("dim_customers", "fct_sales", "agg_daily_sales", "agg_sales_by_category"):
        assert sorted(map(tuple, replayed[name].collect())) == sorted(map(tuple, daily[name].collect()))
