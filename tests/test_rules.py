"""Business rules on small made-up rows with hand-worked expected values."""

import datetime as dt

from storehouse.operators import rules


def test_promotion_points_add_up_and_price_the_line(spark):
    # Made-up promotion days and catalog for the test.
    promos = spark.createDataFrame([("autumn", 11, 25, 20), ("extra", 11, 25, 0), ("summer", 7, 4, 10)],
                                   "promo_name string, promo_month long, promo_day long, extra_discount long")
    lines = spark.createDataFrame([("l1", dt.datetime(2025, 11, 25, 2), 10), ("l2", dt.datetime(2025, 11, 26, 2), 5),
                                   ("l3", dt.datetime(2025, 7, 4, 2), None)],
                                  "order_item_id string, order_date timestamp_ntz, discount_pct long")
    got = {r.order_item_id: (r.promo_points, r.effective_pct) for r in rules.apply_promotions(lines, promos).collect()}
    assert got == {"l1": (20, 30), "l2": (0, 5), "l3": (10, None)}

    catalog = spark.createDataFrame([(1, 20.0, dt.datetime(2025, 1, 1)), (1, 25.0, dt.datetime(2025, 12, 1))],
                                    "id long, price double, ingestion_ts timestamp_ntz")
    priced_lines = spark.createDataFrame([("l1", 1, 2, 30, dt.datetime(2025, 11, 25, 2))],
                                         "order_item_id string, product_id long, quantity long, discount_pct long, "
                                         "order_date timestamp_ntz")
    row = rules.price_lines(priced_lines, catalog).collect()[0]
    assert (row.price, row.net_amount, row.discount_amount) == (20.0, 28.0, 12.0)


def test_expected_volume_multipliers(spark):
    days = [dt.date(2025, 1, 6), dt.date(2025, 1, 4), dt.date(2025, 1, 27), dt.date(2025, 1, 25),
            dt.date(2025, 11, 25), dt.date(2023, 11, 25)]
    df = spark.createDataFrame([(d,) for d in days], "order_day date")
    got = {r.order_day: r.expected_orders for r in rules.expected_volume(df).collect()}
    assert [got[d] for d in days] == [200, 260, 240, 312, 720, 936]


def test_price_tier_weights(spark, tmp_path):
    ten = spark.createDataFrame([(i, float(100 - i)) for i in range(1, 11)], "id long, price double")
    w = {r.id: r.weight for r in rules.price_tier_weights(rules.rank_by_price(ten, f"{tmp_path}/ten")).collect()}
    assert sorted(w.values()) == [0.05] * 8 + [0.3] * 2 and w[1] == w[2] == 0.3
    four = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None), (4, 9.0)], "id long, price double")
    ranked = {r.id: (r.price_rank, r.weight) for r in rules.price_tier_weights(rules.rank_by_price(four, f"{tmp_path}/four")).collect()}
    assert ranked == {4: (1, 0.1), 1: (2, 0.1), 2: (3, 0.1), 3: (4, 0.1)}


def test_rates_fall_back_together_when_one_live_rate_is_missing(spark):
    # Made-up rate fetches for the test.
    fx = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "EUR", 0.95, dt.datetime(2025, 1, 1, 1)),
         (dt.date(2025, 1, 2), "EUR", 0.95, dt.datetime(2025, 1, 2, 1)),
         (dt.date(2025, 1, 2), "LKR", 300.0, dt.datetime(2025, 1, 2, 1)),
         (dt.date(2025, 1, 2), "LKR", 301.0, dt.datetime(2025, 1, 2, 2))],
        "rate_date date, currency string, rate double, fetched_ts timestamp_ntz")
    days = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 2),)], "rate_date date")
    got = {(r.rate_date.day, r.currency): (r.rate, r.is_fallback) for r in rules.resolve_rates(days, fx).collect()}
    assert got == {(1, "USD"): (1.0, True), (1, "EUR"): (0.92, True), (1, "LKR"): (310.0, True),
                   (2, "USD"): (1.0, False), (2, "EUR"): (0.95, False), (2, "LKR"): (301.0, False)}


def test_extract_in_force_changes_within_a_day(spark):
    times = [dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 3, 12), dt.datetime(2025, 1, 3, 18)]
    extracts = spark.createDataFrame([(t,) for t in times * 2], "ingestion_ts timestamp_ntz")
    at = {dt.datetime(2024, 12, 31): None, times[0]: times[0], dt.datetime(2025, 1, 3, 11): times[0], times[1]: times[1],
          dt.datetime(2025, 1, 3, 17): times[1], times[2]: times[2], dt.datetime(2026, 5, 1): times[2], None: None}
    lines = spark.createDataFrame([(t,) for t in at], "at timestamp_ntz")
    joined = rules.extract_in_force(lines, extracts, "at")
    assert {r["at"]: r.extract_ts for r in joined.collect()} == at
    assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()
