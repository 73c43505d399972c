"""Exact money arithmetic against a Python Decimal brute force, including odd values."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storehouse.functions.money import allocate_usd, div_round_half_away, sum_money, to_micros


def _half_away(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _expected_share(line, total, usd):
    if line is None or usd is None:
        return None
    if total is None or total == 0:
        return 0.0
    return float(_half_away(Decimal(str(line)) * Decimal(str(usd)) / Decimal(str(total))))


def test_allocation_rules_on_odd_rows(spark):
    rows = [
        (10.0, 30.0, 32.61),     # ordinary share
        (10.0, 30.0, 0.10),      # a cent is lost to rounding
        (20.0, 40.0, 0.05),      # exact half cent rounds away from zero
        (-20.0, 40.0, 0.05),     # negative line rounds away from zero too
        (None, 30.0, 10.0),      # missing line amount
        (10.0, None, 10.0),      # order without priced lines
        (10.0, 0.0, 10.0),       # zero denominator
        (10.0, 30.0, None),      # missing USD total
        (0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "line double, total double, usd double")
    out = df.select(allocate_usd("line", to_micros("total"), "usd").alias("x")).collect()
    assert [r.x for r in out] == [_expected_share(*r) for r in rows]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
                min_size=1, max_size=20))
def test_integral_division_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.q for r in df.select(div_round_half_away(F.col("n"), F.col("d")).alias("q")).collect()]
    want = [int((Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


def test_sum_is_exact_in_cents(spark):
    # 0.1 + 0.2 in floating point is 0.30000000000000004; in cents it is 0.30.
    df = spark.createDataFrame([(1, 0.1), (1, 0.2), (1, None), (2, None)], "g int, x double")
    got = {r.g: r.s for r in df.groupBy("g").agg(sum_money("x").alias("s")).collect()}
    assert got == {1: 0.3, 2: None}
