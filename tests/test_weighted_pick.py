"""Product picks by price-tier weights equal a brute-force pick with exact fractions."""

import hashlib
from fractions import Fraction

import pytest

from storehouse.operators.rules import pick_by_price_tier


def _pick(n, u):
    top, total = n // 5, Fraction(0)
    for rank in range(1, n + 1):
        total += Fraction(6, 10 * top) if rank <= top else Fraction(4, 10 * (n - top))
        if total >= u:
            return rank * 7
    return n * 7 or None


@pytest.mark.parametrize("n", [0, 1, 4, 5, 23])
def test_picks_match_brute_force(spark, n):
    ranked = spark.createDataFrame([(rank * 7, rank) for rank in range(1, n + 1)], "id long, price_rank long")
    keys = spark.createDataFrame([(f"line-{i}",) for i in range(300)], "line string")
    rows = pick_by_price_tier(keys, "line", 7, ranked, "picked").collect()
    assert len(rows) == 300
    for row in rows:
        u = Fraction(int(hashlib.md5(f"{row.line}|7".encode()).hexdigest()[:8], 16), 1 << 32)
        assert row.u == float(u) and row.picked == _pick(n, u), row
