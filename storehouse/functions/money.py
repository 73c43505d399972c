"""Exact money arithmetic on Spark columns.

Money arrives as doubles. Floating-point rounding disagrees between engines at
half-cent ties, so every computation here converts amounts to integer
micro-units (10^-6 of the currency unit) held in ``DECIMAL(38,0)``, does exact
integer arithmetic, and rounds half away from zero with an integral division.
Only the final result goes back to a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000
MICROS_PER_CENT = 10_000

_INT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_micros(amount: Column | str) -> Column:
    """Amount as an exact integer count of micro-units (NULL stays NULL)."""
    exact = _col(amount).cast("decimal(38,6)")
    return (exact * F.lit(MICROS_PER_UNIT)).cast(_INT)


def div_round_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, as an exact integer.

    Both inputs are integral (long or ``DECIMAL(38,0)``). The magnitude is
    ``(2|n| + |d|) div 2|d|``; the sign is that of ``n * d``. NULL when either
    input is NULL or ``den`` is zero.
    """
    n = num.cast(_INT)
    d = den.cast(_INT)
    two = F.lit(2).cast(_INT)
    magnitude = F.call_function("div", F.abs(n) * two + F.abs(d), F.abs(d) * two)
    negative = (n < 0) != (d < 0)
    return F.when(d == 0, F.lit(None)).when(negative, -magnitude).otherwise(magnitude).cast("bigint")


def round_micros_to_cents(micros: Column) -> Column:
    """Micro-units rounded half away from zero to whole cents (a long)."""
    return div_round_half_away(micros, F.lit(MICROS_PER_CENT))


def cents_to_double(cents: Column) -> Column:
    """Whole cents back to a currency amount as a double."""
    return cents.cast("double") / F.lit(100.0)


def sum_money(amount: Column | str) -> Column:
    """Aggregate: exact sum of non-NULL amounts rounded half away from zero to cents.

    NULL when every input is NULL. Partial aggregation stays map-side because
    the buffer is a fixed-width decimal.
    """
    return cents_to_double(round_micros_to_cents(F.sum(to_micros(amount))))


def allocate_usd(line_amount: Column | str, order_line_total_micros: Column, order_usd: Column | str) -> Column:
    """Share of an order's USD total for one line, rounded to cents.

    NULL if the line amount or the USD total is NULL; 0 if the order's line
    total is NULL or zero; otherwise ``line * usd / total`` computed exactly and
    rounded half away from zero. ``order_line_total_micros`` is the sum of the
    order's line amounts in micro-units.
    """
    line = to_micros(line_amount)
    usd = to_micros(order_usd)
    total = order_line_total_micros.cast(_INT)
    share = div_round_half_away(line * usd, total * F.lit(MICROS_PER_CENT).cast(_INT))
    return (
        F.when(line.isNull() | usd.isNull(), F.lit(None).cast("double"))
        .when(total.isNull() | (total == 0), F.lit(0.0))
        .otherwise(cents_to_double(share))
    )
