"""Column-level helpers shared by every operator."""

from storehouse.functions.money import (
    allocate_usd,
    cents_to_double,
    div_round_half_away,
    round_micros_to_cents,
    sum_money,
    to_micros,
)
from storehouse.functions.keys import surrogate_key, uniform_draw
from storehouse.functions.calendar import (
    FAR_FUTURE_DATE,
    WATERMARK_FLOOR,
    ntz_literal,
    parse_iso_utc,
)

__all__ = [
    "allocate_usd",
    "cents_to_double",
    "div_round_half_away",
    "round_micros_to_cents",
    "sum_money",
    "to_micros",
    "surrogate_key",
    "uniform_draw",
    "FAR_FUTURE_DATE",
    "WATERMARK_FLOOR",
    "ntz_literal",
    "parse_iso_utc",
]
