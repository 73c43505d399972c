"""Retail business rules as DataFrame operators.

Pricing, promotions, currency conversion, expected order volume, pick
weights, segment draws, sampling and return risk. Every random choice is a
reproducible draw ``u(key, seed)`` (see ``storehouse.functions.keys``), so a
rerun or a different partitioning gives the same answer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storehouse.functions.keys import uniform_draw
from storehouse.functions.money import cents_to_double, div_round_half_away, to_micros
from storehouse.operators.sequence import rank_stored

# Exchange rates (units per USD) used for every currency when a day lacks a
# live EUR or LKR rate.
FALLBACK_RATES = {"USD": 1.0, "EUR": 0.92, "LKR": 310.0}

# Currency draw: the first currency whose cumulative weight reaches u.
CURRENCY_WEIGHTS = [("USD", Decimal("0.7")), ("EUR", Decimal("0.2")), ("LKR", Decimal("0.1"))]

# Segment draw bounds (u below the bound) and the share of each segment's
# orders kept by the stratified sample.
SEGMENT_BOUNDS = [("high", Decimal("0.2")), ("medium", Decimal("0.7"))]
SEGMENT_KEEP_RATES = {"high": Decimal("0.7"), "medium": Decimal("0.4"), "low": Decimal("0.15")}

# Return rates: orders whose last line is electronics, and all others.
ELECTRONICS_RETURN_RATE = 0.08
DEFAULT_RETURN_RATE = 0.05

# Expected daily order attempts and its multipliers.
BASE_DAILY_ORDERS = 200
WEEKEND_FACTOR = Decimal("1.3")
MONTH_END_FACTOR = Decimal("1.2")
MONTH_END_FROM_DAY = 25
PEAK_DAY_FACTOR = Decimal("3")
PEAK_MONTH, PEAK_DAY = 11, 25

# Pick weights: the dearest fifth of the catalog shares 0.6, the rest 0.4.
TOP_TIER_SHARE = Decimal("0.2")
TOP_TIER_WEIGHT = 0.6
REST_WEIGHT = 0.4

_INT = "decimal(38,0)"


def _lit_dec(value: Decimal) -> Column:
    return F.lit(value)


# ------------------------------------------------------------------ price ----

def extract_in_force(lines: DataFrame, extract_times: DataFrame, at: str, out: str = "extract_ts",
                     last_day: Column | None = None) -> DataFrame:
    """Attach the load time of the latest extract taken at or before column ``at``.

    Each extract is listed under every day on which it was in force, up to the
    last day in ``lines``: one row per day and one per extract. Lines find it by
    their day, and by the time within a day on which extracts change. The list
    is bounded by the calendar and the number of loads, so it is broadcast.
    Give ``last_day`` if ``lines`` are costly to compute; else it is looked up in them.
    """
    last = lines.agg(F.max(F.to_date(at))).scalar() if last_day is None else last_day
    times = extract_times.select(F.col("ingestion_ts").alias("_from")).distinct()
    spans = times.select("_from", F.lead("_from").over(Window.orderBy("_from")).alias("_to"))
    until = F.coalesce(F.to_date("_to"), F.greatest(last, F.to_date("_from")))
    days = spans.withColumn("_day", F.explode(F.sequence(F.to_date("_from"), until)))
    in_force = ((F.to_date(at) == F.col("_day")) & (F.col(at) >= F.col("_from"))
                & (F.col("_to").isNull() | (F.col(at) < F.col("_to"))))
    return lines.join(F.broadcast(days), in_force, "left").withColumnRenamed("_from", out).drop("_to", "_day")


def price_lines(lines: DataFrame, product_extracts: DataFrame, last_day: Column | None = None) -> DataFrame:
    """Price each line from the catalog extract in force at its order date.

    net = price x (1 - discount_pct/100) x quantity and discount = price x
    quantity - net, both exact and rounded half away from zero to cents; NULL
    when price, quantity or discount_pct is NULL. ``last_day`` is that of the
    latest order (see ``extract_in_force``).
    """
    catalog = product_extracts.select(
        F.col("id").alias("product_id"), F.col("ingestion_ts").alias("extract_ts"), "price"
    ).dropDuplicates(["product_id", "extract_ts"])
    dated = extract_in_force(lines, product_extracts.select("ingestion_ts"), "order_date", last_day=last_day)
    priced = dated.join(catalog, ["product_id", "extract_ts"], "left")
    price_m = to_micros("price")
    qty = F.col("quantity").cast(_INT)
    pct = F.col("discount_pct").cast(_INT)
    scale = F.lit(100 * 10_000).cast(_INT)
    net = div_round_half_away(price_m * (F.lit(100).cast(_INT) - pct) * qty, scale)
    disc = div_round_half_away(price_m * pct * qty, scale)
    return priced.select(
        "order_item_id", "product_id", "price",
        cents_to_double(net).alias("net_amount"),
        cents_to_double(disc).alias("discount_amount"),
    )


def apply_promotions(lines: DataFrame, promos: DataFrame) -> DataFrame:
    """Add promotion points to each line's discount on matching month and day.

    Promotions are summed per calendar (month, day) first, so the lookup table
    has at most 366 rows and is broadcast.
    """
    per_day = promos.groupBy("promo_month", "promo_day").agg(F.sum("extra_discount").alias("_points"))
    keyed = lines.withColumns({
        "_m": F.month("order_date").cast("bigint"),
        "_d": F.dayofmonth("order_date").cast("bigint"),
    })
    cond = (F.col("_m") == F.col("promo_month")) & (F.col("_d") == F.col("promo_day"))
    joined = keyed.join(F.broadcast(per_day), cond, "left")
    points = F.coalesce(F.col("_points"), F.lit(0)).cast("bigint")
    return joined.select(
        "order_item_id", "order_date", "discount_pct",
        points.alias("promo_points"),
        (F.col("discount_pct") + points).alias("effective_pct"),
    )


def rollup_orders(lines: DataFrame) -> DataFrame:
    """Order net and discount totals from unrounded line values, rounded once at the end.

    Lines with a NULL unit price, quantity or discount are skipped in the sums
    but counted in ``lines``.
    """
    price_m = to_micros("unit_price")
    qty = F.col("quantity").cast(_INT)
    pct = F.col("discount_pct").cast(_INT)
    usable = F.col("unit_price").isNotNull() & F.col("quantity").isNotNull() & F.col("discount_pct").isNotNull()
    net100 = F.when(usable, price_m * (F.lit(100).cast(_INT) - pct) * qty)
    disc100 = F.when(usable, price_m * pct * qty)
    scale = F.lit(100 * 10_000).cast(_INT)
    agg = lines.groupBy("order_id").agg(
        F.sum(net100).alias("_net"), F.sum(disc100).alias("_disc"), F.count(F.lit(1)).alias("lines")
    )
    return agg.select(
        "order_id",
        cents_to_double(div_round_half_away(F.col("_net"), scale)).alias("net_total"),
        cents_to_double(div_round_half_away(F.col("_disc"), scale)).alias("discount_total"),
        "lines",
    )


# ------------------------------------------------------------------ rates ----

def resolve_rates(order_dates: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Three rates per order date: live EUR and LKR when both exist, else the fallback for all.

    Per date and currency the live rate is the latest fetch with a non-NULL
    rate. ``order_dates`` has one column ``rate_date``.
    """
    live = (
        fx_rates.where(F.col("rate").isNotNull() & F.col("currency").isin("EUR", "LKR"))
        .groupBy("rate_date", "currency")
        .agg(F.max_by("rate", "fetched_ts").alias("rate"))
        .groupBy("rate_date")
        .agg(
            F.max(F.when(F.col("currency") == "EUR", F.col("rate"))).alias("_eur"),
            F.max(F.when(F.col("currency") == "LKR", F.col("rate"))).alias("_lkr"),
        )
    )
    days = order_dates.join(live, "rate_date", "left")
    live_ok = F.col("_eur").isNotNull() & F.col("_lkr").isNotNull()
    eur = F.when(live_ok, F.col("_eur")).otherwise(F.lit(FALLBACK_RATES["EUR"]))
    lkr = F.when(live_ok, F.col("_lkr")).otherwise(F.lit(FALLBACK_RATES["LKR"]))
    fallback = ~live_ok

    def entry(code: str, rate: Column) -> Column:
        return F.struct(F.lit(code).alias("currency"), rate.cast("double").alias("rate"), fallback.alias("is_fallback"))

    rows = days.select(
        "rate_date",
        F.array(entry("USD", F.lit(FALLBACK_RATES["USD"])), entry("EUR", eur), entry("LKR", lkr)).alias("_r"),
    )
    return rows.select("rate_date", F.inline("_r"))


def convert_to_usd(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Local total divided by the day's resolved rate, exact, rounded half away from zero to cents.

    The rates table is one row per day and currency (bounded by the calendar),
    so the lookup is a broadcast equi-join. Currency codes match exactly.
    """
    keyed = orders.withColumn("rate_date", F.to_date("order_date"))
    joined = keyed.join(F.broadcast(rates.select("rate_date", "currency", "rate")), ["rate_date", "currency"], "left")
    ok = F.col("total_amount_local").isNotNull() & F.col("rate").isNotNull()
    cents = div_round_half_away(to_micros("total_amount_local") * F.lit(100).cast(_INT), to_micros("rate"))
    return joined.select(
        "order_id", "currency",
        F.when(ok, F.col("rate")).alias("rate"),
        F.when(ok, cents_to_double(cents)).alias("usd_amount"),
    )


# ----------------------------------------------------------------- volume ----

def expected_volume(order_days: DataFrame, day_col: str = "order_day") -> DataFrame:
    """floor(200 x weekend x month-end x peak-day factors), in exact decimals."""
    d = F.col(day_col)
    weekend = F.when(F.dayofweek(d).isin(1, 7), _lit_dec(WEEKEND_FACTOR)).otherwise(_lit_dec(Decimal("1")))
    month_end = F.when(F.dayofmonth(d) >= MONTH_END_FROM_DAY, _lit_dec(MONTH_END_FACTOR)).otherwise(
        _lit_dec(Decimal("1")))
    peak = F.when((F.month(d) == PEAK_MONTH) & (F.dayofmonth(d) == PEAK_DAY), _lit_dec(PEAK_DAY_FACTOR)).otherwise(
        _lit_dec(Decimal("1")))
    expected = F.floor(F.lit(BASE_DAILY_ORDERS).cast("decimal(10,0)") * weekend * month_end * peak).cast("bigint")
    return order_days.withColumn("expected_orders", expected)


# ---------------------------------------------------------------- weights ----

def rank_by_price(products: DataFrame, folder: str) -> DataFrame:
    """Add ``price_rank``: dearest first, missing prices last, ties by id. Stores the ranked catalog in a new ``folder``."""
    return rank_stored(products, [F.col("price").desc_nulls_last(), F.col("id").asc()], folder, "price_rank")


def price_tier_weights(ranked: DataFrame) -> DataFrame:
    """Pick weights of a catalog with ``price_rank``.

    The top floor(n/5) ranks share 0.6 equally and the rest share 0.4; with
    fewer than five products every product gets 0.4/n.
    """
    n = ranked.agg(F.count(F.lit(1))).scalar()
    top = F.floor(n / 5)
    weight = F.when(F.col("price_rank") <= top, F.lit(TOP_TIER_WEIGHT) / top).otherwise(
        F.lit(REST_WEIGHT) / (n - top))
    return ranked.select("id", "price", "price_rank", weight.cast("double").alias("weight"))


def pick_by_price_tier(df: DataFrame, key: str, seed: int, ranked: DataFrame, out: str) -> DataFrame:
    """Add ``u`` = u(key, seed) and the first product whose weights, added up by ``price_rank``, reach it.

    If none does, the last product is picked; without products, none. Weights
    are equal within a tier, so the rank follows from u by exact integer
    arithmetic and the product from a join on the rank.
    """
    n = ranked.count()
    top = n // 5
    draw = (F.col("u") * F.lit(float(1 << 32))).cast(_INT)
    whole = lambda value: F.lit(Decimal(value)).cast(_INT)
    up = lambda a, b: F.call_function("div", a + whole(b - 1), whole(b))  # a / b, rounded up
    tenths_top, tenths_rest = 6 << 32, 4 << 32
    if top:
        in_rest = whole(top) + up((draw * whole(10) - whole(tenths_top)) * whole(n - top), tenths_rest)
        rank = F.when(draw * whole(10) <= whole(tenths_top), up(draw * whole(10 * top), tenths_top)).otherwise(in_rest)
    else:
        rank = up(draw * whole(10 * n), tenths_rest)
    drawn = df.withColumn("u", uniform_draw(key, seed)).withColumn(
        "_rank", F.greatest(F.lit(1), F.least(F.lit(n), rank)).cast("bigint"))
    picked = ranked.select(F.col("price_rank").alias("_rank"), F.col("id").alias(out))
    return drawn.join(picked, "_rank", "left").drop("_rank")


def weighted_assign(df: DataFrame, key: str, seed: int, choices: list[tuple[str, Decimal]], out: str) -> DataFrame:
    """Pick the first label whose cumulative weight is >= u(key, seed), else the last label."""
    u = uniform_draw(key, seed)
    expr = None
    cumulative = Decimal("0")
    for label, weight in choices:
        cumulative += weight
        cond = u <= _lit_dec(cumulative)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(choices[-1][0]))
    return df.withColumns({"u": u, out: expr})


def assign_segments(users: DataFrame, seed: int, key: str = "user_id") -> DataFrame:
    """high if u < 0.2, medium if u < 0.7, else low."""
    u = uniform_draw(key, seed)
    seg = F.when(u < _lit_dec(SEGMENT_BOUNDS[0][1]), F.lit(SEGMENT_BOUNDS[0][0]))
    seg = seg.when(u < _lit_dec(SEGMENT_BOUNDS[1][1]), F.lit(SEGMENT_BOUNDS[1][0])).otherwise(F.lit("low"))
    return users.withColumns({"u": u, "segment": seg})


def keep_rate(segment: str = "segment") -> Column:
    """The share of a segment's orders that are kept."""
    rate = F.when(F.col(segment) == "high", _lit_dec(SEGMENT_KEEP_RATES["high"]))
    rate = rate.when(F.col(segment) == "medium", _lit_dec(SEGMENT_KEEP_RATES["medium"]))
    return rate.otherwise(_lit_dec(SEGMENT_KEEP_RATES["low"]))


def sample_by_segment(orders: DataFrame, segments: DataFrame, seed: int) -> DataFrame:
    """Keep an order when u(order_id, seed) <= its customer's segment rate.

    ``segments`` (user_id, segment) has one row per user; orders with no
    segment are dropped.
    """
    joined = orders.join(segments.select("user_id", "segment"), "user_id", "inner")
    return joined.where(uniform_draw("order_id", seed) <= keep_rate()).select("order_id", "user_id", "segment")


def return_rate(last_category: str) -> Column:
    """How likely an order is returned, by the category of its last line."""
    return F.when(F.lower(F.col(last_category)) == "electronics", F.lit(ELECTRONICS_RETURN_RATE)).otherwise(F.lit(DEFAULT_RETURN_RATE))


def return_risk(lines: DataFrame, categories: DataFrame, seed: int) -> DataFrame:
    """Flag each order by a draw against 0.08 when its last line is electronics, else 0.05.

    The last line is the one with the greatest ``order_item_id``;
    ``categories`` maps ``product_id`` to ``category`` (one row per product).
    """
    last = lines.groupBy("order_id").agg(F.max_by("product_id", "order_item_id").alias("product_id"))
    with_cat = last.join(categories.select("product_id", F.col("category").alias("last_category")), "product_id",
                         "left")
    rate = return_rate("last_category")
    return with_cat.select(
        "order_id", "last_category", rate.alias("rate"), (uniform_draw("order_id", seed) < rate).alias("flagged")
    )
