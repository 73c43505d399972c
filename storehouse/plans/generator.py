"""Made-up sales that follow the shop's rules, for load tests and demonstrations.

Every choice is a draw from a seed and the order's own id, so the same tables
and seed always give the same sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storehouse.functions.keys import uniform_draw
from storehouse.functions.money import cents_to_double, div_round_half_away, to_micros
from storehouse.operators import rules

MAX_LINES, MAX_QUANTITY = 5, 3
DISCOUNTS = [0, 5, 10, 15]
PAYMENT_METHODS = ["card", "paypal", "cash"]


def generate_sales(days: DataFrame, users: DataFrame, catalog: DataFrame, promos: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """Orders and their lines, one row per line, for each ``order_day`` in ``days``.

    A day has as many attempts as orders are expected on it. Each attempt draws
    a user, whose segment decides how likely it becomes an order, then the
    currency, up to five lines, and whether the order was returned.

    ``users`` has ``user_id`` and ``user_rank`` from 1; ``catalog`` has ``id``,
    ``price``, ``category`` and ``price_rank`` from 1, dearest first; ``rates``
    has a rate for each day and currency. Without users there are no orders;
    without a catalog, lines name no product and have no price.
    """
    def drawn(what: str, of: str = "order_id") -> Column:
        return F.concat(F.col(of), F.lit(f"/{what}"))

    def pick(what: str, count: int | Column, of: str = "order_id") -> Column:
        """A position from 0 to ``count`` - 1."""
        return F.floor(uniform_draw(drawn(what, of), seed) * count)

    def one_of(what: str, values: list, of: str = "order_id") -> Column:
        return F.get(F.array(*map(F.lit, values)), pick(what, len(values), of).cast("int"))

    # Promotions apply to whole days, so each day's points are looked up once.
    promoted = rules.apply_promotions(days.select(
        F.col("order_day").alias("order_item_id"), F.col("order_day").alias("order_date"), F.lit(0).cast("bigint").alias("discount_pct")), promos)
    attempts = (
        rules.expected_volume(promoted.select(F.col("order_date").alias("order_day"), "promo_points"))
        .withColumn("attempt", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("expected_orders"))))
        .withColumn("order_id", F.concat_ws("/", F.col("order_day").cast("string"), F.col("attempt").cast("string")))
    )
    people = rules.assign_segments(users, seed).drop("u")
    kept = (
        attempts.withColumn("user_rank", pick("user", users.agg(F.count("*")).scalar()) + 1).join(people, "user_rank")
        .where(uniform_draw(drawn("keep"), seed) <= rules.keep_rate())
    )
    orders = rules.weighted_assign(kept, drawn("currency"), seed, rules.CURRENCY_WEIGHTS, "currency").join(
        F.broadcast(rates.select(F.col("rate_date").alias("order_day"), "currency", "rate")), ["order_day", "currency"], "left")

    numbered = orders.drop("u").withColumn("line", F.explode(F.sequence(F.lit(1).cast("bigint"), pick("lines", MAX_LINES) + 1)))
    lines = numbered.withColumn("order_item_id", F.concat_ws("/", "order_id", F.col("line").cast("string"))).withColumns({
        "quantity": pick("quantity", MAX_QUANTITY, "order_item_id") + 1,
        "discount_pct": one_of("discount", DISCOUNTS, "order_item_id") + F.col("promo_points")})
    picked = rules.pick_by_price_tier(lines, drawn("product", "order_item_id"), seed, catalog, "product_id").join(
        catalog.select(F.col("id").alias("product_id"), F.col("price").alias("unit_price"), "category"), "product_id", "left")

    # Hundredths of micro-units, so that a percentage of a price is a whole number.
    full = to_micros("unit_price") * F.col("quantity")
    order = Window.partitionBy("order_id")
    priced = picked.withColumns({"net": full * (100 - F.col("discount_pct")), "off": full * F.col("discount_pct")}).withColumns({
        "order_net": F.sum("net").over(order), "order_off": F.sum("off").over(order),
        "last_category": F.max_by("category", "line").over(order)})

    def amount(hundredths: str) -> Column:
        return cents_to_double(div_round_half_away(F.col(hundredths), F.lit(1_000_000)))

    return priced.select(
        "order_item_id", "order_id", "user_id", F.col("order_day").alias("order_date"), "currency", "product_id", "quantity",
        "unit_price", "discount_pct", amount("net").alias("final_price"), amount("order_net").alias("total_amount_local"),
        cents_to_double(div_round_half_away(F.col("order_net"), to_micros("rate"))).alias("total_amount_usd"),
        amount("order_off").alias("discount_amount"), one_of("payment", PAYMENT_METHODS).alias("payment_method"),
        F.when(uniform_draw(drawn("status"), seed) < rules.return_rate("last_category"), "returned").otherwise("completed").alias("order_status"))
