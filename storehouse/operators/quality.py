"""Declarative data-quality checks.

Each check returns its violations as a DataFrame; no rows means it passes.
Checks that count (not-null) read each table once with one conditional count
per column. Key checks pre-aggregate the child side by key before the
anti-join with the parent, so a hot key (one product on a tenth of all lines)
becomes one row and never skews the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, failures): NULL count per column in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def row_failures(df: DataFrame, table_name: str, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """(table_name, check_name, column_name, failures): rows that fail each (name, column, condition), in one pass."""
    counts = df.agg(*[F.count_if(fails).alias(f"_{i}") for i, (_, _, fails) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), F.col(f"_{i}").alias("failures"))
                     for i, (check, column, _) in enumerate(checks)])
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(rows))


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def canonical_text(col: Column) -> Column:
    """Decimal text for integers, ISO text for dates, raw text for strings."""
    return col.cast("string")


def unique(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """(table_name, column_name, value, occurrences) for non-NULL values seen more than once."""
    dup = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return dup.where(F.col("occurrences") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        canonical_text(F.col(column)).alias("value"),
        "occurrences",
    )


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``column`` is not exactly one of ``values``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def relationships(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column,
                  check_name: str) -> DataFrame:
    """(check_name, child_key, occurrences) for non-NULL child keys with no parent row."""
    counts = (
        child.select(child_key.alias("_k")).where(F.col("_k").isNotNull())
        .groupBy("_k").agg(F.count(F.lit(1)).alias("occurrences"))
    )
    parents = parent.select(parent_key.alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing = counts.join(parents, "_k", "left_anti")
    return missing.select(
        F.lit(check_name).alias("check_name"), canonical_text(F.col("_k")).alias("child_key"), "occurrences"
    )


def missing_dates(child_dates: DataFrame, parent_dates: DataFrame, check_name: str) -> DataFrame:
    """(check_name, missing_date): distinct non-NULL child dates absent from the parent dates.

    Both inputs have a single date column.
    """
    c = child_dates.toDF("missing_date").where(F.col("missing_date").isNotNull()).distinct()
    p = parent_dates.toDF("missing_date").where(F.col("missing_date").isNotNull()).distinct()
    return c.join(p, "missing_date", "left_anti").select(F.lit(check_name).alias("check_name"), "missing_date")


def positive_quantity(fact: DataFrame) -> DataFrame:
    """Lines whose quantity is NULL, zero or negative (NULL fails)."""
    return fact.where(F.col("quantity").isNull() | (F.col("quantity") <= 0)).select("order_item_id", "quantity")


def positive_amounts(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """(model_name, record_id, amount) for USD totals and line prices that are zero or negative."""
    orders = stg_orders.where(F.col("total_amount_usd") <= 0).select(
        F.lit("stg_orders").alias("model_name"), F.col("order_id").alias("record_id"),
        F.col("total_amount_usd").alias("amount"),
    )
    lines = stg_order_items.where(F.col("final_price") <= 0).select(
        F.lit("stg_order_items").alias("model_name"), F.col("order_item_id").alias("record_id"),
        F.col("final_price").alias("amount"),
    )
    return orders.unionByName(lines)


def non_negative_revenue(daily: DataFrame) -> DataFrame:
    """Days whose USD revenue is negative (zero and NULL pass)."""
    return daily.where(F.col("total_amount_usd") < 0).select("sale_date", "total_amount_usd")


def freshness(newest: DataFrame, now: Column, warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Grade (table_name, newest) rows: pass within ``warn_hours``, warn within ``error_hours``, else error."""
    age = F.timestamp_diff("MICROSECOND", F.col("newest"), now).cast("double") / F.lit(3_600_000_000.0)
    status = F.when(age <= warn_hours, "pass").when(age <= error_hours, "warn").otherwise("error")
    return newest.select("table_name", "newest", age.alias("age_hours"), status.alias("status"))


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def sum_column(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias("failures"))
