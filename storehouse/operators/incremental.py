"""Watermarks, lookback windows and merges for incremental tables.

Parquet has no ``MERGE``: a merge computes the next version of the table as a
DataFrame, which the caller writes to a new location.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storehouse.functions.calendar import WATERMARK_FLOOR, ntz_literal


class DuplicateKeyError(ValueError):
    """A merge source holds a key more than once."""


def high_water(target: DataFrame, col: str, default: Column) -> Column:
    """Greatest value of ``col`` in ``target``, or ``default`` if it has none (a scalar subquery)."""
    return target.agg(F.coalesce(F.max(col), default)).scalar()


def watermark(target: DataFrame | None, col: str = "ingestion_ts") -> Column:
    """The target's latest load time, or 1900-01-01 for a missing or empty target."""
    if target is None:
        return ntz_literal(WATERMARK_FLOOR)
    return high_water(target, col, ntz_literal(WATERMARK_FLOOR))


def after_watermark(df: DataFrame, target: DataFrame | None, col: str = "ingestion_ts",
                    target_col: str = "ingestion_ts") -> DataFrame:
    """Rows loaded strictly after the target's watermark; a row equal to it is excluded."""
    return df.where(F.col(col) > watermark(target, target_col))


def within_lookback(df: DataFrame, ts_col: str, target: DataFrame, date_col: str = "sale_date", days: int = 1) -> DataFrame:
    """Rows whose ``ts_col`` lies on or after the target's latest date minus ``days``.

    Rows with a NULL time are excluded. An empty target means a first build,
    so every row is kept. The bound is a plain value compared with the stored
    column, so only the files that can hold such rows are read.
    """
    if is_empty(target):
        return df
    latest = target.agg(F.max(date_col)).first()[0]
    if latest is None:
        return df.where(F.lit(False))
    return df.where(F.col(ts_col) >= ntz_literal(latest - _dt.timedelta(days=days)))


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no rows (reads at most one row)."""
    return df.isEmpty()


def reject_duplicate_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` when a key occurs more than once in ``source``.

    Keys themselves are grouped only if a hash, which is much shorter, repeats.
    """
    if source.groupBy(F.xxhash64(*keys)).count().where("count > 1").isEmpty():
        return
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source repeats key {dict(dup[0].asDict())}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in ``source``, plus every source row.

    Matches are replaced whole, new keys are inserted, nothing is deleted. A
    NULL key never matches, so target rows with a NULL key stay.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_update(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Merge where a matched row changes only ``update_cols``.

    A matched row takes each listed column from the source, even a NULL; its
    other columns keep the target's values. Unmatched source rows are inserted
    whole; unmatched target rows stay. One full outer join on the key.
    """
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in target.columns], F.lit(True).alias("_in_s"))
    cond = None
    for k in keys:
        part = F.col(f"_t_{k}") == F.col(f"_s_{k}")
        cond = part if cond is None else cond & part
    joined = t.join(s, cond, "full_outer")
    in_s = F.col("_in_s").isNotNull()
    in_t = F.col("_in_t").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(in_t, F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
    return joined.select(*out)
