"""Type-2 history of a keyed source and the dimension built on it.

A source is compared with the open versions of its keys at each snapshot time
``as_of``: a new key opens a version, a changed key closes its version and
opens another, an unchanged key stays, and a key missing from the source is
closed with no successor (a returning key opens a new version). Tracked
columns compare null-safely and exactly.

Two equivalent ways to get the history are offered:

* ``scd2_step`` applies one snapshot to a stored history (the daily job);
* ``scd2_replay`` computes the history of many stacked snapshots at once with
  windows per key (a backfill), without looping over snapshots.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storehouse.functions.calendar import FAR_FUTURE_DATE, ntz_literal
from storehouse.operators.sequence import rank_stored
from storehouse.session import new_run_folder
from storehouse.sources.schemas import DIM_CUSTOMERS_COLUMNS, TRACKED_USER_COLUMNS

# Customer keys continue from this value; the first key is base + 1.
CUSTOMER_KEY_BASE = 1_000_000


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def version_id(key: Column | str, valid_from: Column | str) -> Column:
    """MD5 of ``'<key>-<valid_from as yyyy-MM-dd HH:mm:ss.SSSSSS>'``."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.md5(F.concat(k.cast("string"), F.lit("-"), F.date_format(v, "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def user_snapshots(user_extracts: DataFrame) -> DataFrame:
    """Stacked user extracts as (user_id, tracked columns, as_of) snapshot rows."""
    return user_extracts.select(
        F.col("id").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "email",
        "phone",
        "gender",
        "age",
        F.col("birthDate").alias("birth_date"),
        "role",
        F.col("ingestion_ts").alias("as_of"),
    )


def scd2_replay(
    snapshots: DataFrame,
    key: str = "user_id",
    tracked: Sequence[str] = TRACKED_USER_COLUMNS,
    as_of: str = "as_of",
) -> DataFrame:
    """History of every snapshot in ``snapshots`` applied in ascending ``as_of``.

    Each distinct ``as_of`` is one complete snapshot of the source. A version
    is a run of consecutive snapshots in which the key is present with equal
    tracked values; it opens at the run's first snapshot and closes at the
    snapshot right after the run, or stays open if the run reaches the last
    snapshot. Rows are shuffled once by key; the table of snapshot times is
    one row per load and is broadcast.
    """
    tracked = list(tracked)
    loads = snapshots.select(as_of).distinct()
    by_time = Window.orderBy(as_of)
    loads = loads.select(
        as_of,
        F.row_number().over(by_time).alias("_idx"),
        F.lead(as_of).over(by_time).alias("_next_as_of"),
    )
    rows = snapshots.select(key, *tracked, as_of).repartition(F.col(key)).dropDuplicates([key, as_of])
    rows = rows.join(F.broadcast(loads), as_of, "inner")

    per_key = Window.partitionBy(key).orderBy("_idx")
    prev = rows.select(
        "*",
        F.lag("_idx").over(per_key).alias("_prev_idx"),
        *[F.lag(c).over(per_key).alias(f"_prev_{c}") for c in tracked],
    )
    unchanged = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in tracked])
    starts = prev.withColumn(
        "_start",
        (F.col("_prev_idx").isNull() | (F.col("_prev_idx") != F.col("_idx") - 1) | ~unchanged).cast("int"),
    )
    runs = starts.withColumn(
        "_run", F.sum("_start").over(per_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = runs.groupBy(key, "_run").agg(
        F.min(as_of).alias("valid_from"),
        F.max_by("_next_as_of", "_idx").alias("valid_to"),
        F.min_by(F.struct(*tracked), "_idx").alias("_vals"),
    )
    return versions.select(
        key,
        *[F.col(f"_vals.{c}").alias(c) for c in tracked],
        version_id(key, "valid_from").alias("scd_id"),
        "valid_from",
        "valid_to",
    )


def history_high_water(history: DataFrame) -> _dt.datetime | None:
    """The latest snapshot time a history has seen (NULL for an empty history)."""
    row = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("hw")).first()
    return None if row is None else row["hw"]


def scd2_step(
    history: DataFrame | None,
    source: DataFrame,
    as_of: _dt.datetime,
    key: str = "user_id",
    tracked: Sequence[str] = TRACKED_USER_COLUMNS,
) -> DataFrame:
    """Apply one complete snapshot ``source`` taken at ``as_of`` to ``history``.

    ``history=None`` starts a new history. Snapshot times must increase: a
    snapshot at or before the history's latest time is already applied, and
    the history is returned unchanged, so a rerun changes nothing.
    """
    tracked = list(tracked)
    ts = ntz_literal(as_of)
    src = source.select(key, *tracked).dropDuplicates([key])
    new_version_cols = [key, *tracked, version_id(key, ts).alias("scd_id"), ts.alias("valid_from"),
                        F.lit(None).cast("timestamp_ntz").alias("valid_to")]
    if history is None:
        return src.select(*new_version_cols)
    high_water = history_high_water(history)
    if high_water is not None and as_of <= high_water:
        return history

    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    joined = open_.alias("h").join(src.alias("s"), F.col(f"h.{key}") == F.col(f"s.{key}"), "full_outer")
    in_hist = F.col(f"h.{key}").isNotNull()
    in_src = F.col(f"s.{key}").isNotNull()
    same = _same(tracked, "h", "s")

    kept_or_closed = joined.where(in_hist).select(
        F.col(f"h.{key}").alias(key),
        *[F.col(f"h.{c}").alias(c) for c in tracked],
        F.col("h.scd_id").alias("scd_id"),
        F.col("h.valid_from").alias("valid_from"),
        F.when(in_src & same, F.lit(None).cast("timestamp_ntz")).otherwise(ts).alias("valid_to"),
    )
    opened = joined.where(in_src & ~(in_hist & same)).select(
        F.col(f"s.{key}").alias(key),
        *[F.col(f"s.{c}").alias(c) for c in tracked],
    ).select(*new_version_cols)
    return closed.unionByName(kept_or_closed).unionByName(opened)


def customer_versions(history: DataFrame) -> DataFrame:
    """History rows with the dimension's validity columns.

    ``valid_to`` becomes the end date (9999-12-31 while open) and
    ``is_current`` marks the open version.
    """
    return history.select(
        "user_id",
        "scd_id",
        "valid_from",
        F.coalesce(F.to_date("valid_to"), F.lit(FAR_FUTURE_DATE)).alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
        *TRACKED_USER_COLUMNS,
    )


def _key_versions(versions: DataFrame, base: int | Column) -> DataFrame:
    """Number the versions after ``base`` by (valid_from, user_id), without one task for all of them."""
    folder = new_run_folder(versions.sparkSession, "customer_keys")
    ranked = rank_stored(versions, [F.col("valid_from"), F.col("user_id")], folder, "_rank")
    start = base if isinstance(base, Column) else F.lit(base)
    return ranked.withColumn("customer_key", (start + F.col("_rank")).cast("bigint")).select(*DIM_CUSTOMERS_COLUMNS)


def dim_customers(history: DataFrame) -> DataFrame:
    """Customer dimension over a full history: one row per version.

    ``customer_key`` = 1,000,000 + rank by (valid_from, user_id).
    """
    return _key_versions(customer_versions(history), CUSTOMER_KEY_BASE)


def dim_customers_update(previous: DataFrame | None, history: DataFrame) -> DataFrame:
    """Bring a stored customer dimension up to date with ``history``.

    Versions not yet in the dimension get the next keys after the largest
    existing key, ranked by (valid_from, user_id); rows current in the
    dimension but closed in history take the new end date and
    ``is_current = false``, keeping their key and attributes; all other rows
    stay. Keys are never renumbered, and a rerun changes nothing.
    """
    if previous is None:
        return dim_customers(history)
    both = previous.select(F.struct("*").alias("kept")).join(
        customer_versions(history).select(F.struct("*").alias("seen")), F.col("kept.scd_id") == F.col("seen.scd_id"), "full_outer")
    ended = F.col("kept.is_current") & ~F.coalesce(F.col("seen.is_current"), F.lit(True))
    changed = {c: F.when(ended, F.col(f"seen.{c}")).otherwise(F.col(f"kept.{c}")) for c in ("valid_to", "is_current")}
    known = both.where("kept is not null").select(
        *(changed.get(c, F.col(f"kept.{c}")).alias(c) for c in DIM_CUSTOMERS_COLUMNS))
    top = previous.agg(F.coalesce(F.max("customer_key"), F.lit(CUSTOMER_KEY_BASE))).scalar()
    return known.unionByName(_key_versions(both.where("kept is null").select("seen.*"), top))


def latest_customer_keys(dim: DataFrame) -> DataFrame:
    """One row per user: the key of the version with the greatest ``valid_from``."""
    return dim.groupBy("user_id").agg(F.max_by("customer_key", "valid_from").alias("customer_key"))


def version_as_of(facts: DataFrame, history: DataFrame, at: str, key: str = "user_id") -> DataFrame:
    """Attach to each fact row the history version of ``key`` valid at column ``at``.

    A version is valid from ``valid_from`` (inclusive) until ``valid_to``
    (exclusive; NULL while open). Versions of one key never overlap, so a row
    gets at most one. The join is an equi-join on the key with a range
    condition, so it shuffles on the key and never pairs unrelated keys.
    """
    h = history.select(
        F.col(key).alias("_h_key"), "scd_id", "valid_from", "valid_to",
        *[c for c in history.columns if c not in (key, "scd_id", "valid_from", "valid_to")],
    )
    cond = (
        (F.col(key) == F.col("_h_key"))
        & (F.col("valid_from") <= F.col(at))
        & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    )
    return facts.join(h, cond, "left").drop("_h_key")


def latest_state(extracts: DataFrame, keys: Sequence[str], ts_col: str = "ingestion_ts") -> DataFrame:
    """Keyed upsert of stacked extracts in load order that never deletes: the last known row per key.

    ``present_in_latest`` marks keys found in the newest extract.
    """
    newest = extracts.agg(F.max(ts_col)).scalar()
    others = [c for c in extracts.columns if c not in keys]
    last = extracts.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(ts_col)).alias("_r"))
    return last.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]).withColumn(
        "present_in_latest", F.col(ts_col) == newest)

