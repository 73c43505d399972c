"""Small tables joined to large ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 200 MB in each executor, for rows of a few short columns.
LOOKUP_ROWS = 2_000_000


def as_lookup(table: DataFrame, most: int = LOOKUP_ROWS) -> DataFrame:
    """A table that is cheap to count, marked to be sent to every task if it has at most ``most`` rows.

    A join with it then leaves the large side where it is. Beyond that size
    the join is planned as usual and moves both sides.
    """
    return F.broadcast(table) if table.count() <= most else table


def keys_found(keys: DataFrame, table: DataFrame, store: Callable[[DataFrame], DataFrame], most: int = LOOKUP_ROWS) -> DataFrame:
    """``keys`` (one column) as a lookup for ``table``, without most of those that it lacks if there are more than ``most``.

    Hashes are much shorter than ids, so many keys are compared with the table
    by hash first. ``store`` keeps the hashes found, which are read twice.
    """
    if keys.count() > most:
        key = keys.columns[0]
        hashed = F.xxhash64(key).alias("_hash")
        found = store(keys.select(hashed).join(table.select(hashed), "_hash", "left_semi"))
        keys = keys.select(key, hashed).join(as_lookup(found), "_hash", "left_semi").select(key)
    return as_lookup(keys)
