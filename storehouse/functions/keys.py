"""Deterministic keys and reproducible draws.

Both are pure functions of the row's own values, so they give the same answer
on any partitioning, on a rerun, and in another engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^32: the first 8 hex digits of an MD5 span [0, 2^32).
_TWO_POW_32 = 4294967296.0


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the natural key.

    One column hashes its decimal text; several are joined with ``-``.
    """
    parts = [_text(c) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *[F.coalesce(p, F.lit("")) for p in parts])
    return F.md5(text)


def uniform_draw(key: Column | str, seed: int | str) -> Column:
    """u(key, seed) in [0, 1): the first 8 hex digits of MD5('<key>|<seed>') over 2^32.

    Integer keys hash their decimal text, string keys their raw text.
    """
    digest = F.md5(F.concat(_text(key), F.lit(f"|{seed}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(_TWO_POW_32)
