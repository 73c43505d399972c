"""Document fingerprints from closed syncmers.

A run of characters is an anchor if the smallest of the substrings in it, by
hash, is its first or its last one. That depends on the run alone, so an edit
elsewhere never moves an anchor, and no stretch of text goes without one for long.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters in a run and in its inner substrings.
RUN, INNER = 12, 5
#: A fingerprint keeps so many anchors, or one for so many characters if that is more.
KEPT, SPACING = 48, 256
BLOCK = 1 << 18
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD
    return x ^ (x >> np.uint64(29))


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all anchors in a text, and where they start."""
    hashes, starts = [], []
    windows = RUN - INNER + 1
    for at in range(0, max(1, len(text) - RUN + 1), BLOCK):  # blocks overlap by a run, so that memory is bounded
        codes = np.frombuffer(text[at:at + BLOCK + RUN - 1].encode("utf-32-le"), "<u4").astype(np.uint64)
        n = len(codes) - INNER + 1
        if n < windows:
            break
        inner = codes[:n].copy()
        for i in range(1, INNER):
            inner = inner * ODD + codes[i:n + i]
        inner = _mixed(inner)
        least, width = inner, 1
        while width < windows:
            step = min(width, windows - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        found = np.flatnonzero((inner[:len(least)] == least) | (inner[windows - 1:] == least))
        whole = inner[found]
        for shift in range(INNER, windows + INNER - 1, INNER):  # substrings that together cover the run
            whole = _mixed(whole + inner[found + min(shift, windows - 1)])
        hashes.append(whole)
        starts.append(found + at)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def fingerprint(text: str) -> str:
    """The smallest anchor hashes and their places, eight hex digits each; none for an empty text.

    Their number grows with the text, so that a changed passage shows in a long
    text as it does in a short one. The text follows a margin, so that short
    texts have anchors too. Repeats of an anchor count one by one: the second in
    a text matches a second one.
    """
    if not text:
        return ""
    hashes, starts = anchors("\0" * (RUN - 1) + text)
    if not len(hashes):
        hashes, starts = np.array([xxhash.xxh64_intdigest(text.encode())], np.uint64), np.zeros(1, np.int64)
    order = np.argsort(hashes, kind="stable")
    hashes, starts = hashes[order], starts[order]
    groups = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    repeat = np.arange(len(hashes)) - np.repeat(groups, np.diff([*groups, len(hashes)]))
    short, first = np.unique(_mixed(hashes + repeat.astype(np.uint64)) >> np.uint64(32), return_index=True)
    kept = max(KEPT, len(text) // SPACING)
    return np.stack([short[:kept], starts[first[:kept]]], axis=1).astype(">u4").tobytes().hex()


def in_order(places: list[int]) -> int:
    """How many of some different places, at most, rise from each to the next when the others are left out."""
    ends: list[int] = []  # the smallest last place of a rising chain of each length
    for place in places:
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends)


def likeness(one: str, other: str) -> float:
    """How much of two texts is alike, from 0 to 1, by their fingerprints.

    Anchors of both count if they follow each other in the same order, however
    much text was inserted or removed between them. Of two texts' anchors, those
    make up the returned share (Dice's coefficient).
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(x), ">u4").reshape(-1, 2).astype(np.int64) for x in (one, other))
    both, i, j = np.intersect1d(a[:, 0], b[:, 0], assume_unique=True, return_indices=True)
    union = np.union1d(a[:, 0], b[:, 0])
    full = [len(x) for x in (a, b) if len(x) >= KEPT]
    if full:  # beyond the last hash of a full fingerprint, absence tells nothing
        union = union[:min(full)]
    known = both <= union[-1]
    ours, theirs = a[i[known], 1], b[j[known], 1]
    same = in_order(theirs[np.argsort(ours)].tolist())
    return 2 * same / (same + len(union))


def text_fingerprint(text: Column) -> Column:
    """``fingerprint`` of each whole text; a missing text is an empty one."""
    @F.arrow_udf("string")
    def marked(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py() or "") for text in texts], pa.string())

    return marked(text)


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """``likeness`` of two fingerprint columns."""
    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([likeness(a.as_py() or "", b.as_py() or "") for a, b in zip(left, right, strict=True)], pa.float64())

    return compared(one, other)


def compare_texts(text: Column, *others: Column) -> Column:
    """A text's ``fingerprint`` and, for each of the ``others``, its ``fingerprint`` and ``likeness`` to the text's."""
    versions = pa.list_(pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())]))

    @F.arrow_udf("struct<fingerprint: string, others: array<struct<fingerprint: string, likeness: double>>>")
    def compared(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        own, rows = [], []
        for first, *rest in zip(texts, *columns, strict=True):
            own.append(fingerprint(first.as_py() or ""))
            marks = [fingerprint(other.as_py() or "") for other in rest]
            rows.append([{"fingerprint": mark, "likeness": likeness(own[-1], mark)} for mark in marks])
        return pa.StructArray.from_arrays([pa.array(own, pa.string()), pa.array(rows, versions)], ["fingerprint", "others"])

    return compared(text, *others)
