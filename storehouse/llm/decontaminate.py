"""Finds passages of test sets in training documents, edited copies included."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from storehouse.llm.columns import each_bytes, words_of
from storehouse.session import new_run_folder

#: Most words of an item that are aligned at once, and words by which an edited copy may shift.
PIECE_WORDS, SLACK = 64, 16
#: Distances between the three words of a seed. One word between them may be another, missing or added.
STEPS = ((1, 1), (1, 2), (2, 1), (2, 2))
#: Costs in an alignment, where a matching word scores 1.
MISMATCH, GAP = 0.5, 0.5
#: Places where copies may start that are collected, and that are aligned, at once.
COLLECTED, ALIGNED = 100_000, 1024
#: Odd numbers that mix three word numbers into a hash. Two seeds with one hash cost an alignment, no more.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


class Piece(NamedTuple):
    item: int
    words: list[bytes]


def pieces(texts: list[str | None]) -> list[Piece]:
    """Each item's words in parts of equal length, ``PIECE_WORDS`` at most."""
    found = []
    for item, text in enumerate(texts):
        words = words_of((text or "").encode())
        parts = math.ceil(len(words) / PIECE_WORDS)
        found += [Piece(item, words[len(words) * i // parts:len(words) * (i + 1) // parts]) for i in range(parts)]
    return found


def seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Hashes of the seeds that start at each number of the last axis, and the distance to a seed's last word."""
    for one, two in STEPS:
        n = max(0, words.shape[-1] - one - two)
        parts = (words[..., at:at + n].astype(np.uint64) for at in (0, one, one + two))
        yield sum(part * np.uint64(odd) for part, odd in zip(parts, MULTIPLIERS, strict=True)), one + two


def align(texts: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Best Smith-Waterman score of each row of ``texts`` against the same row of ``items``.

    Words are numbers; 0 in a text and -1 in an item match nothing. All rows
    advance together, one item word at a time; a running maximum covers gaps of
    any length.
    """
    rows, width = texts.shape
    slope = GAP * np.arange(width + 1, dtype=np.float32)
    before, best = np.zeros((rows, width + 1), np.float32), np.zeros(rows, np.float32)
    for word in items.T:
        here = np.maximum(before - np.float32(GAP), 0)
        step = np.where(texts == word[:, None], np.float32(1), np.float32(-MISMATCH))
        here[:, 1:] = np.maximum(here[:, 1:], before[:, :-1] + step)
        before = np.maximum.accumulate(here + slope, axis=1) - slope
        np.maximum(best, before.max(axis=1), out=best)
    return best


class Finder:
    """The seeds and pieces of some test items, which executors look for."""

    def __init__(self, parts: list[Piece], min_score: float):
        self.items, self.min_score = [part.item for part in parts], min_score
        self.word_ids = {w: i for i, w in enumerate({w for part in parts for w in part.words}, 1)}
        self.numbers = np.full((len(parts), PIECE_WORDS), -1, np.int32)
        for i, part in enumerate(parts):
            self.numbers[i, :len(part.words)] = [self.word_ids[w] for w in part.words]
        found = []
        for hashes, last in seeds(self.numbers):
            piece, at = np.nonzero(self.numbers[:, last:] >= 0)
            found.append((hashes[piece, at], piece.astype(np.int32), at.astype(np.int32)))
        hashes, pieces, offsets = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(hashes, kind="stable")
        self.pieces, self.offsets = pieces[order], offsets[order]
        #: Each distinct hash, and where its entries in ``pieces`` and ``offsets`` begin.
        self.hashes, first = np.unique(hashes[order], return_index=True)
        self.first = np.append(first, len(order))
        #: A table of the hashes' highest bits, which rules out most other seeds at once.
        bits = max(10, (8 * len(self.hashes)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.known = np.zeros(1 << bits, bool)
        self.known[self.hashes >> self.shift] = True

    def places(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The pieces that share a seed with a text of word numbers, and where in it they would start."""
        found = []
        for hashes, _ in seeds(words):
            at = np.flatnonzero(self.known[hashes >> self.shift])
            slot = np.searchsorted(self.hashes, hashes[at])
            same = self.hashes[np.minimum(slot, len(self.hashes) - 1)] == hashes[at] if len(at) else at
            found.append(np.stack((at, slot))[:, np.flatnonzero(same)])
        ats, slots = np.concatenate(found, axis=1)
        if not len(ats):
            return
        order = np.argsort(ats, kind="stable")
        ats, slots = ats[order], slots[order]
        counts = self.first[slots + 1] - self.first[slots]
        cuts = np.flatnonzero(np.diff(np.cumsum(counts) // COLLECTED)) + 1
        for at, slot, n in zip(*(np.split(x, cuts) for x in (ats, slots, counts)), strict=True):
            entry = np.repeat(self.first[slot] - np.cumsum(n) + n, n) + np.arange(n.sum())
            starts = np.repeat(at, n) - self.offsets[entry] + PIECE_WORDS
            both = np.unique(self.pieces[entry].astype(np.int64) << 32 | starts)
            # The seeds of one copy imply nearly the same start, so one in each few words is enough.
            both = both[np.unique(both // (SLACK // 2), return_index=True)[1]]
            yield both >> 32, (both & 0xFFFFFFFF) - PIECE_WORDS

    def leaks(self, text: bytes) -> list[tuple[int, float, int]]:
        """The items that a text holds: index, score and about where the copy starts, in words."""
        margin = [0] * (PIECE_WORDS + SLACK)
        ids = np.array([*margin, *map(self.word_ids.get, words_of(text), repeat(0)), *margin], np.int32)
        spans = np.lib.stride_tricks.sliding_window_view(ids, PIECE_WORDS + 2 * SLACK)
        best: dict[int, tuple[float, int]] = {}
        for pieces, starts in self.places(ids[len(margin):-len(margin)]):
            for at in range(0, len(pieces), ALIGNED):
                self._align(spans, pieces[at:at + ALIGNED], starts[at:at + ALIGNED], best)
        return [(item, *found) for item, found in sorted(best.items())]

    def _align(self, spans: np.ndarray, pieces: np.ndarray, starts: np.ndarray, best: dict[int, tuple[float, int]]) -> None:
        """Enter the items whose pieces stand at these places into ``best``."""
        texts, numbers = spans[starts + PIECE_WORDS], self.numbers[pieces]
        sizes = (numbers >= 0).sum(axis=1)
        # No alignment scores more than the item's words that stand in the text at all.
        held = (texts[:, :, None] == numbers[:, None, :]).any(axis=1).sum(axis=1)
        likely = np.flatnonzero(held / sizes >= self.min_score)
        if not len(likely):
            return
        scores = align(texts[likely], numbers[likely]) / sizes[likely]
        for k, score in zip(likely.tolist(), scores.tolist(), strict=True):
            if score >= self.min_score:
                item = self.items[pieces[k]]
                best[item] = max(best.get(item, (0.0, 0)), (score, max(0, int(starts[k]))))


def mark_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", block_chars: int = 4_000_000) -> DataFrame:
    """Add ``leaks``: the ``item_id``, ``score`` and ``first_word`` of each test item that a document holds.

    Three words of an item that follow each other in a document, with one word
    at most between them, mark a candidate place. A Smith-Waterman alignment of words scores
    it: 1 for a whole copy, less for each changed, added or missing word. Every
    copy in which words are changed or missing and that scores 0.5 or more has such a place. An item of
    more than 64 words is held if one of its parts is. Case and punctuation
    don't matter. Items of one or two words and missing texts are never found.

    What is found in a document doesn't depend on the others, so an item that
    leaked into every document is found in each. The test set is sent to the
    executors in blocks of about ``block_chars`` characters, one after the
    other, so one is in memory at a time. With one block, documents are never
    shuffled; with several, each block's finds are stored and joined to them by text.
    """
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_chars)
    kind = items.schema["id"].dataType
    none = F.array().cast(_leaks_type(kind))

    def found_in(block: int):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        parts = pieces([row["text"] for row in rows])
        if not any(len(part.words) > 2 for part in parts):
            return none
        return _leaks_udf(docs, Finder(parts, min_score), [row["id"] for row in rows], kind)(F.col(text_col))

    if blocks < 2:
        return docs.withColumn("leaks", found_in(0) if blocks else none)
    folder, key = new_run_folder(docs.sparkSession, "leaks"), F.md5(F.coalesce(text_col, F.lit("")))
    for block in range(blocks):
        docs.select(key.alias("__text"), found_in(block).alias("leaks")).filter("size(leaks) > 0").dropDuplicates(
            ["__text"]).write.mode("append").parquet(f"{folder}/blocks")
    spark = docs.sparkSession
    spark.read.parquet(f"{folder}/blocks").groupBy("__text").agg(F.flatten(F.collect_list("leaks")).alias("__leaks")).write.parquet(f"{folder}/texts")
    return docs.withColumn("__text", key).join(spark.read.parquet(f"{folder}/texts"), "__text", "left").withColumn(
        "leaks", F.coalesce("__leaks", none)).drop("__text", "__leaks")


def _leaks_type(kind: DataType) -> str:
    return f"array<struct<item_id: {kind.simpleString()}, score: double, first_word: long>>"


def _leaks_udf(docs: DataFrame, finder: Finder, ids: list[Any], kind: DataType):
    sent = docs.sparkSession.sparkContext.broadcast((finder, ids))
    leak = pa.struct([("item_id", to_arrow_type(kind)), ("score", pa.float64()), ("first_word", pa.int64())])

    @F.arrow_udf(_leaks_type(kind))
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder, ids = sent.value
        for texts in batches:
            yield pa.array([[{"item_id": ids[item], "score": score, "first_word": at} for item, score, at in finder.leaks(text)]
                            for text in each_bytes(texts)], pa.list_(leak))

    return found.asNondeterministic()  # so that a filter on the result doesn't compute it again


def remove_leaked(docs: DataFrame, benchmark: DataFrame, **options: Any) -> DataFrame:
    """Drop the documents that hold a test item; options as for ``mark_leaks``."""
    marked = mark_leaks(docs.select(F.struct("*").alias("doc"), F.col(options.pop("text_col", "text")).alias("text")), benchmark, **options)
    return marked.filter(F.size("leaks") == 0).select("doc.*")
