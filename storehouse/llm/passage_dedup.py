"""Removes passages that occur more than once in a corpus, however long the documents around them are.

Counting every window of words exactly would shuffle a full hash for each word
of the corpus. So windows are first counted roughly, in a count-min sketch:
each task sketches its own texts, the sketches are added up cell by cell, and a
window whose smallest count is under two occurs once. Only the others are then
grouped by their full hashes.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from storehouse.llm.columns import each_bytes
from storehouse.llm.packing import pack, pack_sorted, squeeze, unpack, unpack_sorted, unsqueeze
from storehouse.session import new_run_folder

#: Words that one task sketches at a time, and about how many numbers are added up together.
BLOCK_WORDS, PART_VALUES = 1 << 20, 1 << 20
#: Rows of the sketch, and how many cells a row has for each word of the corpus (at least).
SKETCH_ROWS, CELLS_PER_WORD = 2, 4

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64


class _Block:
    """Texts gathered for one row, with their words as numbers in order of appearance."""

    def __init__(self):
        self.ids, self.ends, self.parts = [], [0], []
        self.numbers: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)

    def add(self, text_id, text: bytes) -> None:
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, text.split()), np.int64))
        self.ids.append(text_id)
        self.ends.append(self.ends[-1] + len(self.parts[-1]))

    def row(self, number: int, id_type: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch({
            "block": pa.array([number]), "ids": pa.array([self.ids], pa.list_(id_type)), "ends": pa.array([pack_sorted(np.array(self.ends[1:]))]),
            "tokens": pa.array([pack(np.concatenate(self.parts))]), "words": pa.array([squeeze(b" ".join(self.numbers))]), "n_words": pa.array([self.ends[-1]])})


def _in_blocks(texts: DataFrame) -> DataFrame:
    """Texts (``id``, ``text``) in blocks of about ``BLOCK_WORDS`` words."""
    kind = texts.schema["id"].dataType

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, _Block()
        for batch in batches:
            for text_id, text in zip(batch.column(0).to_pylist(), each_bytes(batch.column(1)), strict=True):
                block.add(text_id, text)
                if block.ends[-1] >= BLOCK_WORDS:
                    yield block.row(number, to_arrow_type(kind))
                    number, block = number + 1, _Block()
        if block.ids:
            yield block.row(number, to_arrow_type(kind))

    return texts.mapInArrow(packed, f"block long, ids array<{kind.simpleString()}>, ends binary, tokens binary, words binary, n_words long")


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _windows(row: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of ``width`` words starts in the block, and its 64-bit hash. No window spans two texts."""
    tokens, ends = unpack(row["tokens"]), unpack_sorted([row["ends"]]).astype(np.int64)
    room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(tokens))
    starts = np.flatnonzero(room >= width)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, unsqueeze(row["words"]).split()), np.uint64)
    # A polynomial over all words: the part that belongs to a window is brought to the same power everywhere.
    powers = np.multiply.accumulate(np.full(len(tokens), _STEP, np.uint64))
    back = np.multiply.accumulate(np.full(len(tokens), pow(_STEP, -1, 1 << 64), np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes[tokens] * powers if len(tokens) else powers, dtype=np.uint64)))
    return starts, _mixed((sums[starts + width] - sums[starts]) * back[starts])


def _cells(windows: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each window in every row of the sketch (rows x windows), numbered through all rows."""
    return np.stack([(_mixed(windows + np.uint64(row)) >> np.uint64(64 - bits)) + np.uint64(row << bits) for row in range(SKETCH_ROWS)])


def _counted(blocks: DataFrame, values_of: Callable[[dict], np.ndarray], low_bits: int) -> DataFrame:
    """Count the values of all blocks, and tell each ``block`` which of its own occur at least twice (``repeated``).

    Values that agree above their ``low_bits`` are added up in one task. A block
    sends a value once, with a mark if it holds it repeatedly, so a very common
    one doesn't outweigh the rest.
    """
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values, counts = np.unique(values_of(row), return_counts=True)
                parts = (values >> np.uint64(low_bits)).astype(np.int64)
                cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
                spans = [(a, b) for a, b in itertools.pairwise(cuts) if a < b]
                yield pa.record_batch({
                    "part": pa.array([int(parts[a]) for a, _ in spans], pa.int64()), "block": pa.array([row["block"]] * len(spans), pa.int64()),
                    "values": pa.array([pack_sorted(values[a:b]) for a, b in spans], pa.binary()),
                    "several": pa.array([np.packbits(counts[a:b] > 1).tobytes() for a, b in spans], pa.binary())})

    def added(part: pa.Table) -> pa.Table:
        rows = part.to_pylist()
        each = [unpack_sorted([row["values"]]) for row in rows]
        several = [np.unpackbits(np.frombuffer(row["several"], np.uint8), count=len(v)) for row, v in zip(rows, each, strict=True)]
        _, at = np.unique(np.concatenate(each), return_inverse=True)
        repeated = np.bincount(at, 1 + np.concatenate(several))[at] > 1
        flags = np.split(repeated, np.cumsum([len(v) for v in each])[:-1])
        return pa.table({"block": [row["block"] for row in rows], "repeated": [pack_sorted(v[f]) for v, f in zip(each, flags, strict=True)]},
                        pa.schema({"block": pa.int64(), "repeated": pa.binary()}))

    asked = blocks.mapInArrow(sent, "part long, block long, values binary, several binary")
    answers = asked.groupBy("part").applyInArrow(added, "block long, repeated binary")
    return answers.groupBy("block").agg(F.collect_list("repeated").alias("repeated"))


def drop_repeated_passages(docs: DataFrame, window_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word that lies in a passage of ``window_words`` words which also starts anywhere else.

    Words are separated by ASCII white space. All copies of a passage go,
    wherever they stand, also within one document; overlapping ones count.
    Returns ``id_col``, ``text_col`` (the remaining words, joined by one space),
    ``n_words`` (before) and ``n_removed``; other columns are not passed on. A
    missing text has no words, and rows with a missing or repeated id are
    documents like any other. Texts shorter than a window stay whole.

    The sketch can only count too much, so no repeat is lost. It has
    ``CELLS_PER_WORD`` cells a word however large the corpus, and no task holds
    more than a part of it. Two different passages count as the same only if their
    64-bit hashes agree, which is to be expected once in 2 ** 64 pairs.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType
    blocks = _in_blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    folder = new_run_folder(spark, "passages")
    blocks.write.option("compression", "none").parquet(folder)
    blocks = spark.read.schema(blocks.schema).parquet(folder)
    words = blocks.agg(F.sum("n_words")).first()[0] or 0
    bits = int(words * CELLS_PER_WORD).bit_length()
    parts = max(1, words // PART_VALUES)

    counted = _counted(blocks.select("block", "ends", "tokens", "words"), lambda row: _cells(_windows(row, window_words)[1], bits).ravel(), (PART_VALUES * CELLS_PER_WORD).bit_length() - 1)

    def suspected(row: dict) -> np.ndarray:
        windows = _windows(row, window_words)[1]
        return windows[np.isin(_cells(windows, bits), unpack_sorted(row["repeated"] or [])).all(axis=0)]

    texts = blocks.drop("n_words")  # both joins have this side in common, so it is shuffled once
    exact = _counted(texts.join(counted, "block", "left"), suspected, 64 - parts.bit_length())

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                tokens, ends = unpack(row["tokens"]), unpack_sorted([row["ends"]]).astype(np.int64)
                starts, windows = _windows(row, window_words)
                starts = starts[np.isin(windows, unpack_sorted(row["repeated"] or []))]
                edges = np.bincount(starts, minlength=len(tokens) + 1) - np.bincount(starts + window_words, minlength=len(tokens) + 1)
                stays = np.cumsum(edges)[:-1] == 0
                names, cuts = np.array(unsqueeze(row["words"]).split(), object), [0, *ends.tolist()]
                texts = [b" ".join(names[tokens[a:b][stays[a:b]]]) for a, b in itertools.pairwise(cuts)]
                yield pa.record_batch([
                    pa.array(row["ids"], to_arrow_type(kind)), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(cuts)),
                    pa.array([b - a - int(stays[a:b].sum()) for a, b in itertools.pairwise(cuts)], pa.int64())],
                    names=[id_col, text_col, "n_words", "n_removed"])

    return texts.join(exact, "block", "left").mapInArrow(
        kept, f"`{id_col}` {kind.simpleString()}, `{text_col}` string, n_words long, n_removed long")
