"""Scores texts with an n-gram language model that is counted over a whole corpus.

No machine ever holds the model. Texts are cut into blocks; each block asks for
the corpus counts of its own n-grams, builds the part of the backoff automaton
that its texts can reach, and scores them with it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from storehouse.llm.backoff import Automaton, Grams
from storehouse.llm.columns import each_bytes
from storehouse.session import new_run_folder

#: Words in a block of texts, and about how many n-grams are counted together.
BLOCK_WORDS, BUCKET_GRAMS = 1 << 19, 1 << 20
#: Bytes kept of the hash of two words or more within their bucket: one in a million is mistaken for another, however
#: large the corpus. Single words keep all eight.
KEY_BYTES = 5
#: Stands after each text's last word; no word holds white space.
END = b"\n"


_word_hash = xxhash.xxh64_intdigest


class _Block:
    """Texts gathered for one row, with their words as numbers in order of appearance."""

    def __init__(self):
        self.ids, self.learned, self.ends, self.parts = [], [], [0], []
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__

    def add(self, text_id, text: bytes, learned: bool) -> None:
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, [*text.lower().split(), END]), np.int32))
        self.ids.append(text_id)
        self.learned.append(learned)
        self.ends.append(self.ends[-1] + len(self.parts[-1]))

    def row(self, number: int, id_type: pa.DataType) -> pa.RecordBatch:
        words = np.fromiter(map(_word_hash, self.numbers), np.uint64, len(self.numbers))
        learned_words = int(np.diff(self.ends)[np.array(self.learned)].sum())
        return pa.record_batch({
            "block": pa.array([number]), "ids": pa.array([self.ids], pa.list_(id_type)), "learned": pa.array([self.learned]),
            "ends": pa.array([np.array(self.ends[1:]).tobytes()]), "tokens": pa.array([np.concatenate(self.parts).tobytes()]),
            "words": pa.array([words.tobytes()]), "learned_words": pa.array([learned_words])})


BLOCK_SCHEMA = "block long, ids array<{}>, learned array<boolean>, ends binary, tokens binary, words binary, learned_words long"


def _in_blocks(texts: DataFrame, kind: DataType) -> DataFrame:
    """Texts (``id``, ``text``, ``learned``) in blocks of about ``BLOCK_WORDS`` words."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, _Block()
        for batch in batches:
            for text_id, text, learned in zip(batch.column(0).to_pylist(), each_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                block.add(text_id, text, learned)
                if block.ends[-1] >= BLOCK_WORDS:
                    yield block.row(number, to_arrow_type(kind))
                    number, block = number + 1, _Block()
        if block.ids:
            yield block.row(number, to_arrow_type(kind))

    return texts.select("id", "text", "learned").mapInArrow(packed, BLOCK_SCHEMA.format(kind.simpleString()))


def _grams(row: dict, order: int) -> Grams:
    return Grams(np.frombuffer(row["tokens"], np.int32), np.frombuffer(row["words"], np.uint64), np.frombuffer(row["ends"], np.int64), order)


def ask_counts(batches: Iterator[pa.RecordBatch], order: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The n-grams of each block with their counts in learned texts, in 2 ** ``bits`` buckets by hash."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            grams = _grams(row, order)
            counts = grams.counts(np.array(row["learned"])).astype(np.uint32)
            single = np.zeros(len(grams.keys), bool)
            single[grams.at[0]] = True
            buckets = (grams.keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(grams.keys), np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(buckets)]
            keys = (grams.keys << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)
            spans = list(zip(cuts, cuts[1:], strict=False))
            yield pa.record_batch({
                "bucket": pa.array([int(buckets[a]) for a, _ in spans]), "block": pa.array([row["block"]] * len(spans)),
                "keys": pa.array([keys[a:b, :KEY_BYTES].tobytes() for a, b in spans]),
                "word_keys": pa.array([keys[a:b][single[a:b], KEY_BYTES:].tobytes() for a, b in spans]),
                "counts": pa.array([counts[a:b].tobytes() for a, b in spans]),
                "single": pa.array([np.packbits(single[a:b]).tobytes() for a, b in spans])})


def _asked(blocks: DataFrame, order: int, bits: int) -> DataFrame:
    return blocks.select("block", "learned", "ends", "tokens", "words").mapInArrow(
        lambda batches: ask_counts(batches, order, bits),
        "bucket long, block long, keys binary, word_keys binary, counts binary, single binary")


def _answer(bucket: pa.Table) -> pa.Table:
    """Add up a bucket's counts over all blocks, and give each block those of its n-grams, in its order.

    A block asks for an n-gram once, so the most common one has no more entries here than there are blocks.
    """
    rows = bucket.to_pylist()
    counts = [np.frombuffer(row["counts"], np.uint32) for row in rows]
    single = np.concatenate([np.unpackbits(np.frombuffer(row["single"], np.uint8), count=len(c)) for row, c in zip(rows, counts, strict=True)]) == 1
    keys = np.zeros((len(single), 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(b"".join(row["keys"] for row in rows), np.uint8).reshape(-1, KEY_BYTES)
    keys[single, KEY_BYTES:] = np.frombuffer(b"".join(row["word_keys"] for row in rows), np.uint8).reshape(-1, 8 - KEY_BYTES)
    distinct, places = np.unique(keys.view(">u8").ravel().astype(np.uint64), return_inverse=True)
    totals = np.bincount(places, np.concatenate(counts), len(distinct)).astype(np.int64)
    words = np.unique(places[single & (totals[places] > 0)])
    parts = np.split(totals[places], np.cumsum([len(c) for c in counts])[:-1])
    return pa.table({"block": pa.array([row["block"] for row in rows]), "bucket": pa.array([row["bucket"] for row in rows]),
                     "totals": pa.array([part.tobytes() for part in parts]),
                     "distinct": pa.array([len(words), *[0] * (len(rows) - 1)])})


def score_texts(docs: DataFrame, learned: Column, order: int = 2, smoothing: float = 500.0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of the texts for which ``learned`` is true.

    Words are separated by ASCII white space, with A-Z lower-cased; each text
    ends in one more token. Returns ``id_col``, ``learned``, ``n_tokens``,
    ``n_known`` (those that learned texts have), ``train_tokens`` (all in learned
    texts), ``base_score`` (log10 probability by single words, add-one smoothed)
    and ``score`` (by the backoff automaton of n-grams up to ``order`` words). A
    missing text has only the end token; one text is scored by one task.

    Counts cover the whole corpus. Those of single words go by 64-bit hashes,
    those of longer sequences by shorter ones, of which one in a million collides. What a
    task holds is bounded by the sizes of a block and a bucket. Blocks and
    answers are stored in the session's shared folder, so nothing is counted
    twice when an executor is lost.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType
    folder = new_run_folder(spark, "language-model")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    blocks = stored(_in_blocks(texts, kind), "blocks")
    words, tokens = blocks.agg(F.sum(F.octet_length("tokens")) / 4, F.sum("learned_words")).first()
    bits = max(0, int(np.ceil(np.log2((words or 1) / BUCKET_GRAMS))))
    answers = stored(_asked(blocks, order, bits).groupBy("bucket").applyInArrow(
        _answer, "block long, bucket long, totals binary, distinct long"), "answers")
    distinct = answers.agg(F.sum("distinct")).first()[0] or 0
    tokens = tokens or 0

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _scores(batch.slice(i, 1).to_pylist()[0])

    def _scores(row: dict) -> pa.RecordBatch:
        grams = _grams(row, order)
        counts = np.frombuffer(b"".join(x["totals"] for x in sorted(row["answers"], key=lambda x: x["bucket"])), np.int64)
        model = Automaton(grams, counts, tokens, distinct, smoothing)
        starts, single = np.concatenate(([0], grams.ends[:-1])), counts[grams.at[0]]
        base = np.add.reduceat(np.log10((single + 1) / (tokens + distinct + 1)), starts)
        return pa.record_batch([
            pa.array(row["ids"], to_arrow_type(kind)), pa.array(row["learned"]), pa.array(grams.ends - starts),
            pa.array(np.add.reduceat((single > 0).astype(np.int64), starts)), pa.array([tokens] * len(starts), pa.int64()), pa.array(base),
            pa.array([model.score(grams.tokens[a:b].tolist()) for a, b in zip(starts, grams.ends, strict=True)], pa.float64())],
            names=[id_col, "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    together = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "totals")).alias("answers"))
    return blocks.join(together, "block").select("ids", "learned", "ends", "tokens", "words", "answers").mapInArrow(scored, (
        f"`{id_col}` {kind.simpleString()}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
