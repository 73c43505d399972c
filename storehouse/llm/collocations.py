"""Finds phrases whose words stand together more often than apart, in a corpus of any size.

Phrases are counted with suffix trees that are cut off at the longest phrase.
One tree over the corpus would fit no machine, so it is partitioned from the top
down: the words that begin a suffix are extended, word by word, until few enough
suffixes share them for one task. Each task then builds the subtrees below its
own beginnings, and a phrase's count is the sum of the leaves under it.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storehouse.llm.columns import each_bytes
from storehouse.llm.packing import pack, unpack
from storehouse.session import new_run_folder

#: Words whose suffixes a task gathers before it passes them on.
BLOCK_WORDS = 1 << 20
#: Suffixes of which one task can hold the tree. In a very large corpus a task takes a millionth of all suffixes
#: instead, so there are never more than a million extended beginnings of each length.
TREE_SUFFIXES, MOST_EXTENDED = 1 << 20, 1 << 20
#: Tasks that look for the best phrases of one group before they are ranked together.
RANKED_APART = 64

#: Ends a piece of text. All characters of ``PIECE_ENDS`` are read as this word, which is number 0.
_END = b"."
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_ENDS_AS_ONE = bytes.maketrans(PIECE_ENDS, _END * len(PIECE_ENDS))


def _numbering() -> defaultdict[bytes, int]:
    numbers = defaultdict(itertools.count().__next__)
    numbers[_END]
    return numbers


def _hashes(words: Iterator[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64)


def _beginnings(suffixes: np.ndarray, hashes: np.ndarray, group: bytes) -> Iterator[np.ndarray]:
    """Hashes of the first word of each suffix, its first two words, and so on."""
    state = np.full(suffixes.shape[1], xxhash.xxh64_intdigest(group), np.uint64)
    for words in suffixes:
        state = (state ^ hashes[words]) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
        yield state


def _sorted_suffixes(suffixes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes (one column each) in the order of their words, with their counts added up."""
    top = int(suffixes.max(initial=0)) + 1
    order, size = suffixes[0], top
    for words in suffixes[1:]:
        if size * top >= 1 << 62:
            order = np.unique(order, return_inverse=True)[1]
            size = len(order)
        order, size = order * top + words, size * top
    _, first, which = np.unique(order, return_index=True, return_inverse=True)
    return suffixes[:, first], np.bincount(which, counts, len(first)).astype(np.int64)


def _gathered(texts: DataFrame, max_words: int, schema: str, rows: Callable[[str, np.ndarray, np.ndarray, list[bytes]], pa.RecordBatch]) -> DataFrame:
    """Pass all suffixes of texts (``group``, ``text``), a block at a time, to ``rows``.

    It gets a group, its distinct suffixes of ``max_words`` words (filled up with
    0 after the end of a piece), their counts, and the words by number.
    """
    def passed(parts: dict[str, list[np.ndarray]], numbers: dict[str, dict[bytes, int]]) -> Iterator[pa.RecordBatch]:
        for group, tokens in parts.items():
            tokens = np.concatenate([*tokens, np.zeros(max_words, np.int64)])
            suffixes = np.lib.stride_tricks.sliding_window_view(tokens, max_words)[np.flatnonzero(tokens[:-max_words])].T.copy()
            for before, words in itertools.pairwise(suffixes):
                words *= before > 0
            yield rows(group, *_sorted_suffixes(suffixes, np.ones(suffixes.shape[1])), list(numbers[group]))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, numbers, total = defaultdict(list), defaultdict(_numbering), 0
        for batch in batches:
            for group, text in zip(batch.column(0).to_pylist(), each_bytes(batch.column(1)), strict=True):
                words = text.lower().translate(_ENDS_AS_ONE).replace(_END, b" . ").split()
                parts[group].append(np.fromiter(map(numbers[group].__getitem__, [*words, _END]), np.int64))
                total += len(words)
                if total >= BLOCK_WORDS:
                    yield from passed(parts, numbers)
                    parts, numbers, total = defaultdict(list), defaultdict(_numbering), 0
        yield from passed(parts, numbers)

    return texts.mapInArrow(gathered, schema)


def _extended_beginnings(texts: DataFrame, max_words: int) -> tuple[int, list[np.ndarray]]:
    """The number of trees to build, and the beginnings of each length (as sorted hashes) that too many suffixes share for one."""
    extended: list[np.ndarray] = []
    limit = trees = 0
    while len(extended) < max_words - 1 and (not extended or len(extended[-1])):
        depth = len(extended)

        def counted(group: str, suffixes: np.ndarray, counts: np.ndarray, words: list[bytes], depth: int = depth) -> pa.RecordBatch:
            below = np.ones(len(counts), bool)
            for known, begin in zip([*extended, None], _beginnings(suffixes[:depth + 1], _hashes(words), group.encode()), strict=True):
                if known is not None:
                    below &= np.isin(begin, known)
            begin, which = np.unique(begin[below], return_inverse=True)
            return pa.record_batch({"begin": pa.array(begin.view(np.int64)), "n": pa.array(np.bincount(which, counts[below], len(begin)).astype(np.int64))})

        counts = _gathered(texts, depth + 1, "begin long, n long", counted).groupBy("begin").agg(F.sum("n").alias("n"))
        if not extended:
            folder = new_run_folder(texts.sparkSession, "beginnings")
            counts.write.parquet(folder)
            counts = texts.sparkSession.read.parquet(folder)
            total = counts.agg(F.sum("n")).first()[0] or 0
            limit = max(TREE_SUFFIXES, total // MOST_EXTENDED)
            trees = total // limit + 1
        common = counts.filter(F.col("n") > limit).select("begin").toArrow().column(0).to_numpy()
        extended.append(np.sort(common.view(np.uint64)))
    return trees, extended


def count_phrases(docs: DataFrame, group: str, max_words: int = 4, min_count: int = 30, text_col: str = "text") -> DataFrame:
    """Count all phrases of up to ``max_words`` words within pieces of text, per value of the column ``group``.

    A-Z are lower-cased. Pieces end at ``. , ; : ! ?`` and line ends, words at
    spaces and tabs. Overlapping places count. Returns ``group`` (not missing),
    ``phrase`` (words joined by one space), ``n_words`` and ``count``, for phrases
    found ``min_count`` times or more; the phrase without words counts all words.
    """
    texts = docs.select(F.col(group).alias("group"), F.col(text_col).alias("text"))
    trees, extended = _extended_beginnings(texts, max_words)

    def dealt(name: str, suffixes: np.ndarray, counts: np.ndarray, words: list[bytes]) -> pa.RecordBatch:
        """The suffixes by the tree they belong to: that of their shortest beginning which wasn't extended."""
        begins, owner, open_ = _beginnings(suffixes, _hashes(words), name.encode()), None, np.ones(len(counts), bool)
        for begin, known in zip(begins, [*extended, np.zeros(0, np.uint64)], strict=False):
            owner = begin.copy() if owner is None else np.where(open_, begin, owner)
            open_ &= np.isin(begin, known)
        tree = ((owner >> np.uint64(20)) % np.uint64(trees)).astype(np.int64)
        order, names, rows = np.argsort(tree, kind="stable"), np.array(words, object), []
        for part in np.split(order, np.flatnonzero(np.diff(tree[order])) + 1):
            if len(part):
                used, local = np.unique(suffixes[:, part], return_inverse=True)
                rows.append((name, int(tree[part[0]]), b" ".join(names[used]), pack(local.ravel()), pack(counts[part])))
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*rows, strict=True) if rows else [[]] * 5, [pa.string(), pa.int64(), *[pa.binary()] * 3], strict=True)],
            names=["group", "tree", "words", "suffixes", "counts"])

    def read(key: tuple, parts: pa.Table) -> pa.Table:
        """Build one tree, as its suffixes in order, and add up the leaves under each of its phrases."""
        numbers, suffixes, counts = _numbering(), [], []
        for row in parts.select(["words", "suffixes", "counts"]).to_pylist():
            known = np.fromiter(map(numbers.__getitem__, row["words"].split()), np.int64)
            suffixes.append(known[unpack(row["suffixes"]).astype(np.int64)].reshape(max_words, -1))
            counts.append(unpack(row["counts"]))
        suffixes, counts = _sorted_suffixes(np.hstack(suffixes), np.concatenate(counts))
        name, names = key[0].as_py(), np.array(list(numbers), object)
        phrases, sizes, totals = [b""], [0], [int(counts.sum())]
        new = np.zeros(len(counts), bool)
        new[0] = True
        for depth, begin in enumerate(_beginnings(suffixes, _hashes(numbers), name.encode())):
            new[1:] |= suffixes[depth, 1:] != suffixes[depth, :-1]
            first = np.flatnonzero(new)
            total = np.add.reduceat(counts, first)
            # Other trees hold more of an extended phrase.
            partly = np.isin(begin[first], extended[depth]) if depth < len(extended) else False
            found = (suffixes[depth, first] > 0) & ((total >= min_count) | partly)
            phrases += [b" ".join(words) for words in names[suffixes[:depth + 1, first[found]]].T]
            sizes += [depth + 1] * int(found.sum())
            totals += total[found].tolist()
        return pa.table({"group": pa.array([name] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(sizes, pa.int32()), "count": pa.array(totals, pa.int64())})

    suffixes = _gathered(texts, max_words, "group string, tree long, words binary, suffixes binary, counts binary", dealt)
    found = suffixes.groupBy("group", "tree").applyInArrow(read, "group string, phrase string, n_words int, count long")
    return (found.groupBy("group", "phrase", "n_words").agg(F.sum("count").alias("count"))
            .filter((F.col("count") >= min_count) | (F.col("n_words") == 0)).withColumnRenamed("group", group))


def find_collocations(docs: DataFrame, group: str = "lang", top: int = 2000, max_words: int = 4, min_count: int = 30,
                      covered_percent: int = 80, missing_group: str = "und", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words, per value of ``group``, that hold together best.

    A phrase is cut in two where that gives the lowest score, the first such
    place: 2,000,000 times its count, divided by the sum of both parts' counts,
    rounded down. A phrase found at least ``covered_percent`` percent of the time
    within one same longer phrase is left out. Returns ``group``, ``rank`` (by
    score, count and phrase), ``phrase``, ``count``, ``left`` and ``right`` (counts of
    both parts), ``group_words`` (all words of the group) and ``score``.

    Counts cover all texts (see ``count_phrases``). A missing text has no words,
    and rows with a missing ``group`` count under ``missing_group``. Other
    columns don't matter. An empty table has no phrases.
    """
    spark = docs.sparkSession
    grouped = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(missing_group)).alias("group"), F.col(text_col).alias("text"))
    folder = new_run_folder(spark, "phrases")
    count_phrases(grouped, "group", max_words, min_count).write.parquet(folder)
    phrases = spark.read.parquet(folder)

    def joined(start: Column | str, length: Column | str) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    def part(text: str, count: str) -> DataFrame:
        return phrases.filter("n_words >= 1").select("group", F.col("phrase").alias(text), F.col("count").alias(count))

    same = ["group", "phrase"]
    several = phrases.filter("n_words >= 2").withColumn("words", F.split("phrase", " "))
    inner = (several.filter("n_words >= 3").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("length") + 1))))
    around = inner.select("group", joined("start", "length").alias("phrase"), "count").groupBy(*same).agg(F.max("count").alias("around"))
    own = several.join(around, same, "left").filter(
        F.col("around").isNull() | (F.col("around").cast("decimal(20)") * 100 < F.col("count").cast("decimal(20)") * covered_percent))

    cuts = own.select("group", "phrase", "count", "words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut")).select(
        "group", "phrase", "count", "cut", joined(F.lit(1), "cut").alias("first"), joined(F.col("cut") + 1, F.size("words")).alias("rest"))
    scored = cuts.join(part("first", "left"), ["group", "first"]).join(part("rest", "right"), ["group", "rest"]).withColumn(
        "score", F.expr("cast(count as decimal(20)) * 2000000 div (cast(left as decimal(20)) + right)"))
    lowest = scored.groupBy(*same, "count").agg(F.min(F.struct("score", "cut", "left", "right")).alias("lowest")).select(*same, "count", "lowest.*")

    best = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    apart = Window.partitionBy("group", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))).orderBy(*best)
    ranked = (lowest.withColumn("rank", F.row_number().over(apart)).filter(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*best)).cast("long")).filter(F.col("rank") <= top))
    sizes = phrases.filter("n_words = 0").select("group", F.col("count").alias("group_words"))
    return ranked.join(sizes, "group").select(F.col("group").alias(group), "rank", "phrase", "count", "left", "right", "group_words", "score")
