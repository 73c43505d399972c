"""Near-duplicate documents by SimHash fingerprints that differ in two bits at most."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from storehouse.llm import golay
from storehouse.llm.columns import each_bytes, row_identity
from storehouse.llm.components import connected_components
from storehouse.session import new_run_folder

#: Lowest bit and length of the three segments of a fingerprint.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text: each bit is that of most of its word shingles' hashes."""
    words = text.lower().split()  # of bytes: A-Z alone, and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    ones, n = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    for at in range(0, n, 1 << 15):
        spans = zip(starts[at:min(at + (1 << 15), n)], ends[min(at + shingle_words, len(ends)) - 1:], strict=False)
        hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint``, a long. A text with fewer words than a shingle is one shingle; without words it is 0."""
    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in each_bytes(texts)), np.uint64, len(texts))
            yield pa.array(values.view(np.int64))
    return docs.withColumn("fingerprint", simhash(F.col(text_col)))


@F.arrow_udf(ArrayType(LongType()))
def _block_keys(values: pa.Array) -> pa.Array:
    """Keys such that fingerprints differing in two bits at most share one.

    Of three segments, one holds none of two differing bits, and the next one two at most.
    So a key is one segment as it is and a codeword near the next segment.
    """
    words = np.asarray(values).astype(np.int64)
    parts = [words >> low & ((1 << bits) - 1) for low, bits in SEGMENTS]
    keys = []
    for i, same in enumerate(parts):
        j = (i + 1) % len(parts)
        keys.append(((i << 22 | same) << 12)[:, None] | golay.nearby(parts[j], SEGMENTS[j][1]))
    rows = np.sort(np.concatenate(keys, axis=1), axis=1)
    new = np.ones(rows.shape, bool)
    new[:, 1:] = rows[:, 1:] != rows[:, :-1]
    offsets = np.concatenate(([0], np.cumsum(new.sum(1)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows[new]))


@F.arrow_udf(ArrayType(ArrayType(LongType())))
def _links_within(blocks: pa.Array) -> pa.Array:
    """Pairs that connect the fingerprints of each block that differ in two bits at most: fewer pairs than fingerprints."""
    found = []
    for block in blocks:
        members = np.sort(np.asarray(block.values))
        near = np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= 2
        pairs, unseen = [], near.sum(axis=1) > 1
        while unseen.any():
            reached = [int(unseen.argmax())]
            unseen[reached] = False
            for at in reached:  # grows as further fingerprints are reached
                others = np.flatnonzero(near[at] & unseen)
                unseen[others] = False
                reached += others.tolist()
                pairs += [[members[other], members[at]] for other in others]
        found.append(pairs)
    return pa.array(found, pa.list_(pa.list_(pa.int64())))


def link_fingerprints(values: DataFrame, block_size: int = 1024) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values that differ in two bits at most.

    Fingerprints that share a key from Golay decoding form a block, and any two
    that differ in two bits at most share one. Within a block each pair is
    checked, and only links that connect something new are returned.

    A block of more than ``block_size`` would take one task too long. Its
    fingerprints are filed under themselves and their 64 neighbours instead: two
    values differ in two bits at most if and only if some value lies within one
    bit of both. Those filed together, 65 at most, are linked to the smallest.
    So the work doesn't grow with the pairs of a large block, and no link is lost.
    """
    folder = new_run_folder(values.sparkSession, "blocks")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return values.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")

    keyed = values.select("fingerprint", F.explode(_block_keys("fingerprint")).alias("key"))
    # Stored before the join, so that adaptive execution can split it at a very common key.
    shared = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "keys")
    blocks = stored(keyed.join(shared, "key"), "blocks")
    small = blocks.filter(F.col("n") <= block_size).groupBy("key").agg(F.collect_list("fingerprint").alias("all"))
    within = small.select(F.explode(_links_within("all")).alias("link")).select(
        F.col("link")[0].alias("a"), F.col("link")[1].alias("b"))
    between = F.explode(F.expr(
        "concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))"))
    large = (
        blocks.filter(F.col("n") > block_size).select("fingerprint").distinct().withColumn("between", between)
        .groupBy("between").agg(F.min("fingerprint").alias("b"), F.collect_list("fingerprint").alias("all"))
        .filter("size(all) > 1").select(F.explode("all").alias("a"), "b").filter("a != b")
    )
    return within.unionByName(large).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Fingerprints that differ in two bits at most are linked, and links chain.
    ``component_id`` is the smallest id reachable, the document's own included;
    it is missing where no document of the group has an id. Texts without words
    have fingerprint 0 and are linked like any other. Repeated rows stay repeated.

    Only distinct fingerprints are linked, so thousands of exact copies cost no
    more than one. Fingerprints are stored in the session's shared folder, and
    texts are read once and never shuffled.
    """
    folder = new_run_folder(docs.sparkSession, "simhash")
    fingerprints(docs.select(F.col(id_col), F.col(text_col)), shingle_words, text_col).select(
        F.col(id_col).alias("id"), "fingerprint").write.parquet(folder)
    marked = docs.sparkSession.read.parquet(folder)
    values = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    linked = connected_components(link_fingerprints(values))
    labelled = values.join(linked, values.fingerprint == linked.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop near duplicates: of each group, the document with the smallest id stays.

    Documents without an id come last, in an order that their texts decide. Of
    rows equal in id and text, one stays.
    """
    rank = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"),
                    row_identity(F.col(id_col), F.col(text_col)).alias("row"))
    ranked = docs.withColumn("__rank", rank)
    groups = near_duplicate_groups(ranked, shingle_words, "__rank", text_col)
    first = groups.filter(F.col("__rank") == F.col("component_id")).select("__rank").distinct()
    return ranked.join(first, "__rank", "left_semi").dropDuplicates(["__rank"]).drop("__rank")
