import random
from collections import Counter
from math import isclose, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storehouse.llm import backoff, language_model
from storehouse.llm.language_model import score_texts

SCHEMA = "doc_id long, text string, score string"


def plain_scores(rows, order, smoothing):
    """The same model, word by word from counts in dictionaries."""
    texts = [[*("".join(c.lower() if c.isascii() else c for c in text or "").split()), "\n"] for _, text, _ in rows]
    counts = Counter(tuple(t[i:i + n]) for t, (_, _, learn) in zip(texts, rows, strict=True) if learn
                     for n in range(1, order + 1) for i in range(len(t) - n + 1))
    total, distinct = sum(c for g, c in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (total + distinct + 1)
        return (counts[gram] + smoothing * chance(gram[1:])) / (counts[gram[:-1]] + smoothing)

    return [(len(t), sum(counts[w,] > 0 for w in t), total, sum(log10(chance((w,))) for w in t),
             sum(log10(chance(tuple(t[max(0, i - order + 1):i + 1]))) for i in range(len(t)))) for t in texts]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_equals_plain_counts(spark, monkeypatch, order):
    rng = random.Random(order)
    rows = [(i, " ".join(rng.choices(("a", "B", "b", "c\n", "é", f"x{i % 5}"), k=rng.randrange(25))), i % 4 != 1) for i in range(60)]
    rows += [(60, None, True), (None, "", False), (61, "never seen words", False), (3, rows[3][1], True)]
    frame = spark.createDataFrame([(i, text, str(learn)) for i, text, learn in rows], SCHEMA).repartition(3)
    score = lambda: score_texts(frame, F.col("score") == "True", order, 2.0).collect()
    got = score()
    want = {(row[0], row[1] or ""): result for row, result in zip(rows, plain_scores(rows, order, 2.0), strict=True)}
    assert len(got) == len(rows)
    by_id = {i: result for (i, _), result in want.items()}
    for row in got:
        assert all(isclose(a, b, abs_tol=1e-9) for a, b in zip(tuple(row)[2:], by_id[row.doc_id], strict=True))
    monkeypatch.setattr(language_model, "BUCKET_GRAMS", 16)  # more buckets give the same counts
    assert sorted(map(repr, score())) == sorted(map(repr, got))


def test_words_whose_hashes_begin_alike_are_counted_apart(spark, monkeypatch):
    marks = {b"near": 0x1234567890000001, b"alike": 0x1234567890000002}
    digest = language_model.xxhash.xxh64_intdigest
    monkeypatch.setattr(language_model, "_word_hash", lambda word: marks.get(word, digest(word)))
    monkeypatch.setattr(backoff, "_mixed", lambda x: x)
    block = language_model._Block()
    block.add(1, b"near near", True)
    block.add(2, b"alike", False)
    row = block.row(0, pa.int64()).to_pylist()[0]
    asked = next(language_model.ask_counts(iter([pa.RecordBatch.from_pylist([row])]), 1, 0))
    answer = language_model._answer(pa.Table.from_batches([asked]))
    assert sorted(np.frombuffer(answer["totals"][0].as_py(), np.int64)) == [0, 1, 2]
    assert answer["distinct"].to_pylist() == [2]


def test_nothing_learned_or_no_texts(spark):
    frame = spark.createDataFrame([(1, "a b", "")], SCHEMA)
    assert score_texts(frame, F.lit(False)).first().train_tokens == 0
    assert score_texts(frame.limit(0), F.lit(True)).count() == 0
