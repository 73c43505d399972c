import os
import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from storehouse.llm.line_quality import FEATURES, LineModel, fit_line_model, line_features, quality_score


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    for lines in (1, 2, 5):
        x, lengths = rng.normal(size=(lines, 3 * FEATURES + 1)), rng.uniform(1, 9, lines)
        model = LineModel(rng.normal(size=3 * FEATURES + 1) / 3, rng.uniform(0.1, 3, (2, 2)))
        odds = np.exp(x @ model.weights)
        total = good = 0.0
        for y in product((0, 1), repeat=lines):
            weight = np.prod(odds ** np.array(y)) * np.prod([model.pairs[a, b] for a, b in zip(y, y[1:], strict=False)])
            total += weight
            good += weight * (np.array(y) * lengths).sum()
        assert np.isclose(model.share_of_good(x, lengths), good / total / lengths.sum())


def test_features_look_at_neighbours():
    x, lengths = line_features(b"One two.\n\nTHREE!!")
    assert lengths.tolist() == [9, 1, 8]
    assert (x[1, FEATURES:2 * FEATURES] == x[0, :FEATURES]).all() and (x[1, 2 * FEATURES:-1] == x[2, :FEATURES]).all()


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    model = fit_line_model(docs, labels.filter(part != 0))
    held = docs.withColumn("score", quality_score(F.col("text"), model)).join(labels.filter(part == 0), "doc_id").collect()
    assert len(held) > 50
    assert np.mean([(r.score >= 0.3) == bool(r.quality) for r in held]) > 0.97


def test_odd_rows_and_labels(spark):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choices(("a", "bc", "def."), k=20)) if i % 2 else "X!! " * 30, "") for i in range(40)]
    docs += [(None, None, ""), (50, "", ""), (51, "\n" * 50_000, ""), (1, docs[1][1], "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(40)), (1, 1), (None, 0), (50, None), (999, 1)], "doc_id long, quality int")
    for some in (labels, labels.filter("quality = 1"), labels.limit(0)):
        model = fit_line_model(frame, some)
        scores = {r.doc_id: r.score for r in frame.withColumn("score", quality_score(F.col("text"), model)).collect()}
        assert all(0 <= s <= 1 for s in scores.values())
    assert set(scores.values()) == {0.5}
    scores = {r.doc_id: r.score for r in frame.withColumn("score", quality_score(F.col("text"), fit_line_model(frame, labels))).collect()}
    assert min(scores[i] for i in range(1, 40, 2)) > max(scores[i] for i in range(0, 40, 2))


def test_learns_from_whole_documents(spark):
    # Good and bad documents start alike; only what follows their first hundred lines differs.
    start = ["A plain line of text."] * 100
    docs = [(i, "\n".join(start + (["More plain text here."] if i % 2 else ["@@ 99 ## 0 ##"]) * 100)) for i in range(40)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    model = fit_line_model(frame, labels)
    scores = {r.doc_id: r.score for r in frame.withColumn("score", quality_score(F.col("text"), model)).collect()}
    assert min(scores[i] for i in range(1, 40, 2)) > 0.5 > max(scores[i] for i in range(0, 40, 2))
    # Documents are left out whole once the rest fills the sample.
    assert fit_line_model(frame, labels, fit_lines=199).slope == 0
