"""Document quality from a conditional random field over lines.

Every line is good or bad. Its own shape, that of its neighbours and their
labels decide which, and the share of good text scores the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storehouse.llm.columns import each_bytes

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
SENTENCE = b".,;:?'\"()-"
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in SENTENCE)
FEATURES = 10
#: Largest weight of evidence for one line, so that no sum overflows.
MOST = 30.0
#: Lines of a document that are learned as one series; longer documents are learned in several, so that memory
#: grows with the number of lines alone.
SERIES_LINES = 64


def shape(line: bytes) -> tuple[float, ...]:
    """What a line looks like, whatever its language."""
    words = line.split()
    n, size = len(words), len(line)
    if not n:
        return (1.0, *[0.0] * (FEATURES - 1))
    count = lambda kind: size - len(line.translate(None, kind))
    return (0.0, count(UPPER) / size, count(DIGITS) / size, count(SENTENCE) / n, min(3.0, count(SYMBOLS) / n),
            len(set(words)) / n, sum(map(eq, words, words[1:])) / n, min(20.0, size / n), log1p(n), float(line[-1:] in b".!?"))


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each line its shape, that of the line before and after it, and a constant; and the lines' lengths."""
    lines = text.split(b"\n")
    own = np.array([shape(line) for line in lines])
    edge = np.zeros((1, FEATURES))
    return (np.concatenate([own, np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge]), np.ones((len(lines), 1))], axis=1),
            np.array([len(line) + 1 for line in lines], float))


@dataclass
class LineModel:
    """Weights of the features for a good line, factors for each pair of labels in a row, and a final calibration."""

    weights: np.ndarray
    pairs: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def share_of_good(self, features: np.ndarray, lengths: np.ndarray) -> float:
        """The probability that a character lies in a good line: forward-backward marginals, weighted by length."""
        odds = np.exp(np.clip(features @ self.weights, -MOST, MOST)).tolist()
        (m00, m01), (m10, m11) = self.pairs.tolist()
        forward, ratio = [], None
        for own in odds:  # odds of good to bad, given the lines so far
            ratio = own if ratio is None else own * (m01 + m11 * ratio) / (m00 + m10 * ratio)
            forward.append(ratio)
        good, after = 0.0, 1.0
        for own, before, length in zip(reversed(odds), reversed(forward), reversed(lengths.tolist()), strict=True):
            both = before * after
            good += length * both / (1 + both)
            after = (m10 + m11 * own * after) / (m00 + m01 * own * after)
        return good / float(lengths.sum())

    def score(self, text: bytes) -> float:
        share = min(max(self.share_of_good(*line_features(text)), 1e-6), 1 - 1e-6)
        return 1 / (1 + exp(-min(max(self.offset + self.slope * float(np.log(share / (1 - share))), -MOST), MOST)))


def _padded(rows: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width, rows[0].shape[1]))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def fit(documents: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, steps: int = 200, rate: float = 0.1,
        penalty: float = 1e-3) -> LineModel:
    """Maximise the likelihood of the lines' labels, those of their documents, by gradient steps (Adam) over all documents at once."""
    size = 3 * FEATURES + 1
    if not documents or good.min() == good.max():  # nothing to tell apart
        return LineModel(np.zeros(size), np.ones((2, 2)), 0.0, MOST * float(2 * good.mean() - 1) if documents else 0.0)
    series = [(x[at:at + SERIES_LINES], y) for (x, _), y in zip(documents, good, strict=True) for at in range(0, len(x), SERIES_LINES)]
    lengths = np.array([len(x) for x, _ in series])
    x, width = _padded([x for x, _ in series], int(lengths.max())), int(lengths.max())
    real = np.arange(width)[None, :] < lengths[:, None]
    scale = np.abs(x[real]).mean(axis=0) + 1e-9
    x /= scale
    y = np.array([label for _, label in series])[:, None] * real
    theta, mean, square = np.zeros(size + 3), np.zeros(size + 3), np.zeros(size + 3)
    for step in range(1, steps + 1):
        m00, m01, m10, m11 = 1.0, *np.exp(theta[size:])
        own = np.exp(np.clip(x @ theta[:size], -MOST, MOST))
        forward, after = np.empty_like(own), np.ones_like(own)
        forward[:, 0] = own[:, 0]
        for t in range(1, width):
            forward[:, t] = own[:, t] * (m01 + m11 * forward[:, t - 1]) / (m00 + m10 * forward[:, t - 1])
        for t in range(width - 2, -1, -1):
            odds = own[:, t + 1] * after[:, t + 1]
            after[:, t] = np.where(real[:, t + 1], (m10 + m11 * odds) / (m00 + m01 * odds), 1.0)
        both = forward * after
        marginal = both / (1 + both)
        # Expected and observed label pairs; the pair bad-bad is the yardstick.
        left, right = forward[:, :-1], own[:, 1:] * after[:, 1:]
        joint = np.stack([m01 * right, m10 * left, m11 * left * right])
        joint = joint / (m00 + joint.sum(axis=0)) * real[:, 1:]
        seen = np.array([0, 0, (y[:, :-1] * y[:, 1:]).sum()])
        gradient = np.concatenate([np.einsum("dt,dtf->f", (y - marginal) * real, x), seen - joint.sum(axis=(1, 2))])
        gradient = gradient / real.sum() - penalty * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model = LineModel(theta[:size] / scale, np.array([[1.0, np.exp(theta[size])], [np.exp(theta[size + 1]), np.exp(theta[size + 2])]]))
    model.slope, model.offset = _calibrate(np.array([model.share_of_good(*d) for d in documents]), good)
    return model


def _calibrate(shares: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn shares of good text into probabilities of a good document, by Newton's method."""
    shares = np.clip(shares, 1e-6, 1 - 1e-6)
    x = np.stack([np.log(shares / (1 - shares)), np.ones(len(shares))], axis=1)
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -MOST, MOST)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (good - p) - 1e-2 * theta)
        theta += np.clip(step, -2, 2)
    return max(0.0, float(theta[0])), float(theta[1])


def fit_line_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
                   fit_documents: int = 5000, fit_lines: int = 250_000) -> LineModel:
    """Learn from documents whose ``label_col`` is 1 (good) or 0 (bad).

    The fit uses labelled documents in the order of a hash of their id:
    ``fit_documents`` at most, and as many as have ``fit_lines`` lines together.
    Each is used whole or not at all. Only the lines' features come to the
    driver. Without labels every document scores 0.5.
    """
    chosen = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("__id"), F.col(label_col).cast("double").alias("__good"))
              .orderBy(F.xxhash64("__id"), "__good").limit(fit_documents))

    @F.arrow_udf("struct<features: binary, lengths: binary>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [line_features(text) for text in each_bytes(texts)]
            yield pa.StructArray.from_arrays([pa.array((x[i].tobytes() for x in found), pa.binary()) for i in (0, 1)], ["features", "lengths"])

    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
    lines = F.octet_length("__text") - F.octet_length(F.replace("__text", F.lit("\n"))) + 1
    sizes = (texts.join(F.broadcast(chosen), "__id").groupBy("__id").agg(F.sum(F.coalesce(lines, F.lit(1))).alias("lines"))
             .orderBy(F.xxhash64("__id")).collect())
    total = np.cumsum([row["lines"] for row in sizes])
    used = docs.sparkSession.createDataFrame([(row["__id"],) for row, lines in zip(sizes, total, strict=True) if lines <= fit_lines],
                                             texts.select("__id").schema)
    rows = (texts.join(F.broadcast(chosen.join(F.broadcast(used), "__id")), "__id").select("__id", "__good", features("__text").alias("line"))
            .select("__id", "__good", "line.*").collect())
    rows.sort(key=lambda row: (row["__id"], row["features"]))  # so that a fit doesn't depend on the order of tasks
    return fit([(np.frombuffer(r["features"]).reshape(-1, 3 * FEATURES + 1), np.frombuffer(r["lengths"])) for r in rows],
               np.array([r["__good"] for r in rows]))


def quality_score(text: Column, model: LineModel) -> Column:
    """The probability that a document is good, from its whole text; a missing text is an empty one."""
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(text) for text in each_bytes(texts)], pa.float64())

    return scored.asNondeterministic()(text)  # so that a filter on the score doesn't compute it again
