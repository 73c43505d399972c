import random

import numpy as np

from storehouse.llm.periodic_runs import find_periodic_runs, runs_of

SCHEMA = "doc_id long, text string, runs string"


def brute(words, least_words=6, repeats=4):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(least_words, repeats * period):
                found.setdefault((at, end + period), period)  # the smallest one comes first
            at = end + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words, runs):
    gone = {k for a, length, q in runs for k in range(a + q, a + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def made_texts():
    pick = random.Random(3)
    texts = [[pick.choice("ab") for _ in range(pick.randrange(80))] for _ in range(150)]
    texts += [[pick.choice("abcdefghijk") for _ in range(pick.randrange(60))] for _ in range(50)]
    for _ in range(120):
        root = [pick.choice("abcde") for _ in range(pick.randrange(1, 40))]
        series = (root * 9)[:pick.randrange(3 * len(root), 9 * len(root))]
        texts.append(texts[pick.randrange(60)][:pick.randrange(30)] + series + series[:pick.randrange(9)] * pick.randrange(6) + ["x", "y"])
    return [*texts, [], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 700, ["a", "b"] * 4, ["a", "b"] * 3, texts[-1]]


def test_equals_brute_force():
    texts = made_texts()
    words, ends = np.array([ord(w) for text in texts for w in text]), np.cumsum([len(text) for text in texts])
    starts = ends - [len(text) for text in texts]
    for least_words, repeats in ((6, 4), (1, 4), (20, 6)):
        want = [(int(s) + a, int(s) + a + length, q) for s, text in zip(starts, texts, strict=True) for a, length, q in brute(text, least_words, repeats)]
        assert sorted(map(tuple, runs_of(words, ends, least_words, repeats).T.tolist())) == sorted(want)


def test_rows(spark):
    texts = [" \n".join(text) for text in made_texts()[::7]] + [None, "", " \t", "ü ü ü ü ü ü ü", "x " + "one two " * 9000 + "three"]
    rows = [(i if i % 5 else None, text, "other") for i, text in enumerate(texts)]
    got = find_periodic_runs(spark.createDataFrame(rows + rows[:3], SCHEMA))
    want = []
    for i, text, _ in rows + rows[:3]:
        words = (text or "").split()
        runs = brute(words) if len(words) < 9000 else [(1, 18000, 2)]
        want.append((i, len(words), runs, collapsed(words, runs)))
    assert got.columns == ["doc_id", "n_words", "runs", "text"]
    assert sorted(((r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert find_periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
