import collections
import random
import re

import pytest

from storehouse.llm import collocations
from storehouse.llm.collocations import find_collocations

SCHEMA = "doc_id long, text string, lang string, count string"


def brute(rows, top, min_count, max_words=4, covered=80):
    counts, sizes = collections.Counter(), collections.Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            sizes[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    around = collections.Counter()
    for (lang, words), n in counts.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                around[lang, words[i:i + size]] = max(around[lang, words[i:i + size]], n)
    found = collections.defaultdict(list)
    for (lang, words), n in counts.items():
        if len(words) > 1 and n >= min_count and not 100 * around[lang, words] >= covered * n:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2000000 * n // (a + b), k, a, b) for k, (a, b) in enumerate(cuts))
            found[lang].append((-score, -n, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -n, left, right, sizes[lang], -score) for lang, each in found.items()
                  for rank, (score, n, phrase, left, right) in enumerate(sorted(each)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(1)
    words = ["the", "of", "New", "york", "é", "É", "𝕏", "a-b", "x\x00y", "stock", "exchange", "\x1f"]
    texts = [" ".join(pick.choices(words, range(12, 0, -1), k=pick.randrange(40))).replace("a-b", pick.choice(["a-b", "a-b.", "!\n", "\t, "])) for _ in range(400)]
    texts += ["the new york stock exchange"] * 90 + [None, "", " .\n", "b " * 3000, "no Phrase here", "the  new\tyork"]
    return [(i, text, pick.choice(["en", "en", "en", "de", None, ""]), "other") for i, text in enumerate(texts)] + [(None, "of the of the", None, None)]


def test_equals_brute_force(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = brute(rows, 40, 5)
    got = find_collocations(docs, top=40, min_count=5)
    assert got.columns == ["lang", "rank", "phrase", "count", "left", "right", "group_words", "score"]
    assert sorted(map(tuple, got.collect())) == want
    # Many small trees and blocks, with common words extended up to the last one.
    monkeypatch.setattr(collocations, "TREE_SUFFIXES", 60)
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 500)
    assert sorted(map(tuple, find_collocations(docs, top=40, min_count=5).collect())) == want


def test_tables_without_phrases(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert find_collocations(spark.createDataFrame([(1, None, None, None)], SCHEMA)).count() == 0
