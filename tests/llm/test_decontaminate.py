import random

import numpy as np

from storehouse.llm.decontaminate import GAP, MISMATCH, align, mark_leaks, remove_leaked

ITEMS = "item_id long, text string"


def smith_waterman(text, item):
    table = [[0.0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a == b else -MISMATCH), table[i - 1][j] - GAP, table[i][j - 1] - GAP)
    return max(map(max, table))


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(1)
    texts, items = rng.integers(0, 5, (200, 12)), rng.integers(1, 5, (200, 9))
    items[:50, 5:] = -1
    want = [smith_waterman(t.tolist(), [x for x in i.tolist() if x > 0]) for t, i in zip(texts, items, strict=True)]
    assert np.allclose(align(texts, items), want)


def test_finds_edited_copies_and_leaves_others(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    say = lambda n: rng.choices(words, k=n)
    items = {i: say(rng.choice((8, 30, 50))) for i in range(30)} | {99: say(300)}
    docs, want = [], set()
    for i in range(200):
        text = say(rng.randrange(300))
        if i % 3 == 0:
            item = rng.choice(list(items))
            copy = list(items[item])
            if i % 2:
                for at in range(4, len(copy), 6):  # every sixth word is another, missing or doubled
                    copy[at] = rng.choice(("other", "", copy[at] + " " + copy[at]))
            text += [" ".join(copy).upper().replace(" ", ", ")] + say(20)
            want.add((i, item))
        docs.append((i, " ".join(text), "x"))
    common = " ".join(items[0])  # an item that most documents hold
    docs += [(1000 + i, f"{i} {common}. {i}", "") for i in range(400)] + [(2000, None, ""), (None, "", ""), (2001, common * 300, "")]
    want |= {(1000 + i, 0) for i in range(400)} | {(2001, 0)}
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in items.items()), (200, None), (201, "two words"), (None, "")], ITEMS)
    frame = spark.createDataFrame(docs, "doc_id long, text string, leaks string")
    for size in (4_000_000, 3000):
        rows = mark_leaks(frame, benchmark, block_chars=size).collect()
        assert {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks} == want
    clean = remove_leaked(frame, benchmark)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {d[0] for d in docs} - {d for d, _ in want}


def test_copies_are_found_however_often_they_occur(spark):
    item = [f"w{i}" for i in range(40)]
    edited = " ".join("other" if i % 4 == 3 else word for i, word in enumerate(item))
    benchmark = spark.createDataFrame([(7, " ".join(item))], ITEMS)
    for copies in (10, 1000):
        # One whole copy makes every sequence of the item occur.
        docs = [(i, f"{i} {edited} {i}") for i in range(copies)] + [(-1, " ".join(item)), (-2, "w0 w1 w2 and no more")]
        rows = mark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
        assert {row.doc_id for row in rows if row.leaks} == {*range(copies), -1}
        assert {leak.score for row in rows if row.doc_id >= 0 for leak in row.leaks} == {0.6375}


def test_equals_aligning_every_document_with_every_item(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)]
    items = {i: rng.choices(vocabulary, k=rng.randrange(6, 30)) for i in range(12)}
    docs = []
    for i in range(150):
        copy, changes = [], rng.choice((0, 0.2, 0.34, 0.5))
        for word in items[i % 12]:
            edit = rng.random() < changes
            copy += [word] if not edit else rng.choice(([], ["other"], [word, "more"]))
        docs.append((i, " ".join([*rng.choices(vocabulary, k=5), *copy, *rng.choices(vocabulary, k=5)])))
    third = [word if at % 3 else "other" for at, word in enumerate(items[3] * 2)]
    items[99], docs = items[3] * 2, [*docs, (999, " ".join(third))]
    want = {}
    for doc, text in docs:
        for item, words in items.items():
            score = smith_waterman(text.split(), words) / len(words)
            if score >= 0.5:
                want[doc, item] = round(score, 4)
    assert (999, 99) in want
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], ITEMS)
    rows = mark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(row.doc_id, leak.item_id): round(leak.score, 4) for row in rows for leak in row.leaks} == want


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string"), spark.createDataFrame([(1, "a b c d")], ITEMS)
    assert mark_leaks(docs.limit(0), items).count() == 0
    assert mark_leaks(docs, items.limit(0)).first().leaks == []
    assert remove_leaked(docs, items.limit(0)).count() == 1
