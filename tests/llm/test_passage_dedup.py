import collections
import random

from storehouse.llm import passage_dedup
from storehouse.llm.passage_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def brute(rows, width):
    texts = [(text or "").encode().split() for _, text in rows]
    counts = collections.Counter(tuple(words[i:i + width]) for words in texts for i in range(len(words) - width + 1))
    out = []
    for (i, _), words in zip(rows, texts, strict=True):
        gone = {at + k for at in range(len(words) - width + 1) if counts[tuple(words[at:at + width])] > 1 for k in range(width)}
        out.append((i, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)))
    return sorted(out, key=repr)


def found(spark, rows, width):
    got = drop_repeated_passages(spark.createDataFrame([(*r, "other") for r in rows], SCHEMA).repartition(5), width)
    assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
    return sorted(map(tuple, got.collect()), key=repr)


def test_equals_brute_force(spark, monkeypatch):
    pick = random.Random(5)
    common = [f"ü{pick.randrange(900)}" for _ in range(60)]
    rows = [(i, " ".join(pick.choice("abcdefgh") for _ in range(pick.randrange(60)))) for i in range(120)]
    rows += [(200 + i, f"Start{i} \x0b" + "\n".join(common[i:]) + " end") for i in range(30)]
    rows += [(300, "x " * 500), (301, None), (302, ""), (None, "  one"), (None, rows[3][1]), (3, rows[3][1]), (303, " \t\n"),
             (304, " ".join(f"long{k}" for k in range(5000)) + " " + " ".join(common))]
    want = {width: brute(rows, width) for width in (1, 4, 35)}
    for width, expected in want.items():
        assert found(spark, rows, width) == expected
    # Small blocks and parts, so that copies meet from many of them, and a sketch that is far too small.
    monkeypatch.setattr(passage_dedup, "BLOCK_WORDS", 100)
    monkeypatch.setattr(passage_dedup, "PART_VALUES", 64)
    monkeypatch.setattr(passage_dedup, "CELLS_PER_WORD", 1)
    assert found(spark, rows, 4) == want[4]


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
