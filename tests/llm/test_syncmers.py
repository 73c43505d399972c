import random

from pyspark.sql import functions as F

from storehouse.llm import syncmers
from storehouse.llm.syncmers import (
    INNER, RUN, anchors, compare_texts, fingerprint, fingerprint_likeness, in_order, likeness, text_fingerprint,
)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeé日", k=rng.randrange(2, 8))) for _ in range(n))


def test_anchors_depend_on_their_run_alone(monkeypatch):
    rng = random.Random(1)
    text = prose(rng, 500)
    hashes, starts = anchors(text)
    assert 0.1 < len(starts) / len(text) < 0.3
    assert max(b - a for a, b in zip(starts, starts[1:], strict=False)) <= RUN - INNER + 1
    for mark, at in list(zip(hashes, starts, strict=True))[::20]:
        alone, place = anchors(text[at:at + RUN])
        assert alone.tolist() == [mark] and place.tolist() == [0]
    monkeypatch.setattr(syncmers, "BLOCK", 100)  # many blocks give the same anchors
    again, places = anchors(text)
    assert again.tolist() == hashes.tolist() and places.tolist() == starts.tolist()


def plain_anchors(text):
    """Where runs start whose smallest inner substring, by hash, is the first or the last: one run after the other."""
    odd, limit = int(syncmers.ODD), 1 << 64

    def mark(part):
        x = 0
        for character in part:
            x = (x * odd + ord(character)) % limit
        x = (x ^ x >> 31) * odd % limit
        return x ^ x >> 29

    runs = ([mark(text[i:i + INNER]) for i in range(at, at + RUN - INNER + 1)] for at in range(len(text) - RUN + 1))
    return [at for at, marks in enumerate(runs) if min(marks) in (marks[0], marks[-1])]


def test_anchors_equal_brute_force():
    rng = random.Random(5)
    for text in ("", "a" * (RUN - 1), "a" * 40, "ab" * 30, "\0é日𝄞" * 20, *(prose(rng, n) for n in (3, 30, 300))):
        assert anchors(text)[1].tolist() == plain_anchors(text)


def test_likeness_follows_the_shared_part():
    rng = random.Random(2)
    for _ in range(20):
        text, other = prose(rng, 400), prose(rng, 400)
        edited = text[:-len(text) // 4] + other[:len(text) // 4]
        assert likeness(fingerprint(text), fingerprint(text)) == 1
        assert 0.3 < likeness(fingerprint(text), fingerprint(edited)) < 0.9
        assert likeness(fingerprint(text), fingerprint("A new start. " + text)) > 0.85
        assert likeness(fingerprint(text), fingerprint(other)) < 0.1


def test_a_passage_inserted_in_the_middle_leaves_both_sides_alike():
    rng = random.Random(3)
    for _ in range(20):
        text, passage = prose(rng, 400), prose(rng, 60)
        longer = f"{text[:len(text) // 2]} {passage} {text[len(text) // 2:]}"
        assert likeness(fingerprint(text), fingerprint(longer)) > 0.8
        assert likeness(fingerprint(longer), fingerprint(text)) > 0.8


def test_a_small_change_shows_in_a_long_text():
    rng = random.Random(4)
    text = prose(rng, 40_000)
    for _ in range(20):
        at, passage = rng.randrange(len(text) * 9 // 10), prose(rng, 800)  # two per cent of the text
        edited = text[:at] + passage + text[at + len(passage):]
        assert 0.9 < likeness(fingerprint(text), fingerprint(edited)) < 1
    assert likeness(fingerprint(text), fingerprint(text[:len(text) // 2])) > 0.5
    assert likeness(fingerprint(text), fingerprint(prose(rng, 400))) < 0.1


def test_places_in_order():
    assert [in_order(places) for places in ([], [5], [1, 2, 3], [3, 2, 1], [7, 1, 8, 2, 3, 9])] == [0, 1, 3, 1, 4]


def test_odd_texts(spark):
    texts = [None, "", "a", "b", "a" * 15, "a" * 16, "ab" * 400_000, " "]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = frame.select("text", text_fingerprint(F.col("text")).alias("mark")).withColumn(
        "same", fingerprint_likeness(F.col("mark"), F.col("mark"))).collect()
    assert all(r.same == 1 for r in rows)
    for row in frame.select("text", compare_texts(F.col("text"), F.lit("a"), F.col("text")).alias("all")).collect():
        mark = fingerprint(row.text or "")
        assert row["all"].asDict(True) == {"fingerprint": mark, "others": [
            {"fingerprint": fingerprint("a"), "likeness": likeness(mark, fingerprint("a"))}, {"fingerprint": mark, "likeness": 1.0}]}
    assert [r.mark == "" for r in rows] == [not t for t in texts]
    assert likeness(fingerprint("a"), fingerprint("b")) == likeness("", fingerprint("b")) == 0
    assert frame.limit(0).select(text_fingerprint(F.col("text"))).count() == 0
