import random

import numpy as np
import xxhash

from storehouse.llm import golay
from storehouse.llm.components import connected_components
from storehouse.llm.simhash import fingerprint, keep_one_of_each_group, link_fingerprints, near_duplicate_groups


def closure(nodes, linked):
    """The smallest member of each node's group, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).split() if text else []
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("", " \t", "one", "Two words", "a b c", "A b\x0bc D é", " ".join(map(str, range(40_000)))):
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_golay_code_is_perfect_and_near_words_share_an_index():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    index = golay.nearest(words)
    checks, _ = golay._tables()
    assert max(bin(int(x)).count("1") for x in words ^ (index << 11 | checks[index])) <= 3
    for a, b in ((0, 1), (3, 22), (7, 7)):
        other = words ^ (1 << a) ^ (1 << b)
        for x, y in zip(golay.nearby(words, 23), golay.nearby(other, 23), strict=True):
            assert set(x) & set(y)


def test_links_connect_what_brute_force_links(spark):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        x = rng.getrandbits(64)
        values.add(x)
        for _ in range(rng.choice((0, 1, 8, 40))):
            for _ in range(rng.choice((1, 2, 3))):
                x ^= 1 << rng.randrange(64)
            values.add(x)
    values = [x - (1 << 64) * (x >> 63) for x in values]
    pairs = [(a, b) for a in values for b in values if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for block_size in (1024, 6, 1):  # all blocks are compared in pairs, some, none
        links = [tuple(r) for r in link_fingerprints(frame, block_size).collect()]
        assert {(min(x), max(x)) for x in links} <= set(pairs)
        assert closure(values, links) == closure(values, pairs)


def test_components_of_chains_stars_and_odd_links(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000), 120)
    links = [*zip(chain, chain[1:], strict=False), *((2000, 2001 + i) for i in range(50)), (5000, 5000), (2001, 2000)]
    frame = spark.createDataFrame([*links, (None, 7), (8, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(frame).collect()}
    assert got == {n: c for n, c in closure({x for p in links for x in p}, links).items() if n != 5000}
    assert connected_components(frame.filter("a is null")).count() == 0


def test_groups_take_the_smallest_id(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(9, text), (4, text.upper()), (7, text + " more"), (1, "something else entirely here"), (3, None), (2, " "),
            (5, ""), (None, text), (None, "no id at all here"), (9, text)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    got = near_duplicate_groups(docs).collect()
    marks = [plain_fingerprint(t) for _, t in rows]
    linked = [(a, b) for a in range(len(rows)) for b in range(a) if bin(marks[a] ^ marks[b]).count("1") <= 2]
    group = closure(range(len(rows)), linked)
    least = {g: min((rows[i][0] for i in group if group[i] == g and rows[i][0] is not None), default=None) for g in group.values()}
    want = [(rows[i][0], marks[i], least[group[i]]) for i in range(len(rows))]
    assert sorted(((r[0], r[1] % (1 << 64), r[2]) for r in got), key=repr) == sorted(want, key=repr)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(9, text), (4, text.upper()), (None, text), (1, "something else entirely here"), (None, None), (None, ""), (6, "A b c"),
            (6, "A b c"), (None, "no id at all here"), (None, "no id at all here")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, fingerprint int")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text or "") for r in kept.collect()), key=repr) == sorted(
        [(4, text.upper()), (1, rows[3][1]), (None, ""), (6, "A b c"), (None, "no id at all here")], key=repr)
