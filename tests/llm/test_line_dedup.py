import collections

from storehouse.llm.line_dedup import drop_common_lines

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, n_lines string"


def brute(rows, min_docs, min_chars):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    docs = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            docs[key(line)].add((i, text or ""))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(docs[key(x)]) < min_docs]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_equals_brute_force(spark):
    rows = [(i, f"Own line {i}\n  Shared NOTICE \x0b\nÉCOLE\n\n tail {i % 2}\n") for i in range(6)]
    rows += [(6, None), (7, ""), (8, "shared notice"), (9, "école\nÉcole"), (None, "shared notice\nx"), (None, "y"),
             (10, " Shared notice"), (0, rows[0][1]), (11, "\n".join(f"shared notice\nline {k}" for k in range(3000)))]
    for min_docs, min_chars in ((3, 1), (2, 7), (3, 0), (100, 1)):
        got = drop_common_lines(spark.createDataFrame([(*r, "other") for r in rows], SCHEMA), min_docs, min_chars)
        assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
        assert sorted(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=repr) == brute(rows, min_docs, min_chars)


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_places_of_a_very_common_line_are_spread_over_tasks(spark):
    settings = {"autoBroadcastJoinThreshold": "-1", "adaptive.autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "64k",
                "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "adaptive.coalescePartitions.enabled": "false", "shuffle.partitions": "16"}
    before = {name: spark.conf.get(f"spark.sql.{name}", None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        docs = spark.range(30_000).selectExpr("id as doc_id", "concat('own ', id, '\\nshared\\nshared') as text")
        kept = drop_common_lines(docs)
        assert {r.n_dropped for r in kept.collect()} == {2}
        plan = kept._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
        joins = [line for line in plan.splitlines() if "SortMergeJoin" in line and "__key" in line]
        assert joins and all("skew=true" in line for line in joins)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(f"spark.sql.{name}")
            else:
                spark.conf.set(f"spark.sql.{name}", value)
