import os

import corpus_pipeline
from storehouse.llm.line_quality import fit_line_model


def test_each_stage_keeps_the_columns_and_takes_effect(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, folder)
        if name != "token ids":
            assert found.columns == docs.columns and [f.dataType for f in found.schema] == [f.dataType for f in docs.schema]
        found.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] == counts[5] > 0.5 * counts[0]
    assert docs.filter("not exact or n_chars != char_length(text)").count() == 0


def test_odd_rows_and_clashing_columns(spark, tmp_path):
    folder = str(tmp_path)
    rows = [(1, "A line here.", 3), (1, "A line here.", 3), (None, None, None), (2, "", 0), (3, "\n\n", 2), (None, "Words of a text. " * 40, 1)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, n_chars long, n_lines string, leaks string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, None), (None, "none of the above words")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = corpus_pipeline.run(spark, folder).collect()
    assert {(r.doc_id, r.n_lines, r.leaks) for r in got} == {(1, "x", "y"), (None, "x", "y"), (2, "x", "y")}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert fit_line_model(docs, spark.read.parquet(f"{folder}/labels.parquet")).slope == 0
