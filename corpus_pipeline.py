"""Prepares the documents of a folder for training a language model.

Low-quality documents go, then lines that many documents share, near
duplicates, and documents that hold benchmark items. The rest is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.llm.bpe import encode_texts
from storehouse.llm.decontaminate import remove_leaked
from storehouse.llm.jobs import QUALITY_THRESHOLD, table
from storehouse.llm.line_dedup import drop_common_lines
from storehouse.llm.line_quality import fit_line_model, quality_score
from storehouse.llm.simhash import keep_one_of_each_group
from storehouse.session import new_run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model of the labelled ones doesn't take for bad."""
    model = fit_line_model(docs, table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(F.col("text"), model) >= QUALITY_THRESHOLD)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten documents or more share. A document stays even if nothing is left of it."""
    kept = drop_common_lines(docs.select("doc_id", "text", F.struct("*").alias("__doc")))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*(changed.get(name, F.col(f"__doc.`{name}`")).alias(name) for name in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in two bits at most."""
    return keep_one_of_each_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, edited or not."""
    return remove_leaked(docs, table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ids, and whether they decode to exactly that text."""
    coded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("quality", good_documents),
    ("common lines", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's result is stored in the session's shared folder."""
    folder = new_run_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        found = stage(spark, docs, sf_dir)
        found.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(found.schema).parquet(f"{folder}/{number}")
    return docs
