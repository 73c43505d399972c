"""Runnable corpus jobs: each reads the tables in a folder and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.llm.bpe import encode_texts
from storehouse.llm.chat_format import format_turns, read_back
from storehouse.llm.collocations import find_collocations
from storehouse.llm.decontaminate import mark_leaks
from storehouse.llm.language_model import score_texts
from storehouse.llm.license_scan import scan_licenses
from storehouse.llm.line_dedup import drop_common_lines
from storehouse.llm.line_quality import fit_line_model, quality_score
from storehouse.llm.passage_dedup import drop_repeated_passages
from storehouse.llm.periodic_runs import find_periodic_runs
from storehouse.llm.simhash import near_duplicate_groups
from storehouse.llm.syncmers import compare_texts
from storehouse.llm.warc import read_archives, write_archives
from storehouse.session import new_run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them ten documents or more share, and a digest of the rest."""
    kept = drop_common_lines(table(spark, folder, "documents"), min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id in its group of near duplicates."""
    return near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number and a digest of its token ids, and a digest of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode_texts(table(spark, folder, "documents"), path)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list each record with the page it repeats, if any."""
    archives = new_run_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), archives)
    return read_archives(spark, archives, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


#: License phrases that are counted wherever they stand.
LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, places of well-known license phrases, and labels of all licenses found."""
    scanned = scan_licenses(table(spark, folder, "documents"), LICENSE_PHRASES)
    return scanned.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        F.col("license_score").alias("score"), "licenses")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and learned texts, read back from the formatted text."""
    return read_back(format_turns(turns))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document, with its alignment score and place."""
    marked = mark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


#: Documents that score lower count as bad.
QUALITY_THRESHOLD = 0.3


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model that never saw a fifth of the labels."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_line_model(docs, table(spark, folder, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def fingerprint_report(versions: DataFrame) -> DataFrame:
    """Compare documents (``doc_id``, ``text``) with an ``edited_text`` and with the ``next_text``, by fingerprints alone."""
    edited, after = (F.col("__compared.others")[i] for i in range(2))
    return versions.withColumn("__compared", compare_texts(F.col("text"), F.col("edited_text"), F.col("next_text"))).select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"), "__compared.fingerprint",
        edited["fingerprint"].alias("edited_fingerprint"), edited["likeness"].alias("near_edited"), after["likeness"].alias("near_next"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a language model that never saw a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(table(spark, folder, "documents"), learned=~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them lie in passages of 35 words that occur again, and a digest of the rest."""
    kept = drop_repeated_passages(table(spark, folder, "documents"), window_words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the one with the most repeats, and digests of all runs and of the collapsed text."""
    runs = find_periodic_runs(docs)
    better = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return runs.withColumn("best", better).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    found = find_collocations(table(spark, folder, "documents"), group="lang", top=2000, min_count=30)
    return found.select("lang", "rank", "phrase", F.col("count").alias("a"), F.col("left").alias("l"), F.col("right").alias("r"),
                        F.col("group_words").alias("n"), "score")
