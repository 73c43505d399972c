"""Removes lines that many documents share: menus, notices, boilerplate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.llm.columns import BLANKS, ascii_lower, row_identity
from storehouse.session import new_run_folder


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every line whose normalised form occurs in at least ``min_docs`` documents.

    Lines end at ``\\n``. Their key is the line without surrounding ASCII white
    space and with A-Z lower-cased; keys under ``min_chars`` characters are kept
    wherever they occur. Returns the documents with the remaining lines in
    ``text_col``, and ``n_lines`` (before) and ``n_dropped``.

    A missing or empty text is one empty line and comes back empty. Rows equal
    in id and text count as one document and keep all their repeats; rows
    without an id are told apart by their text.

    Only key hashes are counted and joined. A very common line is counted within
    each task first. The common keys are stored in the session's shared folder
    before they meet the lines, so that adaptive execution can split the join
    where one key has very many places. Texts are shuffled once, to meet the
    flags of their lines.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n")
    identity = row_identity(F.col(id_col), text)
    key = ascii_lower(F.btrim(F.col("__line"), F.lit(BLANKS)))
    places = (
        docs.select(identity.alias("__row"), F.posexplode(lines).alias("__at", "__line"))
        .select("__row", "__at", key.alias("__text"))
        .select("__row", "__at", F.when(F.char_length("__text") >= min_chars, F.unhex(F.md5("__text"))).alias("__key"))
    )
    common = (
        places.filter(F.col("__key").isNotNull())
        .groupBy("__key").agg(F.count_distinct("__row").alias("__docs"))
        .filter(F.col("__docs") >= min_docs).select("__key", F.lit(True).alias("__common"))
    )
    folder = new_run_folder(spark, "common-lines")
    common.write.parquet(folder)
    common = spark.read.schema(common.schema).parquet(folder)
    # One flag for each line: testing a line is then one array access, however many lines go.
    flags = (
        places.join(common, "__key", "left")
        .groupBy("__row").agg(
            F.sort_array(F.collect_set(F.struct("__at", F.col("__common").isNotNull().alias("drop")))).alias("__flags"),
            F.bool_or(F.col("__common").isNotNull()).alias("__any"))
        .filter("__any").select("__row", F.col("__flags.drop").alias("__drop"))
    )
    kept = F.filter("__lines", lambda line, at: ~F.get("__drop", at))
    return (
        docs.withColumn("__row", identity).join(flags, "__row", "left")
        .withColumn("__lines", lines)
        .withColumn("__kept", F.when(F.col("__drop").isNull(), F.col("__lines")).otherwise(kept))
        .withColumns({text_col: F.array_join("__kept", "\n"), "n_lines": F.size("__lines").cast("long"),
                      "n_dropped": (F.size("__lines") - F.size("__kept")).cast("long")})
        .drop("__row", "__drop", "__lines", "__kept")
    )
