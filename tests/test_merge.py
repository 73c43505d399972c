"""Merges: listed columns only, NULLs overwrite, duplicate source keys are rejected."""

import pytest

from storehouse.operators.incremental import DuplicateKeyError, merge_update, merge_upsert, reject_duplicate_keys
from tests.compare import spark_rows

SCHEMA = "k string, a long, b string"


def test_merge_update_changes_only_listed_columns(spark):
    target = spark.createDataFrame([("1", 1, "x"), ("2", 2, "y"), (None, 9, "n")], SCHEMA)
    source = spark.createDataFrame([("1", None, "new"), ("3", 3, "z")], SCHEMA)
    out = merge_update(target, source, ["k"], ["a"])
    assert spark_rows(out) == spark_rows(spark.createDataFrame(
        [("1", None, "x"), ("2", 2, "y"), ("3", 3, "z"), (None, 9, "n")], SCHEMA))


def test_merge_upsert_replaces_whole_rows_and_never_deletes(spark):
    target = spark.createDataFrame([("1", 1, "x"), ("2", 2, "y")], SCHEMA)
    source = spark.createDataFrame([("2", None, None)], SCHEMA)
    out = merge_upsert(target, source, ["k"])
    assert spark_rows(out) == spark_rows(spark.createDataFrame([("1", 1, "x"), ("2", None, None)], SCHEMA))


def test_duplicate_source_keys_are_rejected(spark):
    source = spark.createDataFrame([("1", 1, "x"), ("1", 2, "y")], SCHEMA)
    with pytest.raises(DuplicateKeyError):
        reject_duplicate_keys(source, ["k"])
