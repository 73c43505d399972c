"""Type-2 history: the backfill replay equals step-by-step application; dimension keys never move."""

import datetime as dt

from pyspark.sql import functions as F

from storehouse.operators.history import (
    dim_customers,
    dim_customers_update,
    scd2_replay,
    scd2_step,
)
from tests.compare import spark_rows

T1, T2, T3 = dt.datetime(2025, 1, 6, 2), dt.datetime(2025, 1, 7, 2), dt.datetime(2025, 1, 8, 2)
SCHEMA = ("user_id long, first_name string, last_name string, email string, phone string, gender string, "
          "age long, birth_date date, role string, as_of timestamp_ntz")


def _user(uid, email, as_of, role="user"):
    # Made-up users for the test.
    return (uid, f"F{uid}", "L", email, None, "x", 30, dt.date(1995, 1, 1), role, as_of)


SNAPSHOTS = [
    _user(1, "a@x", T1), _user(2, "b@x", T1), _user(3, "c@x", T1), _user(3, "c@x", T1),   # repeated row
    _user(1, "A@x", T2), _user(2, "b@x", T2), _user(4, None, T2),                        # 1 changes, 3 leaves
    _user(1, "A@x", T3), _user(2, "b@x", T3), _user(3, "c@x", T3), _user(4, "d@x", T3),  # 3 returns, NULL -> value
]


def _history_by_steps(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    history = None
    for t in (T1, T2, T3):
        history = scd2_step(history, snaps.where(F.col("as_of") == F.lit(t)), t)
    return history


def test_replay_equals_steps(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    assert spark_rows(scd2_replay(snaps)) == spark_rows(_history_by_steps(spark))


def test_versions_close_on_change_and_deletion(spark):
    hist = {(r.user_id, r.valid_from): r.valid_to for r in _history_by_steps(spark).collect()}
    assert hist == {
        (1, T1): T2, (1, T2): None,
        (2, T1): None,
        (3, T1): T2, (3, T3): None,
        (4, T2): T3, (4, T3): None,
    }


def test_rerun_of_a_step_changes_nothing(spark):
    history = _history_by_steps(spark)
    snaps = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    again = scd2_step(history, snaps.where(F.col("as_of") == F.lit(T3)), T3)
    assert spark_rows(again) == spark_rows(history)


def test_incremental_dimension_equals_full_build_and_keeps_keys(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    history = None
    dim = None
    seen_keys = {}
    for t in (T1, T2, T3):
        history = scd2_step(history, snaps.where(F.col("as_of") == F.lit(t)), t)
        history = spark.createDataFrame(history.collect(), history.schema)
        dim = dim_customers_update(dim, history)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
        for r in dim.collect():
            assert seen_keys.setdefault(r.scd_id, r.customer_key) == r.customer_key
    assert spark_rows(dim) == spark_rows(dim_customers(history))
    assert sorted(r.customer_key for r in dim.collect()) == list(range(1_000_001, 1_000_001 + dim.count()))
    assert spark_rows(dim_customers_update(dim, history)) == spark_rows(dim)
