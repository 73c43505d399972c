"""Scans of the bronze tables and time-travel views over them.

Bronze keeps every load: orders and lines are appended, and user and product
extracts are stacked with their load time. "The users table" at a moment is
the extract with the greatest load time up to that moment.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.functions.calendar import ntz_literal

BRONZE_ORDERS = "bronze_orders"
BRONZE_ORDER_ITEMS = "bronze_order_items"
USER_EXTRACTS = "user_extracts"
PRODUCT_EXTRACTS = "product_extracts"
FX_RATES = "fx_rates"
PROMO_WINDOWS = "promo_windows"
LANDING_LINES = "landing_lines"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def loaded_up_to(df: DataFrame, cut: _dt.datetime | str | Column, ts_col: str = "ingestion_ts") -> DataFrame:
    """The table as it stood at ``cut``: rows loaded at or before it."""
    return df.where(F.col(ts_col) <= ntz_literal(cut))


def loaded_after(df: DataFrame, cut: _dt.datetime | str | Column, ts_col: str = "ingestion_ts") -> DataFrame:
    """Rows loaded strictly after ``cut``."""
    return df.where(F.col(ts_col) > ntz_literal(cut))


def latest_extract(extracts: DataFrame, ts_col: str = "ingestion_ts") -> DataFrame:
    """Rows of the extract with the greatest load time, repeats kept.

    The bound is an uncorrelated scalar subquery, so it is computed once and
    pushed into the scan as a filter.
    """
    newest = extracts.agg(F.max(ts_col)).scalar()
    return extracts.where(F.col(ts_col) == newest)
