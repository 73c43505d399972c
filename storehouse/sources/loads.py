"""Bronze loads: audit stamping, replace loads for entity extracts, append loads for transactions.

Users and products arrive as full extracts and replace their bronze table;
orders and order lines arrive as daily batches and are appended without
deduplication (a file loaded twice repeats its rows; the quality checks find
them).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.functions.calendar import ntz_literal
from storehouse.sources import landing
from storehouse.sources.warehouse import Warehouse

# Source label stamped on records fetched from the user and catalog APIs.
CATALOG_SOURCE = "catalog_api"

# Entities that arrive as full extracts, with the last of their columns that stand before source and load time.
_LAST_CORE = {"users_api": "role", "products_api": "stock"}


def add_audit_columns(df: DataFrame, source: str, batch_time: _dt.datetime | str) -> DataFrame:
    """Stamp every row with one ``source`` label and one load time, replacing earlier values."""
    return df.withColumns({
        "source": F.lit(source),
        "ingestion_ts": ntz_literal(batch_time),
    })


def bronze_entity(records: DataFrame, last_core: str) -> DataFrame:
    """API records in bronze column order: core fields, then source and load time, then the rest."""
    cols = [c for c in records.columns if c not in ("source", "ingestion_ts")]
    cut = cols.index(last_core) + 1
    return records.select(*cols[:cut], "source", "ingestion_ts", *cols[cut:])


def load_replace(wh: Warehouse, df: DataFrame, table: str) -> DataFrame:
    """Replace a bronze table with ``df`` (a new version; readers switch once it is complete)."""
    return wh.write(df, "bronze", table)


def load_append(wh: Warehouse, df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to a bronze table; earlier rows are never rewritten."""
    return wh.append(df, "bronze", table)


def replay_replace(wh: Warehouse, extracts: DataFrame, table: str, ts_col: str = "ingestion_ts") -> DataFrame:
    """Load each stacked extract in load order, each replacing the table; returns the table after the last.

    The loop runs over load times (one per extract), each load being a
    distributed write of that extract's rows.
    """
    times = [r[0] for r in extracts.select(ts_col).distinct().orderBy(ts_col).collect()]
    current = None
    for ts in times:
        current = load_replace(wh, extracts.where(F.col(ts_col) == ntz_literal(ts)), table)
    if current is None:
        return load_replace(wh, extracts.limit(0), table)
    return current


def count_landed(landed: DataFrame) -> dict[_dt.date, tuple[int, int]]:
    """Records in readable lines, and the number of other lines, of each day in ``landed`` (see ``landed_records``)."""
    counts = landed.groupBy("dt").agg(F.coalesce(F.sum(F.size("records")), F.lit(0)), F.count_if("malformed"))
    return {day: (records, bad) for day, records, bad in counts.collect()}


def load_landed(wh: Warehouse, entity: str, landed: DataFrame, records: int, bad: int, batch_time: _dt.datetime) -> tuple[int, int, int]:
    """Load one day's lines of an entity into bronze and quarantine (see ``ingest_day``); returns rows read, loaded and rejected."""
    name, last_core = entity.removesuffix("_api"), _LAST_CORE.get(entity)
    if bad:
        wh.append(landed.where("malformed").select("entity", "dt", "file_path", "line_no", "line"), "quarantine", entity)
    if last_core and bad:
        return records + bad, 0, records + bad
    rows = (landed.where(~F.col("malformed")).select("dt", "file_path", "line_no", F.posexplode("records").alias("place", "record"))
            .select("record.*", F.struct("dt", "file_path", "line_no", "place").alias("landed")))
    if last_core:
        load_replace(wh, bronze_entity(add_audit_columns(rows, CATALOG_SOURCE, batch_time), last_core), name)
    elif records:
        load_append(wh, rows, name)
    return records + bad, records, bad


def ingest_day(wh: Warehouse, landing_lines: DataFrame, day: _dt.date, batch_time: _dt.datetime) -> DataFrame:
    """Load one landing day: append typed orders and lines, replace users and products.

    Orders and lines keep the source and load time their files carry. User and
    product records are stamped with the catalog source and ``batch_time``.
    Every bronze row also says where it ``landed`` (day, file, line, place in the
    line), which orders records that tie on everything else.
    Malformed lines and API pages go to the quarantine layer with file and line
    number. One malformed page makes an extract incomplete: its table then
    stays as it is. A complete extract replaces the table even if it holds no
    records. An entity without lines that day loads nothing.

    Returns one row per entity with lines read (for API pages: records, and one
    for each malformed page), rows loaded, rows rejected and the write mode.
    Rerunning a day appends the same order and line rows again and replaces
    users and products with the same rows.
    """
    today = landing_lines.where(F.col("dt") == F.lit(day))
    arrived = {row.entity for row in today.where(~landing.is_blank(F.col("line"))).select("entity").distinct().collect()}
    summary = []
    for entity in landing.LANDED_ENTITIES:
        counts = (0, 0, 0)
        if entity in arrived:
            landed = landing.landed_records(today, entity)
            counts = load_landed(wh, entity, landed, *count_landed(landed)[day], batch_time)
        summary.append((entity.removesuffix("_api"), *counts, "replace" if entity in _LAST_CORE else "append"))
    return landing_lines.sparkSession.createDataFrame(
        summary, "entity string, lines_read bigint, rows_loaded bigint, rows_rejected bigint, write_mode string")
