"""Layered table storage on Parquet.

Tables live under ``<root>/<layer>/<name>/v<NNNNNN>/``. Every write creates a
new version folder and readers take the newest complete one, so a job can
compute the next version of a table from the current one (a merge) without
overwriting files it is still reading. Old versions are left in place; a
version is complete once Spark's ``_SUCCESS`` marker exists. A version keeps its
schema in a file of its own, so that an empty table can be read back. A version
whose folder name ends in ``-added`` holds rows that come on top of those before it.

Silver relations are not stored: ``publish_view`` registers them as
temporary views.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAYERS = ("landed", "bronze", "silver", "snapshots", "gold", "quarantine")

_VERSION = re.compile(r"^v(\d{6})(-added)?$")
# Spark's readers pass over names that start with an underscore.
_SCHEMA = "_schema.json"
# Order and line ids take most of the space. They are random, and zstd stores their hex digits in about half the bytes.
_CODEC = "zstd"


class Warehouse:
    """Versioned Parquet tables grouped by layer under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs_path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _versions(self, layer: str, name: str) -> list[str]:
        """The folders that make up the current table: its newest complete whole version, then what was added to it."""
        fs, p = self._fs_path(self.table_path(layer, name))
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            folder = status.getPath().getName()
            if _VERSION.match(folder) and fs.exists(self._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(folder)
        found.sort()
        whole = [i for i, folder in enumerate(found) if not folder.endswith("-added")]
        return [f"{self.table_path(layer, name)}/{folder}" for folder in found[whole[-1]:]] if whole else []

    def exists(self, layer: str, name: str) -> bool:
        return bool(self._versions(layer, name))

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def _read_version(self, path: str, *added: str) -> DataFrame:
        fs, p = self._fs_path(f"{path}/{_SCHEMA}")
        stream = fs.open(p)
        schema = StructType.fromJson(json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        stream.close()
        return self.spark.read.schema(schema).parquet(path, *added).select(*schema.fieldNames())

    def read(self, layer: str, name: str) -> DataFrame | None:
        """The newest complete version of a table, or None if it was never written."""
        versions = self._versions(layer, name)
        if not versions:
            return None
        return self._read_version(*versions)

    def add(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Store ``df`` as rows on top of the table's current ones, seen as a whole or not at all; returns the table."""
        self.write(df, layer, name, suffix="-added")
        return self.read(layer, name)

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None, suffix: str = "") -> DataFrame:
        """Store ``df`` as the next version of the table and return the stored table."""
        fs, p = self._fs_path(self.table_path(layer, name))
        nxt = 1
        if fs.exists(p):
            for status in fs.listStatus(p):
                m = _VERSION.match(status.getPath().getName())
                if m:
                    nxt = max(nxt, int(m.group(1)) + 1)
        path = f"{self.table_path(layer, name)}/v{nxt:06d}{suffix}"
        fs, p = self._fs_path(f"{path}/{_SCHEMA}")
        stream = fs.create(p)
        stream.write(bytearray(df.schema.json(), "utf-8"))
        stream.close()
        df.write.mode("append").partitionBy(*partition_by or []).parquet(path, compression=_CODEC)
        return self._read_version(path)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Append rows to a table's current version (append-only tables never rewrite old rows)."""
        versions = self._versions(layer, name)
        if not versions:
            return self.write(df, layer, name)
        df.write.mode("append").parquet(versions[-1], compression=_CODEC)
        return self._read_version(*versions)

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Expose a relation without storing it."""
        df.createOrReplaceTempView(name)
        return df
