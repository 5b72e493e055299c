"""Stored tables: Parquet folders with a declared schema.

A :class:`TableStore` keeps each table as a Parquet folder below one root,
optionally partitioned (``file_date=…`` or ``create_date=…`` sub-folders).
The declared schema is kept in a small file next to the table's folder
(``_schemas/<table>.json``), where overwriting the table cannot remove it, so a
table read by its location comes back with exactly the types it was written
with: a ``file_date`` partition stays a STRING instead of being re-inferred as a
DATE.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.sources import fs


def schema_path(path: str) -> str:
    """Where the declared schema of the table stored at ``path`` is kept."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    return f"{folder}/_schemas/{name}.json"


def read_path(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table by its location.

    Without an explicit schema the declared one is used, so
    partition columns keep their declared types.
    """
    path = path.rstrip("/")
    if schema is None:
        meta = fs.read_text(spark, schema_path(path))
        if meta is None:
            raise FileNotFoundError(f"no table schema stored at {path}")
        schema = T.StructType.fromJson(json.loads(meta)["schema"])
    if not fs.has_data(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    # Folders can part a table further than its declared columns do.
    return rows.drop(*[c for c in rows.columns if c not in schema.fieldNames()])


class TableStore:
    """A folder of stored tables (one layer of the lakehouse, or a whole run)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._meta: dict[str, tuple[T.StructType, tuple[str, ...]]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def staging_path(self, name: str) -> str:
        return f"{self.root}/_staging/{name}"

    def declare(self, name: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
        """Record a table's schema and partition columns."""
        partition_by = tuple(partition_by)
        if self._meta.get(name) == (schema, partition_by):
            return
        self._meta[name] = (schema, partition_by)
        fs.write_text(self.spark, schema_path(self.path(name)),
                      json.dumps({"schema": schema.jsonValue(), "partition_by": list(partition_by)}))

    def _load_meta(self, name: str) -> tuple[T.StructType, tuple[str, ...]] | None:
        if name not in self._meta:
            text = fs.read_text(self.spark, schema_path(self.path(name)))
            if text is None:
                return None
            meta = json.loads(text)
            self._meta[name] = (T.StructType.fromJson(meta["schema"]), tuple(meta["partition_by"]))
        return self._meta[name]

    def schema(self, name: str) -> T.StructType:
        meta = self._load_meta(name)
        if meta is None:
            raise KeyError(f"table {name} is not declared in {self.root}")
        return meta[0]

    def partition_columns(self, name: str) -> tuple[str, ...]:
        meta = self._load_meta(name)
        return meta[1] if meta else ()

    def is_declared(self, name: str) -> bool:
        return self._load_meta(name) is not None

    def has_rows(self, name: str) -> bool:
        """True when the table folder holds data files or partitions."""
        return fs.has_data(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """The table's rows, typed by its declared schema (empty if unwritten)."""
        return read_path(self.spark, self.path(name), self.schema(name))

    def read_batch(self, name: str, value, column: str | None = None) -> DataFrame:
        """One partition (one delivery) of a table; the filter prunes the other folders."""
        from pyspark.sql import functions as F

        column = column or self.partition_columns(name)[0]
        return self.read(name).where(F.col(column) == F.lit(value))

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose every declared table of the store to Spark SQL as a temporary view.

        A view keeps the file listing it was made with; register the views
        again after a table is rewritten.
        """
        from reelhouse.sources import fs

        names = []
        for entry in fs.list_children(self.spark, self.root):
            if not entry.startswith("_") and self.is_declared(entry):
                self.read(entry).createOrReplaceTempView(prefix + entry)
                names.append(prefix + entry)
        return names

    def partition_exists(self, name: str, column: str, value) -> bool:
        return fs.has_data(self.spark, f"{self.path(name)}/{column}={value}")
