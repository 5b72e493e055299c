"""Silver layer: one cleaned, date-partitioned table per delivered dataset.

Each delivery is projected through its dataset spec (renames, parsing of
numbers and dates, dropped columns), stamped with the load time, the
environment label and the delivery date, and loaded into a table
partitioned by ``file_date``: either an upsert on the dataset key plus
``file_date`` or a replacement of the delivery's partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.datasets import DATASETS, REPLACE_PARTITION, Dataset, silver_table_schema
from reelhouse.operators.loads import replace_partitions, upsert
from reelhouse.sources.deliveries import read_raw
from reelhouse.sources.tables import TableStore


def _dataset(dataset: str | Dataset) -> Dataset:
    return dataset if isinstance(dataset, Dataset) else DATASETS[dataset]


def load_timestamp(value) -> F.Column:
    """The load time as a TIMESTAMP (a datetime or ISO text).

    Without a value each row is stamped with the midnight of its delivery
    date, which keeps replays of old deliveries repeatable.
    """
    if value is None:
        return F.to_timestamp(F.col("file_date"), "yyyy-MM-dd")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp")


def silver_rows(raw: DataFrame, dataset: str | Dataset, environment: str = "dev",
                load_time=None) -> DataFrame:
    """The silver projection of delivered rows, with the three audit columns.

    Works on one delivery or many; ``file_date`` is carried from the input.
    """
    ds = _dataset(dataset)
    schema = silver_table_schema(ds)
    cols = ds.silver(raw) + [
        load_timestamp(load_time).alias("ingestion_date"),
        F.lit(environment).cast("string").alias("environment"),
        F.col("file_date"),
    ]
    projected = raw.select(*cols)
    return projected.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def load_silver(store: TableStore, dataset: str | Dataset, delivery: DataFrame, file_date: str,
                environment: str = "dev", load_time=None, strict: bool = False) -> None:
    """Load one delivery of a dataset into its silver table.

    ``delivery`` holds the delivered rows; only those with ``file_date``
    equal to the delivery date are loaded.  With ``strict`` an upsert refuses a
    delivery that repeats a key.
    """
    ds = _dataset(dataset)
    rows = silver_rows(delivery.where(F.col("file_date") == F.lit(file_date)), ds,
                       environment, load_time)
    if ds.load == REPLACE_PARTITION:
        replace_partitions(store, ds.silver_table, rows, "file_date", [file_date])
    else:
        upsert(store, ds.silver_table, rows, list(ds.keys) + ["file_date"],
               partition_by="file_date", partitions=[file_date], strict=strict)


class Silver(Mapping):
    """Silver tables by name (``movies``, ``country``, ...).

    Either read from a :class:`TableStore`, or derived lazily from the
    delivered tables: after every delivery has been loaded once, a silver
    table holds exactly the projection of all delivered rows, so analyses
    that only read silver can run on that projection without writing it.
    """

    def __init__(self, frames: dict[str, DataFrame]):
        self._frames = frames

    @classmethod
    def stored(cls, store: TableStore) -> "Silver":
        return cls({d.silver_table: _LazyRead(store, d.silver_table) for d in DATASETS.values()})

    @classmethod
    def derived(cls, spark: SparkSession, raw_root: str, environment: str = "dev",
                load_time=None) -> "Silver":
        return cls({d.silver_table: _LazyDerive(spark, raw_root, d, environment, load_time)
                    for d in DATASETS.values()})

    def __getitem__(self, name: str) -> DataFrame:
        frame = self._frames[name]
        if isinstance(frame, (_LazyRead, _LazyDerive)):
            frame = frame()
            self._frames[name] = frame
        return frame

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)


class _LazyRead:
    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, name

    def __call__(self) -> DataFrame:
        return self.store.read(self.name)


class _LazyDerive:
    def __init__(self, spark, root, dataset, environment, load_time):
        self.args = (spark, root, dataset, environment, load_time)

    def __call__(self) -> DataFrame:
        spark, root, dataset, environment, load_time = self.args
        return silver_rows(read_raw(spark, root, dataset), dataset, environment, load_time)
