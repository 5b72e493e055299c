"""Bronze layer: delivered datasets landed as undated tables.

A bronze table keeps the delivered columns a dataset's spec names, with
their delivered values (no trimming or parsing), and drops ``file_date``.
Each landing replaces the table, except persons, whose table is created
only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.datasets import DATASETS, Dataset
from reelhouse.operators.loads import create_if_absent, replace_table
from reelhouse.sources.tables import TableStore

CREATE_ONCE = {"person"}


def bronze_rows(delivered: DataFrame, dataset: str | Dataset) -> DataFrame:
    ds = dataset if isinstance(dataset, Dataset) else DATASETS[dataset]
    rows = delivered.select(*ds.bronze(delivered))
    return rows.select(*[rows[f.name].cast(f.dataType) for f in ds.bronze_schema.fields])


def land(store: TableStore, dataset: str, delivered: DataFrame) -> DataFrame:
    """Land delivered rows (any number of deliveries) as the bronze table."""
    ds = DATASETS[dataset]
    rows = bronze_rows(delivered, ds)
    if dataset in CREATE_ONCE:
        create_if_absent(store, ds.bronze_table, rows)
        return store.read(ds.bronze_table)
    return replace_table(store, ds.bronze_table, rows)
