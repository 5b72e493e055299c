"""Reading delivered datasets.

A delivery is either

* a Parquet table holding every delivery of one dataset, with the source's
  column names and a ``file_date`` column (``<root>/raw_<dataset>.parquet``),
  or
* the original file layout, one folder per delivery date:
  ``<root>/<file_date>/<entry>`` where ``entry`` is a CSV or JSON file or a
  folder of part files (see :class:`reelhouse.datasets.FileLayout`).

Both readers return the delivered columns typed by the dataset's declared
schema plus ``file_date``, so no schema inference pass is needed.  CSV binds
columns by position; JSON binds by name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.datasets import DATASETS, Dataset
from reelhouse.functions.shipping import ship_with_tasks
from reelhouse.sources import fs

ship_with_tasks(__name__)

DATE_FOLDER = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def _dataset(dataset: str | Dataset) -> Dataset:
    return dataset if isinstance(dataset, Dataset) else DATASETS[dataset]


def raw_path(root: str, dataset: str | Dataset) -> str:
    return f"{root.rstrip('/')}/{_dataset(dataset).raw_table}.parquet"


def read_raw(spark: SparkSession, root: str, dataset: str | Dataset,
             file_date: str | None = None) -> DataFrame:
    """Delivered rows of one dataset from its Parquet delivery table.

    With ``file_date`` only that delivery is read; the predicate reaches the
    Parquet scan as a pushed filter.
    """
    ds = _dataset(dataset)
    df = spark.read.parquet(raw_path(root, ds))
    df = df.select(*[F.col(f.name) for f in ds.raw_schema.fields], F.col("file_date"))
    if file_date is not None:
        df = df.where(F.col("file_date") == F.lit(file_date))
    return df


def delivery_dates(df: DataFrame, column: str = "file_date") -> list[str]:
    """The delivery dates present in a delivered table, oldest first.

    One value per weekly delivery reaches the driver, never the rows.
    """
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def delivery_folders(spark: SparkSession, root: str) -> list[str]:
    """The delivery dates that have a folder below ``root``, oldest first."""
    return [name for name in fs.list_children(spark, root) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", name)]


def _reader(spark: SparkSession, ds: Dataset, null_value: str):
    reader = spark.read.schema(ds.raw_schema)
    if ds.layout.fmt == "csv":
        return reader.options(header=ds.layout.header, multiLine=ds.layout.multiline,
                              quote='"', escape='"', mode="PERMISSIVE", nullValue=null_value,
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return reader.options(multiLine=ds.layout.multiline, mode="PERMISSIVE")


def read_delivery_files(spark: SparkSession, root: str, dataset: str | Dataset,
                        file_date: str | None = None, null_value: str = "") -> DataFrame:
    """Delivered rows read from the dated file layout.

    ``file_date`` selects one delivery folder; without it every dated folder
    is read and ``file_date`` is taken from each file's folder name.  In CSV
    files a field equal to ``null_value`` is NULL; with the default an empty
    field is NULL, as in the delivered files.
    """
    ds = _dataset(dataset)
    folder = file_date if file_date is not None else "*"
    path = f"{root.rstrip('/')}/{folder}/{ds.layout.entry}"
    reader = _reader(spark, ds, null_value)
    df = reader.csv(path) if ds.layout.fmt == "csv" else reader.json(path)
    date = (F.lit(file_date) if file_date is not None
            else F.regexp_extract(F.col("_metadata.file_path"), DATE_FOLDER, 1))
    return df.select(*[F.col(f.name) for f in ds.raw_schema.fields], date.alias("file_date"))


def write_delivery_files(df: DataFrame, root: str, dataset: str | Dataset,
                         dates: list[str] | None = None, null_value: str = "") -> None:
    """Write delivered rows back out in the dataset's dated file layout.

    Each delivery becomes ``<root>/<file_date>/<entry>`` as a folder of part
    files.  CSV fields are always quoted so commas, quotes, newlines and
    blanks survive; NULL is written as ``null_value`` (an empty string can
    only be told apart from NULL with a non-empty marker such as ``\\N``).
    Multi-line JSON datasets are written as one JSON array per part file.
    """
    ds = _dataset(dataset)
    dates = dates if dates is not None else delivery_dates(df)
    cols = [f.name for f in ds.raw_schema.fields]
    for d in dates:
        part = df.where(F.col("file_date") == F.lit(d)).select(*cols)
        target = f"{root.rstrip('/')}/{d}/{ds.layout.entry}"
        if ds.layout.fmt == "csv":
            (part.write.mode("overwrite")
             .options(header=ds.layout.header, quote='"', escape='"', quoteAll=True,
                      nullValue=null_value, emptyValue='""',
                      ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
             .csv(target))
        elif not ds.layout.multiline:
            part.write.mode("overwrite").option("ignoreNullFields", False).json(target)
        else:
            # One JSON array per part file, written line by line.
            docs = part.select(
                F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value")
            ).mapInPandas(_json_array_lines, "value string")
            docs.write.mode("overwrite").text(target)


def _json_array_lines(batches):
    """The rows of a partition as the lines of one JSON array."""
    import pandas as pd

    before = "["
    for batch in batches:
        for start in range(0, len(batch), 1024):
            lines = batch["value"].iloc[start:start + 1024].tolist()
            yield pd.DataFrame({"value": [before + lines[0]] + ["," + line for line in lines[1:]]})
            before = ","
    if before == ",":
        yield pd.DataFrame({"value": ["]"]})
