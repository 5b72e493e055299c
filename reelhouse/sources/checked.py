"""Delivered files that hold broken lines, or columns that differ from the declared ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.datasets import Dataset
from reelhouse.sources.deliveries import read_delivery_files
from reelhouse.sources.files import read_csv, read_json

BROKEN = "__broken"
MALFORMED, BAD_VALUE = "malformed", "bad_value"


def read_checked_lines(spark: SparkSession, root: str, dataset: Dataset, file_date: str,
                       null_value: str = "") -> DataFrame:
    """Every line of a delivery: the delivered columns, ``file_date``, ``file``, ``line`` and ``reason``.

    ``reason`` is NULL for a sound line, ``malformed`` for one that is not a whole
    JSON object or has another number of CSV fields than declared, and ``bad_value`` for
    one with a value that its column's type cannot hold.  Spark's corrupt-record column
    finds both: malformed lines stay broken when every column is read as text.

    Empty lines and header lines are no rows.  Datasets whose records span lines have no lines to set aside.
    """
    layout, columns = dataset.layout, dataset.raw_schema.fieldNames()
    if layout.multiline:
        raise ValueError(f"records of {dataset.name} span lines")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}
    if layout.fmt == "csv":
        options |= {"quote": '"', "escape": '"', "nullValue": null_value}

    def parsed(fields: list[T.StructField]):
        schema = T.StructType([*fields, T.StructField(BROKEN, T.StringType())])
        if layout.fmt == "csv":
            return F.from_csv("line", F.lit(schema.toDDL()), options)
        return F.from_json("line", schema, options)

    texts = [f if isinstance(f.dataType, T.StructType) else T.StructField(f.name, T.StringType())
             for f in dataset.raw_schema.fields]
    lines = (spark.read.text(f"{root.rstrip('/')}/{file_date}/{layout.entry}")
             .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
             .where(F.trim("line") != "")
             .select("line", "file", parsed(dataset.raw_schema.fields).alias("row"), parsed(texts).alias("text")))
    if layout.fmt == "csv" and layout.header:
        names = F.array(*[F.col(f"text.{c}") for c in columns])
        lines = lines.where(~names.eqNullSafe(F.array(*map(F.lit, columns))))
    reason = (F.when(F.col(f"text.{BROKEN}").isNotNull(), MALFORMED)
              .when(F.col(f"row.{BROKEN}").isNotNull(), BAD_VALUE))
    return lines.select(*[F.col(f"row.{c}") for c in columns], F.lit(file_date).alias("file_date"),
                        "file", "line", reason.alias("reason"))


def read_by_name(spark: SparkSession, root: str, dataset: Dataset, file_date: str, null_value: str = "") -> DataFrame:
    """The declared columns of a delivery whose files may hold others.

    Columns are found by name where the files carry names.  Missing columns and values that
    do not fit the declared type are NULL; added columns are left out.
    """
    layout = dataset.layout
    if layout.fmt != "csv" or not layout.header:
        return read_delivery_files(spark, root, dataset, file_date, null_value)
    texts = read_csv(spark, f"{root.rstrip('/')}/{file_date}/{layout.entry}", infer=False,
                     multiline=layout.multiline, null_value=null_value)
    return texts.select(*[(F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in texts.columns
                           else F.lit(None).cast(f.dataType)).alias(f.name) for f in dataset.raw_schema.fields],
                        F.lit(file_date).alias("file_date"))


def _kind(data_type: T.DataType) -> str:
    """The type names that files can show: whole numbers, objects and text."""
    if isinstance(data_type, T.IntegralType):
        return "BIGINT"
    return "STRUCT" if isinstance(data_type, T.StructType) else "STRING"


def column_changes(spark: SparkSession, root: str, dataset: Dataset, file_date: str, null_value: str = "") -> list[tuple]:
    """How a delivery's columns differ from the declared ones, found from its files alone.

    One (column_name, change, declared_type, found_type, row_count) for each column
    that is ``missing`` (or always NULL; all rows count), ``added`` (rows with a value count) or of another
    ``type`` (rows whose value does not fit the declared type count).  Only these counts reach the driver.
    """
    layout = dataset.layout
    path, declared = f"{root.rstrip('/')}/{file_date}/{layout.entry}", {f.name: f for f in dataset.raw_schema.fields}
    if layout.fmt == "csv":
        found = read_csv(spark, path, header=layout.header, multiline=layout.multiline, null_value=null_value)
        if not layout.header:  # columns without names are those declared at their places
            found = found.toDF(*[*declared, *found.columns[len(declared):]][:len(found.columns)])
    else:
        found = read_json(spark, path, multiline=layout.multiline)
    names = [c for c in found.columns if c != spark.conf.get("spark.sql.columnNameOfCorruptRecord")]

    def filled(rows: DataFrame, columns: list[str]) -> list[int]:
        return list(rows.agg(F.count(F.lit(1)), *[F.count(F.col(f"`{c}`")) for c in columns]).first())

    rows, *counts = filled(found, names)
    held = {c: (_kind(found.schema[c].dataType), n) for c, n in zip(names, counts) if n}
    changed = [c for c, f in declared.items() if c in held and held[c][0] != _kind(f.dataType)]
    fitting = filled(read_by_name(spark, root, dataset, file_date, null_value), changed)[1:] if changed else []
    return ([(c, "missing", _kind(f.dataType), None, rows) for c, f in declared.items() if c not in held and rows]
            + [(c, "added", None, kind, n) for c, (kind, n) in held.items() if c not in declared]
            + [(c, "type", _kind(declared[c].dataType), held[c][0], held[c][1] - n) for c, n in zip(changed, fitting)])
