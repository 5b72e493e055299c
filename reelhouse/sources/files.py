"""Generic file readers for ad-hoc scans of delivered files.

The pipelines read deliveries with declared schemas
(:mod:`reelhouse.sources.deliveries`).  These readers cover the other
shapes a delivered file can be explored in: types inferred from the data
(one extra pass over the input), and headerless CSV read as positional
string columns that are then named and cast.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             header: bool = True, multiline: bool = False, infer: bool = True, null_value: str = "") -> DataFrame:
    """CSV with ``"`` as quote and escape.

    Without a schema types are inferred, or all columns are text if ``infer`` is off.  A field equal to
    ``null_value`` is NULL.
    """
    reader = spark.read.options(header=header, multiLine=multiline, quote='"', escape='"',
                                mode="PERMISSIVE", nullValue=null_value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", infer)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
              multiline: bool = False) -> DataFrame:
    """JSON Lines, or one document per file with ``multiline``; types inferred without a schema."""
    reader = spark.read.options(multiLine=multiline, mode="PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_positional_csv(spark: SparkSession, path: str,
                        columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Headerless CSV read as strings ``_c0, _c1, ...``, then named and cast by position.

    A field that does not convert to its type becomes NULL.
    """
    raw = spark.read.options(header=False, inferSchema=False, quote='"', escape='"').csv(path)
    return raw.select(*[F.col(f"_c{i}").try_cast(dtype).alias(name)
                        for i, (name, dtype) in enumerate(columns)])
