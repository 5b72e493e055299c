"""Spark SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword frame visible as a temporary view of that name.

    Values are bound as SQL parameters by the caller (``spark.sql(sql,
    args=...)`` style), never pasted into the text.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def query_with_args(spark: SparkSession, sql: str, args: dict, **frames: DataFrame) -> DataFrame:
    """As :func:`query`, with named parameters (``:name`` markers) bound from ``args``."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql, args=args)
