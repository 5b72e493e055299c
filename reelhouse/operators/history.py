"""Versions of keyed rows across deliveries: change status and dated versions."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_row_per_delivery(df: DataFrame, key: str, columns: Sequence[str],
                         order: str = "file_date") -> DataFrame:
    """One representative value per (key, delivery) for non-NULL keys.

    Equal repeated rows collapse; among differing rows the largest is kept,
    which makes the choice repeatable.  ``max`` over a struct is a partial
    aggregate, so a key holding many rows is combined map-side.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(key, order)
            .agg(F.max(F.struct(*[F.col(c) for c in columns])).alias("value")))


def change_status(df: DataFrame, key: str, columns: Sequence[str],
                  order: str = "file_date") -> DataFrame:
    """Status of each key in each delivery against its latest earlier delivery.

    ``new`` when the key was in no earlier delivery, otherwise ``changed`` or
    ``unchanged`` comparing ``columns`` with NULL equal to NULL.  The window
    runs over one key's deliveries, which are few per key.
    """
    versions = one_row_per_delivery(df, key, columns, order)
    previous = F.lag("value").over(Window.partitionBy(key).orderBy(order))
    status = (F.when(previous.isNull(), F.lit("new"))
              .when(F.col("value").eqNullSafe(previous), F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return versions.select(F.col(order), F.col(key), status.alias("status"))


def dated_versions(df: DataFrame, key: str, value: str, order: str = "file_date") -> DataFrame:
    """Slowly changing history: consecutive deliveries with one value form a version.

    One row per version with ``valid_from`` (its first delivery),
    ``valid_to`` (the next version's start, NULL for the last) and
    ``is_current``.  Deliveries that miss the key continue its version.
    """
    per_delivery = one_row_per_delivery(df, key, [value], order) \
        .select(key, order, F.col(f"value.{value}").alias(value))
    by_key = Window.partitionBy(key).orderBy(order)
    starts = per_delivery.withColumn(
        "__starts", ~F.coalesce(F.col(value).eqNullSafe(F.lag(value).over(by_key)), F.lit(False)))
    first_of_key = F.lag(order).over(by_key).isNull()
    starts = starts.withColumn("__starts", F.col("__starts") | first_of_key)
    versions = starts.where("__starts").select(key, value, F.col(order).alias("valid_from"))
    nxt = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return versions.select(key, value, "valid_from", nxt.alias("valid_to"),
                           nxt.isNull().alias("is_current"))
