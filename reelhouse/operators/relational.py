"""Relational building blocks shared by the gold tables and reports."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import mean_2dp
from reelhouse.operators.loads import key_match
from reelhouse.session import work_root


def label_bridge(bridge: DataFrame, dimension: DataFrame, key: str, name: str,
                 keep: Sequence[str] = ("file_date", "movie_id"), keep_id: bool = False) -> DataFrame:
    """Name the dimension rows a bridge points to, one row per (keep…, name).

    ``dimension`` may hold several deliveries: a renamed id yields both
    names, and ids sharing a name collapse to one row.  With ``keep_id`` the
    smallest id carrying the name is kept as well.  Bridge rows whose key has
    no dimension row drop out (inner join).  The dimension is reduced to its
    distinct (id, name) pairs first, so Spark can broadcast it when its
    measured size is small.  Rows come partitioned by ``keep``, ready to be
    joined on those columns without another shuffle.
    """
    names = dimension.select(key, name).distinct()
    joined = bridge.select(*keep, key).join(names, key).repartition(*keep)
    if keep_id:
        return joined.groupBy(*keep, name).agg(F.min(key).alias(key))
    return joined.select(*keep, name).distinct()


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Dense rank within each partition: ties share a rank, no gaps."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.dense_rank().over(window))


def rank_within_large(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                      name: str = "rank") -> DataFrame:
    """As :func:`rank_within`, for partitions that may be too large for one task.

    Rows are range-partitioned by ``partition`` and ``order``, so ties stay
    together and every range follows the one before.  Each range is ranked on its
    own, then the ranks that earlier ranges used are added.
    """
    work_root(df.sparkSession)
    # Written once: the ranges must be the same for the ranks and for their sums.
    ranges = (df.repartitionByRange(*partition, *order)
              .withColumn("__range", F.spark_partition_id()).checkpoint())
    ranked = rank_within(ranges, ["__range", *partition], order, name)
    earlier = Window.partitionBy(*partition).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    used = (ranked.groupBy("__range", *partition).agg(F.max(name).alias("__used"))
            .withColumn("__before", F.coalesce(F.sum("__used").over(earlier), F.lit(0))))
    prefix = "__key_"
    keys = ["__range", *partition]
    used = used.select(*[F.col(k).alias(prefix + k) for k in keys], "__before")
    return (ranked.join(used, key_match(ranked, used, keys, prefix))
            .withColumn(name, F.col(name) + F.col("__before")).select(*df.columns, name))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows whose ``order`` value is the largest among rows of their key.

    This is the state a sequence of upserts leaves behind when each run
    replaces every row of the keys it produces.  One window per key reads
    ``df`` once; it suits keys that hold few rows, as the keys of upserts do.
    """
    newest = F.max(order).over(Window.partitionBy(*keys))
    return (df.withColumn("__newest", newest).where(F.col(order) == F.col("__newest"))
            .drop("__newest"))


def group_summary(df: DataFrame, key: str, count_name: str, count_all: bool = False) -> DataFrame:
    """Count, totals and 2-place means of budget and revenue per ``key``.

    The count is ``COUNT(key)`` (0 for the NULL group) unless ``count_all``.
    Totals skip NULLs; means are over non-NULL values.
    """
    counted = F.count(F.lit(1)) if count_all else F.count(F.col(key))
    return df.groupBy(key).agg(
        counted.alias(count_name),
        F.sum("budget").alias("total_budget"),
        mean_2dp("budget").alias("avg_budget"),
        F.sum("revenue").alias("total_revenue"),
        mean_2dp("revenue").alias("avg_revenue"),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a bounded top-k, no full sort)."""
    return df.orderBy(*order).limit(k)


def latest_version(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the largest ``order``.

    Among rows tied on ``order`` the one with the largest remaining values is
    taken, so the choice is repeatable.  ``max`` over a struct is a partial
    aggregate, so a key holding many rows is combined map-side.
    """
    rest = [c for c in columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("__best")
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return out.select(key, *[F.col(f"__best.{c}").alias(c) for c in [order] + rest]).select(*columns)
