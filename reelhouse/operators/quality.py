"""Data-quality audits that return DataFrames instead of printing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.loads import key_match


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def batch_counts(tables: Mapping[str, DataFrame], column: str = "file_date",
                 label: str = "table_name") -> DataFrame:
    """Rows per delivery of each table: (label, file_date, row_count)."""
    return _union([
        df.groupBy(F.col(column).cast("string").alias("file_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias(label), "file_date", "row_count")
        for name, df in tables.items()
    ])


def stage_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of named stages, one row per stage, in one Spark job."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
        for name, df in stages.items()
    ])


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Labelled row counts of several tables stacked in one result."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("label"), "row_count")
        for name, df in tables.items()
    ])


def duplicate_groups(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Key groups seen more than once, most frequent first (NULL keys group together)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1).orderBy(F.desc(name), *keys))


def duplicate_rows(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   name: str = "cnt") -> DataFrame:
    """Full rows whose key occurs more than once, each with its key's row count.

    Counted with a partial aggregate; only the (few) repeated keys are joined
    back, so a hot key is never gathered by a window into one task.
    """
    prefix = "__dup_"
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
                .where(F.col(name) > 1)
                .select(*[F.col(k).alias(prefix + k) for k in keys], name))
    joined = df.join(repeated, key_match(df, repeated, keys, prefix), "inner")
    return joined.select(*columns, name)


def duplicate_summary(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Total rows, distinct rows (NULLs equal) and their difference."""
    cols = [c for c in df.columns if c not in set(exclude)]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")) \
        .select(F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows"))
                .cast("bigint").alias("repeated_rows"))


def orphan_counts(bridge: DataFrame, checks: Mapping[str, tuple[str, DataFrame]]) -> DataFrame:
    """Bridge rows per delivery whose key is NULL or absent from a reference table.

    ``checks`` maps a label (``movie``, ``genre``, ...) to (key column, table
    of known ids across every delivery).  Returns (missing, file_date,
    row_count) for each label with at least one orphan; a row orphaned on
    two labels counts under both.
    """
    flagged = bridge
    flags = []
    for label, (key, known) in checks.items():
        ids = known.select(F.col(key).alias(f"__known_{label}")).where(F.col(f"__known_{label}").isNotNull()).distinct()
        flag = f"__orphan_{label}"
        flagged = (flagged.join(ids, flagged[key] == ids[f"__known_{label}"], "left")
                   .withColumn(flag, F.col(f"__known_{label}").isNull())
                   .drop(f"__known_{label}"))
        flags.append((label, flag))
    counts = flagged.groupBy("file_date").agg(
        *[F.sum(F.col(flag).cast("long")).alias(label) for label, flag in flags])
    stacked = counts.unpivot("file_date", [label for label, _ in flags], "missing", "row_count")
    return stacked.where(F.col("row_count") > 0).select("missing", "file_date", "row_count")


def reconcile(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Expected and stored rows per delivery, and how many copies differ.

    Both tables have the same columns, ``file_date`` among them.  Rows are
    compared whole (NULL equals NULL) and repeated rows count each time.
    Returns (file_date, expected_rows, stored_rows, missing_rows, unexpected_rows).
    """
    both = (expected.withColumn("__stored", F.lit(0))
            .unionByName(stored.withColumn("__stored", F.lit(1))))
    copies = both.groupBy(*expected.columns).agg(
        F.sum(1 - F.col("__stored")).alias("__e"), F.sum("__stored").alias("__s"))
    gap = F.col("__e") - F.col("__s")
    return copies.groupBy("file_date").agg(
        F.sum("__e").alias("expected_rows"), F.sum("__s").alias("stored_rows"),
        F.sum(F.greatest(gap, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-gap, F.lit(0))).alias("unexpected_rows"))


def content_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows, different rows, NULLs and text length of ``columns`` per delivery."""
    nulls = sum(F.col(c).isNull().cast("long") for c in columns)
    texts = [F.coalesce(F.length(c), F.lit(0)).cast("long") for c in columns
             if dict(df.dtypes)[c] == "string"]
    rows = df.groupBy("file_date", *columns).agg(F.count(F.lit(1)).alias("__n"))
    return rows.groupBy("file_date").agg(
        F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_count"),
        F.sum(nulls * F.col("__n")).alias("null_count"),
        F.sum(sum(texts, F.lit(0).cast("long")) * F.col("__n")).alias("text_length"))


def column_profile(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """How filled and how varied each column is per delivery, and its top value.

    ``columns`` maps the reported name to a column or struct field.  Values
    are compared as text; equally frequent ones are decided by the smallest
    text.  Counting each value first keeps frequent values map-side.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"),
                                         F.col(path).cast("string").alias("value"))
                                for name, path in columns.items()])).alias("cell")
    counts = (df.select("file_date", cells).groupBy("file_date", "cell.column_name", "cell.value")
              .agg(F.count(F.lit(1)).alias("n")))
    filled = F.col("value").isNotNull()
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("n"), "value")))
    return (counts.groupBy("file_date", "column_name")
            .agg(F.sum("n").alias("row_count"),
                 F.sum(F.when(filled, 0).otherwise(F.col("n"))).alias("null_count"),
                 F.count("value").alias("distinct_count"), top.alias("top"))
            .select("file_date", "column_name", "row_count", "null_count", "distinct_count",
                    F.col("top.value").alias("top_value"),
                    F.coalesce(-F.col("top.n"), F.lit(0)).cast("long").alias("top_count")))
