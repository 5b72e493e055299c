"""Loading tables on plain Parquet: replace, create, append, partition
replacement, upsert and column-wise merge.

Parquet has no transaction log, so every load that must read the rows it is
about to replace follows one restart-safe protocol:

1. the new content of the affected partitions is written to a staging
   folder (``<root>/_staging/<table>/data``);
2. a small state file records ``staged`` and the affected partition values;
3. the affected partitions are overwritten from the staging folder (dynamic
   partition overwrite; a partition left without rows is cleared);
4. the state file records ``committed`` and the staging folder is removed.

A run that stops after step 2 leaves the staged copy as the source of truth:
the next load of that table first finishes the interrupted commit.  Loads
whose new content does not depend on the table (first loads, partition
replacement) write straight into the table, because repeating them gives the
same result.  Keys are compared null-safely, so a NULL key matches a NULL key
and reruns are idempotent.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import work_root
from reelhouse.sources import fs
from reelhouse.sources.deliveries import delivery_dates
from reelhouse.sources.tables import TableStore

SAFE_VALUE = re.compile(r"^[0-9A-Za-z_.:+-]+$")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a value


class RepeatedKeyError(ValueError):
    """A load's source holds one key twice; nothing was written."""


def refuse_repeated_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`RepeatedKeyError` if two rows share a key; NULL equals NULL."""
    clash = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise RepeatedKeyError(f"source repeats key {tuple(clash[0][:len(keys)])}")


def _value_text(value) -> str:
    text = str(value)
    if not SAFE_VALUE.match(text):
        raise ValueError(f"partition value {text!r} is not a plain value")
    return text


def _drop_columns(schema: T.StructType, names: Iterable[str]) -> T.StructType:
    names = set(names)
    return T.StructType([f for f in schema.fields if f.name not in names])


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    """Null-safe equality of ``keys`` between ``left`` and the renamed ``right``."""
    return reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(right[prefix + k]) for k in keys])


def merge_rows(base: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``base`` whose key is absent from ``source``, plus all of ``source``.

    This is the content an upsert leaves behind: every source row replaces all
    base rows of its key (compared null-safely), other base rows stay.
    """
    prefix = "__key_"
    source_keys = source.select(*[F.col(k).alias(prefix + k) for k in keys])
    kept = base.join(source_keys, key_match(base, source_keys, keys, prefix), "left_anti")
    return kept.unionByName(source.select(*base.columns))


# ---------------------------------------------------------------------------
# whole-table writes


def replace_table(store: TableStore, name: str, df: DataFrame,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a table with ``df`` (which must not read the table itself)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(store.path(name))
    store.declare(name, df.schema, tuple(partition_by))
    return store.read(name)


def create_if_absent(store: TableStore, name: str, df: DataFrame,
                     partition_by: Sequence[str] = ()) -> bool:
    """Create a table from ``df`` unless it already exists; True if written."""
    if store.is_declared(name) and store.has_rows(name):
        return False
    replace_table(store, name, df, partition_by)
    return True


def append(store: TableStore, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
    """Append rows, creating the table on first use."""
    store.declare(name, df.schema, tuple(partition_by))
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(store.path(name))


def truncate(store: TableStore, name: str, schema: T.StructType,
             partition_by: Sequence[str] = ()) -> None:
    """Empty a table, creating it (declared, without rows) if absent."""
    empty = store.spark.createDataFrame([], schema)
    replace_table(store, name, empty, partition_by)


def refresh_table(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Empty a table, then load ``df`` cast to the table's declared schema.

    The table is created with ``df``'s schema if it does not exist.  ``df``
    may read the table itself: the new content is staged before any rows are
    removed, and every existing partition is rewritten (emptied when ``df``
    has no rows for it).
    """
    if not store.is_declared(name):
        store.declare(name, df.schema)
    recover(store, name)
    schema = store.schema(name)
    columns = store.partition_columns(name)
    column = columns[0] if columns else None
    conformed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if column is None:
        staged_rewrite(store, name, conformed, None)
        return store.read(name)
    existing = fs.list_partition_values(store.spark, store.path(name), column)
    incoming = [str(v) for v in delivery_dates(conformed, column)]
    staged_rewrite(store, name, conformed, column, sorted(set(existing) | set(incoming)))
    return store.read(name)


# ---------------------------------------------------------------------------
# partition writes


def replace_partitions(store: TableStore, name: str, df: DataFrame, column: str,
                       values: Sequence) -> None:
    """Replace whole partitions ``column=value`` with the rows of ``df``.

    Each listed partition ends up holding exactly the rows of ``df`` with
    that value, so an empty delivery clears its partition and a rerun
    changes nothing.  Rows for values not listed are ignored.
    """
    store.declare(name, df.schema, (column,))
    data_schema = _drop_columns(df.schema, [column])
    for value in values:
        rows = df.where(F.col(column) == F.lit(value)).drop(column)
        target = f"{store.path(name)}/{column}={_value_text(value)}"
        rows.select(*data_schema.fieldNames()).write.mode("overwrite").parquet(target)


def write_into_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace the partitions that ``df``, which must not read them, has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def _state_path(store: TableStore, name: str) -> str:
    return store.staging_path(name) + ".state"


def _stage_data_path(store: TableStore, name: str) -> str:
    return store.staging_path(name) + "/data"


def _commit(store: TableStore, name: str, state: dict, made_here: bool) -> None:
    spark = store.spark
    schema = store.schema(name)
    stage = _stage_data_path(store, name)
    column = state.get("column")
    staged = (spark.read.schema(schema).parquet(stage) if fs.has_data(spark, stage)
              else spark.createDataFrame([], schema))
    if column:
        write_into_partitions(staged, store.path(name), column)
        present = set(fs.list_partition_values(spark, stage, column))
        empty = spark.createDataFrame([], _drop_columns(schema, [column]))
        for value in state.get("partitions", []):
            if _value_text(value) not in present:
                empty.write.mode("overwrite").parquet(
                    f"{store.path(name)}/{column}={_value_text(value)}")
    else:
        staged.write.mode("overwrite").parquet(store.path(name))
    fs.write_text(spark, _state_path(store, name), json.dumps({"state": "committed"}))
    if made_here:
        fs.remove_own_folder(spark, store.staging_path(name))


def recover(store: TableStore, name: str) -> bool:
    """Finish a staged rewrite that an earlier run did not commit."""
    text = fs.read_text(store.spark, _state_path(store, name))
    if not text:
        return False
    state = json.loads(text)
    if state.get("state") != "staged":
        return False
    _commit(store, name, state, made_here=False)
    return True


def staged_rewrite(store: TableStore, name: str, content: DataFrame, column: str | None,
                   partitions: Sequence = (), commit: bool = True) -> None:
    """Rewrite the listed partitions (or the whole table) from ``content``.

    ``content`` may read the table itself: it is materialised in the staging
    folder before any partition is touched.  With ``commit=False`` the load
    stops after staging, as a run interrupted at that point would.
    """
    spark = store.spark
    fs.write_text(spark, _state_path(store, name), json.dumps({"state": "staging"}))
    writer = content.write.mode("overwrite")
    if column:
        writer = writer.partitionBy(column)
    writer.parquet(_stage_data_path(store, name))
    _commit_staged(store, name, column, partitions, commit)


def _commit_staged(store: TableStore, name: str, column: str | None, partitions: Sequence,
                   commit: bool = True) -> None:
    """Record that the new content is staged in full, then (with ``commit``) move it into the table."""
    state = {"state": "staged", "column": column,
             "partitions": [_value_text(v) for v in partitions]}
    fs.write_text(store.spark, _state_path(store, name), json.dumps(state))
    if commit:
        _commit(store, name, state, made_here=True)


def upsert(store: TableStore, name: str, source: DataFrame, keys: Sequence[str],
           partition_by: str | None = None, partitions: Sequence | None = None, strict: bool = False) -> None:
    """Insert new keys and replace the rows of matched keys.

    Every source row replaces all table rows of its key, wherever they are,
    and unmatched table rows stay.  When ``keys`` include the partition
    column only the source's partitions are read and rewritten; otherwise the
    partitions holding matched rows are rewritten too, so a matched row moves
    to the partition of its new version.  ``partitions`` may name the
    source's partition values when the caller knows them (one delivery).  With
    ``strict`` a source that repeats a key is refused before anything is written.
    """
    keys = list(keys)
    if strict:
        refuse_repeated_keys(source, keys)
    store.declare(name, source.schema, (partition_by,) if partition_by else ())
    recover(store, name)
    spark = store.spark
    if not partition_by:
        if not store.has_rows(name):
            source.write.mode("overwrite").parquet(store.path(name))
            return
        staged_rewrite(store, name, merge_rows(store.read(name), source, keys), None)
        return

    if not store.has_rows(name) or (partition_by in keys and partitions is not None and not any(
            store.partition_exists(name, partition_by, v) for v in partitions)):
        write_into_partitions(source, store.path(name), partition_by)
        return
    # The source is read more than once (its partitions, its keys, then the new
    # content): it is computed once, as the first part of what is staged.
    fs.write_text(spark, _state_path(store, name), json.dumps({"state": "staging"}))
    stage = _stage_data_path(store, name)
    source.write.mode("overwrite").partitionBy(partition_by).parquet(stage)
    staged = fs.list_partition_values(spark, stage, partition_by)
    affected = {str(v) for v in partitions or ()} | {v for v in staged if v != NULL_PARTITION}
    if staged:
        prefix = "__key_"
        target, arrived = store.read(name), spark.read.schema(store.schema(name)).parquet(stage)
        source_keys = arrived.select(*[F.col(k).alias(prefix + k) for k in keys])
        matched = key_match(target, source_keys, keys, prefix)
        if partition_by not in keys:
            affected |= set(map(str, delivery_dates(target.join(source_keys, matched, "left_semi"), partition_by)))
        base = target.where(F.col(partition_by).cast("string").isin(sorted(affected)))
        kept = base.join(source_keys, matched, "left_anti")
        # A delivery that is loaded again replaces all rows of its partition: the keys alone show it.
        if partition_by not in keys or not kept.select(*keys).isEmpty():
            kept.write.mode("append").partitionBy(partition_by).parquet(stage)
        _commit_staged(store, name, partition_by, sorted(affected))


def merge_columns(store: TableStore, name: str, source: DataFrame, keys: Sequence[str],
                  day, created: str = "created_date", updated: str = "updated_date",
                  partition_by: str | None = None) -> None:
    """Merge by key, stamping creation and update days.

    A key already in the table takes the source's other columns and
    ``updated = day``; a new key is inserted with ``created = day`` and a NULL
    ``updated``, which running the same day again leaves as it is; other rows stay.  Exact repeats in the source collapse; a
    key held twice with different values fails the load before anything is
    written.  With ``partition_by``, one of the keys, only partitions that the source
    has rows for are read and rewritten.
    """
    keys = list(keys)
    if partition_by and partition_by not in keys:
        raise ValueError("the table must be partitioned by one of the keys")
    recover(store, name)
    # Read twice (the repeated-key check, then the merge): compute it once
    # into the shared checkpoint folder.
    work_root(store.spark)
    source = source.distinct().checkpoint(eager=True)
    refuse_repeated_keys(source, keys)
    day = F.lit(day).cast("date")
    values = [c for c in source.columns if c not in keys]
    inserted = source.select(*source.columns, day.alias(created),
                             F.lit(None).cast("date").alias(updated))
    if not (store.is_declared(name) and store.has_rows(name)):
        replace_table(store, name, inserted, [partition_by] if partition_by else [])
        return
    target, touched = store.read(name).withColumn("__in_target", F.lit(True)), []
    if partition_by:
        touched = delivery_dates(source, partition_by)
        target = target.where(F.col(partition_by).isin(touched))
    prefix = "__src_"
    src = source.select(*[F.col(c).alias(prefix + c) for c in source.columns],
                        F.lit(True).alias("__in_source"))
    joined = target.join(src, key_match(target, src, keys, prefix), "full_outer")
    in_source = F.col("__in_source").isNotNull()
    in_target = F.col("__in_target").isNotNull()
    out = []
    for c in store.schema(name).fieldNames():
        if c == created:
            out.append(F.when(in_target, F.col(created)).otherwise(day).alias(c))
        elif c == updated:
            out.append(F.when(in_target & in_source & (F.col(created) != day), day)
                       .otherwise(F.col(updated)).alias(c))
        elif c in keys or c in values:
            out.append(F.when(in_source, F.col(prefix + c)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    staged_rewrite(store, name, joined.select(*out), partition_by, touched)


def dedup_table(store: TableStore, name: str) -> tuple[int, int]:
    """Rewrite a table keeping one copy of every distinct row.

    All columns are compared, audit columns included; the table keeps its
    partitioning.  Returns the row counts before and after.
    """
    spark = store.spark
    recover(store, name)
    columns = store.partition_columns(name)
    column = columns[0] if columns else None
    table = store.read(name)
    before = table.count()
    distinct = table.distinct()
    partitions = fs.list_partition_values(spark, store.path(name), column) if column else ()
    staged_rewrite(store, name, distinct, column, partitions)
    after = store.read(name).count()
    return before, after
