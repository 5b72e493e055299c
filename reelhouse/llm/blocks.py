"""Compare queries with the rows of the cells they ask for, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import new_run_dir


def meet(asked: DataFrame, members: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
         member_rows: int = 8192, asked_rows: int = 1024) -> DataFrame:
    """``search(queries, rows)`` for all queries and rows that name the same cell.

    Both tables have ``id`` and ``cell``; a query that asks for several cells has a row for
    each.  Cells with more than ``member_rows`` rows or ``asked_rows`` queries are dealt
    into blocks by a hash of the id, and every pair of blocks is a group of its own, so no task holds
    a whole cell, however many rows fall into it.
    """
    sizes = (members.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / member_rows).alias("parts"))
             .join(asked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / asked_rows).alias("turns")), "cell"))

    def dealt(rows: DataFrame, by: str, to: str) -> DataFrame:
        return (rows.join(sizes, "cell").withColumn(by[:-1], F.pmod(F.xxhash64("id", F.lit(9)), by))
                .withColumn(to[:-1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(to) - 1)))
                .drop("parts", "turns").groupBy("cell", "part", "turn"))

    return (dealt(asked, "turns", "parts").cogroup(dealt(members, "parts", "turns"))
            .applyInArrow(search, schema))


def copied(batch: pa.RecordBatch, row: np.ndarray, cell: np.ndarray, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The given rows of ``batch``, each with its new ``cell``, in batches of about ``most`` bytes.

    Many queries that each ask for many cells together outgrow what one Arrow batch can hold.
    """
    step = max(1, most * len(batch) // max(batch.nbytes, 1))
    for start in range(0, len(row), step):
        found = batch.take(pa.array(row[start:start + step]))
        yield found.set_column(found.schema.get_field_index("cell"), "cell", pa.array(cell[start:start + step]))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix in double precision."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(whole.flatten(), dtype=np.float64).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def complete(vector: str) -> Column:
    """Whether a list is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def of_usual_length(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """The rows whose vectors are as long as most are."""
    width = rows.agg(F.mode(F.size(vector), True).alias("width")).first()["width"]
    return rows.where(F.size(vector) == (width or 0))


def sampled(rows: DataFrame, count: int, most: int) -> DataFrame:
    """About ``most`` of ``count`` rows, the same ones in every run."""
    share = F.pmod(F.xxhash64("id", F.lit(4)), F.lit(1_000_000)) < 1_000_000 * most / max(count, 1)
    return rows.where(share).limit(2 * most)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Rows written once to the shared work folder, and read from there."""
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
