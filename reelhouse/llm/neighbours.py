"""Nearest neighbours through stable random projections and kd-trees.

A projection onto random normal directions keeps distances in distribution: the squared
projected distance over the squared true distance follows the chi-square law.  Rows are
filed in a kd-tree of their projections.  A query meets them in the order of their
projected distance and compares the original vectors, until the chi-square law says that a
nearer one, if there were any, would very likely have been met already.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.blocks import complete, copied, lists, matrix, meet, of_usual_length, sampled, stored

FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value below which ``share`` of a chi-square law lies; ``freedom`` is even."""
    low, high = 0.0, 100.0 * freedom
    for _ in range(80):
        half = (low + high) / 4
        term = above = exp(-half)
        for i in range(1, freedom // 2):
            term *= half / i
            above += term
        low, high = (2 * half, high) if 1 - above < share else (low, 2 * half)
    return high


class Cells:
    """The upper part of a kd-tree, which files points into 2 ** ``depth`` cells."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axis, self.border = np.zeros(1 << depth, dtype=np.int64), np.zeros(1 << depth)
        held = {1: sample}
        for node in range(1, 1 << depth):
            points = held.pop(node)
            if len(points):
                self.axis[node] = np.argmax(np.ptp(points, axis=0))
                self.border[node] = np.median(points[:, self.axis[node]])
            above = points[:, self.axis[node]] > self.border[node]
            held |= {2 * node: points[~above], 2 * node + 1: points[above]}

    def file(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            above = points[np.arange(len(points)), self.axis[node]] > self.border[node]
            node = 2 * node + above
        return node - (1 << self.depth)


def leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """The rows of every leaf of a kd-tree with at most ``size`` points in a leaf."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        own = points[rows]
        rows = rows[np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)]
        open_ += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return done


def gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from every point to every box."""
    out = np.zeros((len(points), len(low)))
    for i in range(points.shape[1]):
        at = points[:, i, None]
        out += np.maximum(np.maximum(low[:, i] - at, at - high[:, i]), 0) ** 2
    return out


def nearest_first(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` smallest scores of every row with their ids, ties by smaller id."""
    by_id = np.argsort(ids, axis=1)
    scores, ids = np.take_along_axis(scores, by_id, 1), np.take_along_axis(ids, by_id, 1)
    best = np.argsort(scores, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def search_block(asked: pa.Table, members: pa.Table, count: int, limit: float, leaf: int = 32) -> pa.Table:
    """The nearest members of every query; ``reach`` is a distance within which ``count`` others are known."""
    queries, at = matrix(asked["vector"]), matrix(asked["at"])
    own, reach = asked["id"].to_numpy(), asked["reach"].to_numpy()
    scores = np.full((len(own), count), np.inf)
    ids = np.full((len(own), count), np.iinfo(np.int64).max)
    if len(own) and len(members):
        vectors, places, member = matrix(members["vector"]), matrix(members["at"]), members["id"].to_numpy()
        tree = leaves(places, leaf)
        away = gaps(at, np.array([places[rows].min(axis=0) for rows in tree]),
                    np.array([places[rows].max(axis=0) for rows in tree]))
        rounding = 1e-12 * (at * at).sum(axis=1)
        padded = np.array([np.resize(rows, leaf) for rows in tree])
        real = np.arange(leaf) < np.array([len(rows) for rows in tree])[:, None]
        order, going = np.argsort(away, axis=1), np.arange(len(own))
        for turn in range(len(tree)):
            next_leaf = order[going, turn]
            best = np.minimum(scores[going, -1], reach[going])
            # The stopping test: a vector as near as the best ones would have been met by now.
            open_ = away[going, next_leaf] <= limit * best * best + rounding[going]
            going, next_leaf = going[open_], next_leaf[open_]
            if not len(going):
                break
            rows = padded[next_leaf]
            apart = vectors[rows]
            apart -= queries[going, None]
            apart *= apart
            far = np.sqrt(apart.sum(axis=2))
            far[~real[next_leaf] | (member[rows] == own[going, None])] = np.inf
            scores[going], ids[going] = nearest_first(np.hstack([scores[going], far]),
                                                      np.hstack([ids[going], member[rows]]), count)
    found = scores < np.inf
    return pa.table({"query_id": np.repeat(own, found.sum(axis=1)), "vec_id": ids[found], "score": scores[found]})


def best_of(found: DataFrame, count: int) -> DataFrame:
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= count)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 10, directions: int = 16,
                    confidence: float = 0.98, cell_rows: int = 8192, sample_rows: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``count`` nearest vectors found for every query.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.
    Both tables have ``vec_id`` and ``embedding``.  A query never finds rows of its own id.  Each
    true neighbour is found with a chance of at least ``confidence``.

    The kd-tree is fitted on about ``sample_rows`` rows; all rows are filed and searched.
    Each query first searches its own cell.  The distances found there tell which other
    cells can hold nearer vectors, and only those are searched next.

    Vectors that are null, zero, of another length than most or hold a null or non-finite
    component take no part, nor do rows without an id.  Rows that repeat an id are candidates
    each; of queries that repeat one, the smallest vector asks.  Other columns are ignored.
    """
    spark = vectors.sparkSession

    def sound(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
                .where(F.col("id").isNotNull() & complete("vector") & F.exists("vector", lambda x: x != 0)))

    rows = of_usual_length(sound(vectors))
    first, total = rows.first(), rows.count()
    if not first:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, limit = len(first["vector"]), chi_square_quantile(confidence, directions)
    turn = np.random.Generator(np.random.PCG64(11)).normal(size=(width, directions))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"at": lists(matrix(batch.column("vector")) @ turn)})

    sample = sampled(rows, total, sample_rows).mapInArrow(projected, "at array<double>").toArrow()
    depth = int(np.ceil(np.log2(max(1, min(total / cell_rows, sample_rows / 16)))))
    cells = Cells(matrix(sample["at"]) if len(sample) else np.zeros((0, directions)), depth)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = matrix(batch.column("vector")) @ turn
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), lists(at), pa.array(cells.file(at))],
                names=["id", "vector", "at", "cell"])

    kind = rows.schema["vector"].dataType.simpleString()
    columns = f"id long, vector {kind}, at array<double>, cell long"
    index = stored(rows.mapInArrow(filed, columns), "neighbours-index")
    asking = sound(queries).where(F.size("vector") == width).groupBy("id").agg(F.min("vector").alias("vector"))
    asking = stored(asking.mapInArrow(filed, columns), "neighbours-queries")

    def search(asked: pa.Table, members: pa.Table) -> pa.Table:
        return search_block(asked, members, count, limit)

    home = stored(best_of(meet(asking.withColumn("reach", F.lit(float("inf"))), index, search, FOUND), count)
                  .drop("rank"), "neighbours-home")
    # At most sample_rows / 8 cells: their boxes are sent to every task.
    edges = index.groupBy("cell").agg(*(f(F.col("at")[i]) for f in (F.min, F.max) for i in range(directions))).collect()
    number = np.array([row[0] for row in edges])
    low, high = np.split(np.array([row[1:] for row in edges]), 2, axis=1)

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, reach = matrix(batch.column("at")), batch.column("reach").to_numpy()
            near = gaps(at, low, high) <= (limit * reach * reach + 1e-12 * (at * at).sum(axis=1))[:, None]
            row, cell = np.nonzero(near & (number != batch.column("cell").to_numpy()[:, None]))
            yield from copied(batch, row, number[cell])

    known = home.groupBy("query_id").agg(F.when(F.count("score") == count, F.max("score")).alias("reach"))
    asked = (asking.join(known, F.col("id") == F.col("query_id"), "left")
             .select("id", "vector", "at", "cell", F.coalesce("reach", F.lit(float("inf"))).alias("reach"))
             .mapInArrow(further, f"{columns}, reach double"))
    others = meet(stored(asked, "neighbours-asked"), index, search, FOUND)
    return best_of(home.unionByName(others), count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
