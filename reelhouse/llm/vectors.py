"""Near-duplicate embeddings with product quantisation and inverted lists.

Vectors are filed under the nearest of a few coarse centres.  What is left after
taking the centre away is cut into subspaces and each part is named by a code of one
byte.  A query looks into the lists of its nearest centres, adds up table entries in
place of multiplying vectors, and only candidates are compared exactly.  Each vector
keeps the length of its quantisation error, which bounds how far a table sum can be
off; no vector of a probed list is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.forest import Forest
from reelhouse.operators.graph import connected_components
from reelhouse.session import work_root

SUBSPACES = 8


def centres(points: np.ndarray, count: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """k-means centres of a sample; clusters that lose all points keep their centre."""
    order = np.random.Generator(np.random.PCG64(seed)).permutation(len(points))
    out = points[order[:count]].copy()
    for _ in range(rounds):
        nearest = nearest_centres(points, out, 1)[:, 0]
        sums = np.zeros_like(out)
        np.add.at(sums, nearest, points)
        held = np.bincount(nearest, minlength=len(out))
        out[held > 0] = sums[held > 0] / held[held > 0, None]
    return out


def nearest_centres(points: np.ndarray, to: np.ndarray, count: int) -> np.ndarray:
    """The numbers of the ``count`` nearest centres of every point, nearest first."""
    away = (to * to).sum(axis=1) - 2 * points @ to.T
    if count >= len(to):
        return np.argsort(away, axis=1)
    near = np.argpartition(away, count - 1, axis=1)[:, :count]
    return np.take_along_axis(near, np.argsort(np.take_along_axis(away, near, axis=1), axis=1), axis=1)


def spread_out(points: np.ndarray, cosine: float = 0.7) -> np.ndarray:
    """Leave out centres close to an earlier one, so that a dense cluster is one list."""
    unit = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)
    kept: list[int] = []
    for i in range(len(unit)):
        if not kept or (unit[kept] @ unit[i]).max() < cosine:
            kept.append(i)
    return points[kept]


class Quantiser:
    """Coarse centres and one code book for each subspace of the residuals."""

    def __init__(self, sample: np.ndarray, lists: int, subspaces: int = SUBSPACES):
        self.coarse = spread_out(centres(sample, min(lists, len(sample))))
        rest = sample - self.coarse[nearest_centres(sample, self.coarse, 1)[:, 0]]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(subspaces, sample.shape[1]))
        self.books = [centres(rest[:, part], min(256, len(rest))) for part in self.parts]

    def encode(self, points: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of points in their lists, and the lengths of the errors left."""
        rest = points - self.coarse[home]
        codes = np.empty((len(points), len(self.parts)), dtype=np.uint8)
        for i, (part, book) in enumerate(zip(self.parts, self.books)):
            codes[:, i] = nearest_centres(rest[:, part], book, 1)[:, 0]
            rest[:, part] -= book[codes[:, i]]
        return codes, np.linalg.norm(rest, axis=1)

    def sums(self, queries: np.ndarray, codes: np.ndarray, home: int) -> np.ndarray:
        """Approximate inner products of queries with the coded vectors of one list."""
        out = np.repeat((queries @ self.coarse[home])[:, None], len(codes), axis=1)
        for i, (part, book) in enumerate(zip(self.parts, self.books)):
            out += (queries[:, part] @ book.T)[:, codes[:, i]]
        return out


def linked_pairs(made: Quantiser, home: int, members: np.ndarray, codes: np.ndarray, error: np.ndarray,
                 queries: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, member) rows with at least the cosine, in blocks of bounded size."""
    step = max(1, (1 << 20) // max(1, len(members)))
    for at in range(0, len(queries), step):
        block = queries[at:at + step]
        q, m = np.nonzero(made.sums(block, codes, home) >= cosine - error - 1e-9)
        for part in range(0, len(q), 1 << 16):
            a, b = q[part:part + (1 << 16)], m[part:part + (1 << 16)]
            exact = np.einsum("ij,ij->i", block[a], members[b]) >= cosine
            yield a[exact] + at, b[exact]


def near_vectors(vectors: DataFrame, cosine: float = 0.9, probes: int = 8, block: int = 4096,
                 sample_rows: int = 20_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Vectors are linked at a cosine of at least ``cosine`` in double precision; no other
    pair is.  Links between vectors filed far apart can be missed, since a query looks
    into the lists of its ``probes`` nearest centres.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id reachable and ``kept``
    marks it.  The centres and code books are fitted on about ``sample_rows`` vectors;
    all vectors are indexed and searched.

    Equal vectors are searched once and counted as often as they occur.  A large list is
    compared in blocks of ``block`` vectors by as many tasks.  A vector that is null, zero,
    of another length than most or holds a null or non-finite component links with
    nothing.  Rows without ``vec_id`` are left out.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    work_root(spark)
    rows = (vectors.where(F.col("vec_id").isNotNull())
            .select("vec_id", F.col("embedding").cast("array<double>").alias("vector")))
    fit = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                     & F.exists("vector", lambda x: x != 0), F.lit(False))
    width = rows.where(fit).agg(F.mode(F.size("vector"), True).alias("width")).first()["width"]
    usable = fit & (F.size("vector") == (width or 0))
    sound = rows.where(usable)
    distinct = (sound.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                .checkpoint())
    count = distinct.count()
    unlinked = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                          F.col("vec_id").alias("component_id"))
    if count == 0:
        return unlinked.withColumn("kept", F.lit(True))
    chosen = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * sample_rows / count)
    sample = np.array([r.vector for r in chosen.select("vector").toLocalIterator()] or
                      [distinct.first()["vector"]])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    made = spark.sparkContext.broadcast(Quantiser(sample, int(np.clip(4 * np.sqrt(count), 1, 4096))))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("vector").values.to_numpy().reshape(batch.num_rows, -1)
            points = points / np.abs(points).max(axis=1, keepdims=True)
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            near = nearest_centres(points, made.value.coarse, min(probes, len(made.value.coarse)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), pa.array(list(points)), pa.array(list(near))],
                names=["id", "copies", "point", "near"])

    index = (distinct.mapInArrow(filed, "id long, copies long, point array<double>, near array<long>")
             .withColumn("home", F.get("near", F.lit(0))).checkpoint())
    # Blocks of a list's members meet blocks of its queries: each pair of blocks is a group.
    queries = index.withColumn("list", F.explode("near"))
    sizes = (queries.groupBy("list")
             .agg(F.ceil(F.count_if(F.col("list") == F.col("home")) / block).alias("member_blocks"),
                  F.ceil(F.count(F.lit(1)) / (4 * block)).alias("query_blocks")).where("member_blocks > 0"))
    draw = F.xxhash64("id", F.lit(3))
    both = queries.join(sizes, "list").withColumn("draw", draw)
    as_query = (both.withColumn("q", F.pmod("draw", "query_blocks"))
                .withColumn("m", F.explode(F.sequence(F.lit(0).cast("long"), F.col("member_blocks") - 1)))
                .withColumn("member", F.lit(False)))
    as_member = (both.where("list = home").withColumn("m", F.pmod("draw", "member_blocks"))
                 .withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_blocks") - 1)))
                 .withColumn("member", F.lit(True)))
    columns = ["list", "q", "m", "member", "id", "copies", "point", "near"]

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        home = int(rows["list"].iloc[0])
        mine, asked = rows[rows["member"]], rows[~rows["member"]]
        if not len(mine) or not len(asked):
            return pd.DataFrame({"id": [], "links": [], "hub": []}).astype("int64")
        members, queries = np.stack(mine["point"]), np.stack(asked["point"])
        codes, error = made.value.encode(members, np.full(len(members), home))
        ids, at = np.unique(np.concatenate([mine["id"], asked["id"]]), return_inverse=True)
        m_at, q_at = at[:len(mine)], at[len(mine):]
        m_copies, q_copies = mine["copies"].to_numpy(), asked["copies"].to_numpy()
        asked_near = np.stack(asked["near"])
        member_near = np.stack(mine["near"])
        links, sets = np.zeros(len(ids), dtype=np.int64), Forest(len(ids))
        for q, m in linked_pairs(made.value, home, members, codes, error, queries, cosine):
            q_home = asked_near[q, 0]
            # A pair of one list is met from both sides here; a pair of two lists also in
            # the other list if the member looks there, and then counts in the lower one.
            inside = q_home == home
            other = (member_near[m] == q_home[:, None]).any(axis=1)
            counts = np.where(inside, q_at[q] < m_at[m], ~other | (home < q_home)) & (q_at[q] != m_at[m])
            q, m = q[counts], m[counts]
            np.add.at(links, q_at[q], m_copies[m])
            np.add.at(links, m_at[m], q_copies[q])
            sets.join_pairs(q_at[q], m_at[m])
        items, roots = sets.links()
        return pd.DataFrame({"id": ids[items], "links": links[items], "hub": ids[roots]})

    found = (as_query.select(columns).unionByName(as_member.select(columns))
             .groupBy("list", "q", "m").applyInPandas(search, "id long, links long, hub long").checkpoint())
    groups = connected_components(found, "id", "hub")
    results = (distinct.select("vector", "id", "copies")
               .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(groups, "id", "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (sound.join(results, "vector").select("vec_id", "n_links", "component_id").unionByName(unlinked)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
