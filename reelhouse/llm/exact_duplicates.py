"""Exact duplicates of documents: static filters per snapshot, then byte checks.

A snapshot is a set of documents already accepted.  It never changes, so the digests
of its texts are held in static binary fuse filters of about nine bits a digest.  An
incoming batch is grouped on its own first; only digests that pass a snapshot's filter
are joined to the snapshot's digests, and every text of a repeated digest is compared
byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.text import mix
from reelhouse.session import work_root

SHARD_DIGESTS = 500_000


def normalised(text: Column | str) -> Column:
    """The text with every run of white space replaced by one blank; null is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


class FuseFilter:
    """A static set of 64-bit keys: no key is missed, 1 in 256 others passes.

    Every key maps to three slots in neighbouring segments whose bytes, combined by
    exclusive or, give the key's fingerprint.  Slots are filled by peeling: keys
    that are alone in some slot are set aside until none is left, then written in
    reverse order.  All keys that are alone at the same time are peeled together.
    """

    def __init__(self, seed: int, segment: int, slots: np.ndarray):
        self.seed, self.segment, self.slots = seed, segment, slots

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashed = mix(keys ^ np.uint64(self.seed))
        segments = len(self.slots) // self.segment - 2
        start = ((hashed >> np.uint64(32)) * np.uint64(segments * self.segment)) >> np.uint64(32)
        mask = np.uint64(self.segment - 1)
        step = np.uint64(self.segment)
        places = np.stack([start, (start + step) ^ ((hashed >> np.uint64(18)) & mask),
                           (start + step + step) ^ (hashed & mask)], axis=1).astype(np.int64)
        return places, (hashed ^ (hashed >> np.uint64(32))).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys.astype(np.uint64))
        count = max(len(keys), 2)
        segment = 1 << min(18, int(np.log(count) / np.log(3.33) + 2.25))
        factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(count))
        segments = max(1, -(-int(count * factor) // segment) - 2)
        seed = 0
        while True:
            made = cls(seed, segment, np.zeros((segments + 2) * segment, dtype=np.uint8))
            if made._fill(keys):
                return made
            seed += 1

    def _fill(self, keys: np.ndarray) -> bool:
        places, prints = self._places(keys)
        number = np.arange(len(keys))
        held = np.bincount(places.ravel(), minlength=len(self.slots))
        # The exclusive or of a slot's keys names the key once it is alone there.
        alone_key = np.zeros(len(self.slots), dtype=np.int64)
        np.bitwise_xor.at(alone_key, places.ravel(), np.repeat(number, 3))
        peeled, ready = [], np.flatnonzero(held == 1)
        while len(ready):
            chosen, first = np.unique(alone_key[ready], return_index=True)
            peeled.append((chosen, ready[first]))
            touched = places[chosen].ravel()
            np.subtract.at(held, touched, 1)
            np.bitwise_xor.at(alone_key, touched, np.repeat(chosen, 3))
            ready = np.unique(touched)
            ready = ready[held[ready] == 1]
        if sum(len(chosen) for chosen, _ in peeled) < len(keys):
            return False
        for chosen, slot in reversed(peeled):
            around = np.bitwise_xor.reduce(self.slots[places[chosen]], axis=1)
            self.slots[slot] = prints[chosen] ^ around ^ self.slots[slot]
        return True

    def __contains__(self, key: int) -> bool:
        return bool(self.passes(np.array([key], dtype=np.uint64))[0])

    def passes(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys.astype(np.uint64))
        return np.bitwise_xor.reduce(self.slots[places], axis=1) == prints


def _key(digest: str = "digest") -> Column:
    return F.xxhash64(digest)


def snapshot_filters(digests: DataFrame, shards: int) -> DataFrame:
    """(shard, seed, segment, slots): one filter for each shard of a snapshot's digests."""

    def build(shard: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(rows["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"shard": [shard[0]], "seed": [made.seed], "segment": [made.segment],
                             "slots": [made.slots.tobytes()]})

    keyed = digests.select(_key().alias("key")).withColumn("shard", F.pmod("key", F.lit(shards)))
    return keyed.groupBy("shard").applyInPandas(build, "shard long, seed long, segment long, slots binary")


def screen(digests: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The digests that a snapshot's filters let through."""

    def passed(_: tuple, rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        keep = np.zeros(len(rows), dtype=bool)
        for f in filters.itertuples():
            made = FuseFilter(f.seed, f.segment, np.frombuffer(f.slots, dtype=np.uint8))
            keep |= made.passes(rows["key"].to_numpy().view(np.uint64))
        return rows.loc[keep, ["digest"]]

    keyed = (digests.select("digest", _key().alias("key"))
             .withColumn("shard", F.pmod("key", F.lit(shards))))
    return (keyed.groupBy("shard").cogroup(filters.groupBy("shard"))
            .applyInPandas(passed, "digest string"))


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
                     shard_digests: int = SHARD_DIGESTS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) of every document.

    Texts are equal when their bytes are, after every run of white space became one
    blank; the row with the smallest id stays.  The lower half of the ids is the
    snapshot and the upper half the incoming batch.  A null text is empty and equal
    to an empty one.  Rows without ``doc_id`` are left out; rows that repeat an id are
    each counted, with the result of their own text.  Other columns are ignored.

    A group's rows meet only in sums per text that Spark combines before the
    shuffle, so a text that a third of all documents share is no load on one task.
    """
    work_root(docs.sparkSession)
    # ``raw`` tells apart the texts of rows that repeat an id.
    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("raw"))
    digests = rows.select("doc_id", "raw", digest(normalised("text")).alias("digest")).checkpoint()
    middle = F.percentile_approx("doc_id", 0.5, 10_000)
    counted = digests.agg(F.count(F.lit(1)).alias("rows"), middle.alias("middle")).first()
    shards = max(1, -(-counted["rows"] // shard_digests))

    def grouped(part: DataFrame) -> DataFrame:
        return part.groupBy("digest").agg(F.count(F.lit(1)).alias("rows"))

    boundary = F.lit(counted["middle"] or 0).cast("long")
    snapshot = grouped(digests.where(F.col("doc_id") <= boundary))
    incoming = grouped(digests.where(F.col("doc_id") > boundary))
    known = screen(incoming, snapshot_filters(snapshot, shards), shards)
    repeated = (snapshot.where("rows > 1").select("digest")
                .union(incoming.where("rows > 1").select("digest"))
                .union(known.join(snapshot, "digest", "left_semi")).distinct())
    members = digests.join(repeated, "digest", "left_semi").checkpoint()

    # Byte check: group the texts themselves, and tell apart texts that share a digest.
    texts = (rows.join(members.distinct(), ["doc_id", "raw"])
             .select("doc_id", "digest", normalised("text").alias("text")))
    groups = (texts.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"),
                                                  F.count(F.lit(1)).alias("group_size")))
    by_digest = (groups.groupBy("digest")
                 .agg(F.count(F.lit(1)).alias("texts"), F.min("keep_id").alias("keep_id"),
                      F.sum("group_size").alias("group_size"))).checkpoint()
    agreed = members.drop("raw").join(by_digest.where("texts = 1").drop("texts"), "digest")
    clashing = by_digest.where("texts > 1").select("digest")
    if not clashing.isEmpty():
        apart = texts.join(clashing, "digest", "left_semi")
        agreed = agreed.unionByName(apart.join(groups, ["digest", "text"]).drop("text"))
    single = (digests.drop("raw").join(repeated, "digest", "left_anti")
              .withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}))
    return (single.unionByName(agreed)
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    "digest"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The exact-copy group of every document, and whether it stays."""
    groups = duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.withColumnRenamed("digest", "text_sha256")
