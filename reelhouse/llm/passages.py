"""Passages of many words that repeat across documents, found by difference covers.

A difference cover of a period is a small set of remainders such that any two numbers
can be moved by one common step below the period onto remainders of the set.  Short
windows are hashed at those positions only.  Where two documents share a passage, they
share such an anchor at the same place in it, wherever the passage starts in either of
them.  Only the windows around shared anchors are then hashed in full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.text import (
    CHUNK_BYTES, SPACES, WORD_BASE, Chunk, Words, chunks, mix, prefix_hashes, span_hashes, word_spans, words)

WINDOW = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)

ROWS = "key long, doc_id long, place long"


@dataclass
class Part:
    """Whole texts with their words, or a part of one long text.

    ``before`` is the number of the text's words before the part.  Parts overlap: a part
    decides its words ``own`` only, and holds every window that covers one of them.
    """

    chunk: Chunk
    found: Words
    before: int = 0
    own: slice = slice(None)


def parts(batches: Iterator[pa.RecordBatch], window: int, part_bytes: int) -> Iterator[Part]:
    """The words of all texts; a text of more than ``part_bytes`` comes in parts."""
    for chunk in chunks(batches, max_bytes=part_bytes):
        if len(chunk.data) <= part_bytes:
            yield Part(chunk, words(chunk))
            continue
        spans, seen = [], 0
        for piece in chunks([chunk.rows], max_bytes=part_bytes, cut=SPACES):
            spans.append(np.add(word_spans(piece), seen))
            seen += len(piece.data)
        starts, ends = np.concatenate(spans, axis=1)
        first = 0
        while first < len(starts) or first == 0:
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + part_bytes))) if len(starts) else 1
            low, high = max(0, first - window + 1), min(len(starts), last + window - 1)
            data = chunk.data[starts[low]:ends[high - 1]] if len(starts) else chunk.data[:0]
            part = Chunk(chunk.rows, data, np.array([0, len(data)]), last < len(starts))
            yield Part(part, words(part), low, slice(first - low, min(last, len(starts)) - low))
            first = last


def _windows(found: Words, length: int) -> np.ndarray:
    """The words at which a window of ``length`` words of one text starts."""
    at = np.arange(len(found.starts))
    end = np.repeat(found.first[1:], np.diff(found.first))
    return at[at + length <= end]


def _rows(keys: np.ndarray, places: np.ndarray, part: Part) -> pa.RecordBatch:
    """Rows that meet by key, after the rows of one part have met.

    The smallest document's row keeps the key; ``place`` is its word and ``followed`` says
    whether others in the part have the key too.  The others are decided: they go on
    under keys of their own with -1 - word as place, so that no key gathers all copies of
    a hot passage.  A document's further rows with the same key are left out.
    """
    first = np.unique(part.found.first)
    docs = np.repeat(part.chunk.rows.column("doc_id").to_numpy(), np.diff(part.found.first))[places]
    order = np.lexsort((places, docs, keys))
    keys, docs, places = keys[order], docs[order], places[order]
    new_key = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]
    new = new_key | np.concatenate(([True], docs[1:] != docs[:-1]))[:len(keys)]
    keys, docs, places, new_key = keys[new], docs[new], places[new], new_key[new]
    places = places - first[np.searchsorted(first, places, side="right") - 1] + part.before
    shared = ~new_key
    own = mix(mix(docs.astype(np.uint64)) + places.astype(np.uint64))
    followed = np.concatenate((shared[1:], [False]))[:len(keys)] & new_key
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(shared, own, keys).view(np.int64)), pa.array(docs),
         pa.array(np.where(shared, -1 - places, places)), pa.array(followed)],
        names=["key", "doc_id", "place", "followed"])


def _lists(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, period: int = PERIOD,
                             cover: tuple[int, ...] = COVER, part_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut every passage of ``window`` words that an earlier document holds too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by
    blanks.  A word is removed if a window of consecutive words that covers it also
    starts in a document with a smaller id.  Windows are judged on the texts as given.
    A null text has no words.  Rows without ``doc_id`` are left out; rows that repeat an
    id count as one document and share the places found in any of them.  Other columns are
    ignored.  A text of more than ``part_bytes`` is read in parts that overlap by a window.

    The texts are shuffled once, by id; both later steps read that exchange.
    """
    anchor = window - period + 1
    covered = np.zeros(period, dtype=bool)
    covered[list(cover)] = True

    def anchors_of(part: Part, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = part.found
        at = _windows(found, anchor)
        first = np.repeat(found.first[:-1], np.diff(found.first))
        at = at[covered[(at - first[at] + part.before) % period]]
        return at, span_hashes(prefix, at, at + anchor, WORD_BASE)

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, window, part_bytes):
            at, hashes = anchors_of(part, prefix_hashes(part.found.hashes, WORD_BASE))
            yield _rows(hashes, at, part)

    def marked(part: Part, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Which rows have, in their document's part, the hash of a listed place."""
        found, lists = part.found, part.chunk.rows.column("places")
        text = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
        listed = lists.flatten().to_numpy()
        listed = found.first[text] + np.where(listed < 0, -1 - listed, listed) - part.before
        of_text = np.repeat(np.arange(len(lists)), np.diff(found.first))
        salt = mix(of_text.astype(np.uint64))
        # Some places are in other parts, or in another text if rows repeat an id.
        place = np.searchsorted(at, listed)
        place = place[(listed >= found.first[text]) & (listed < found.first[text + 1])
                      & (np.append(at, -1)[place] == listed)]
        return np.isin(hashes ^ salt[at], (hashes ^ salt[at])[place])

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, window, part_bytes):
            found = part.found
            prefix = prefix_hashes(found.hashes, WORD_BASE)
            at, hashes = anchors_of(part, prefix)
            at = at[marked(part, at, hashes)]
            near = np.zeros(len(found.starts) + 1, dtype=np.int64)
            np.add.at(near, np.maximum(at - period + 1, 0), 1)
            np.add.at(near, at + 1, -1)
            starts = _windows(found, window)
            starts = starts[np.cumsum(near)[starts] > 0]
            yield _rows(span_hashes(prefix, starts, starts + window, WORD_BASE), starts, part)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_words, n_removed = [], 0, 0
        for part in parts(batches, window, part_bytes):
            chunk, found = part.chunk, part.found
            starts = _windows(found, window)
            hashes = span_hashes(prefix_hashes(found.hashes, WORD_BASE), starts, starts + window, WORD_BASE)
            starts = starts[marked(part, starts, hashes)]
            depth = np.zeros(len(found.starts) + 1, dtype=np.int64)
            np.add.at(depth, starts, 1)
            np.add.at(depth, starts + window, -1)
            removed = np.cumsum(depth)[:-1] > 0
            if part.own != slice(None):
                removed = removed[part.own]
                kept = np.array(chunk.text(0).split(), dtype=object)[part.own][~removed]
                held += [b" ".join(kept)] if len(kept) else []
                n_words, n_removed = n_words + len(removed), n_removed + int(removed.sum())
                if not chunk.more:
                    yield pa.RecordBatch.from_arrays(
                        [chunk.rows.column("doc_id"), pa.array([n_words]), pa.array([n_removed]),
                         pa.array([b" ".join(held)], pa.binary()).cast(pa.string())],
                        names=["doc_id", "n_words", "n_removed", "text"])
                    held, n_words, n_removed = [], 0, 0
                continue
            before = np.concatenate(([0], np.cumsum(removed)))
            texts = []
            for row, (a, b) in enumerate(zip(found.first[:-1], found.first[1:])):
                kept = np.array(chunk.text(row).split(), dtype=object)
                texts.append(b" ".join(kept[~removed[a:b]] if before[b] > before[a] else kept))
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column("doc_id"), pa.array(np.diff(found.first)),
                 pa.array(before[found.first[1:]] - before[found.first[:-1]]),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])

    rows, schema = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text"), f"{ROWS}, followed boolean"
    by_key = Window.partitionBy("key")
    shared = (rows.mapInArrow(hash_anchors, schema)
              .withColumn("met", F.min("doc_id").over(by_key) < F.max("doc_id").over(by_key))
              .withColumn("known", F.max("followed").over(by_key))
              .where("met or known or place < 0"))
    repeated = (rows.join(_lists(shared), "doc_id").mapInArrow(hash_windows, schema)
                .withColumn("least", F.min("doc_id").over(by_key))
                .where("least < doc_id or place < 0"))
    return (rows.join(_lists(repeated), "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string"))


def passage_digests(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document as repeated passages, and a digest of the rest."""
    cut = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
