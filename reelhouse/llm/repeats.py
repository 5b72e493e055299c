"""Repeated strings in a corpus, found with run-length compressed suffix indexes.

Each window of 100 bytes belongs to the smallest of the hashes of its 32-byte strings, so equal
windows meet under one key wherever they stand.  Neighbouring windows with one
key are kept together as a stretch.  Equal stretches are settled by their hashes.  Where
one key has different stretches, each is parted by how much of its windows lies before the hashed string, and those that
also agree in the bytes around it are indexed and compared.

The index sorts all positions by the next 100 bytes and, among equal ones, by order of
appearance.  The bytes before the sorted positions form the Burrows-Wheeler transform, which is kept
as runs of one byte.  Text positions and match lengths are stored for the ends of runs only.  The indexed texts'
own matches are read off from these lengths.  Texts that come later are streamed against the runs, from
their last byte to the first, which gives the longest match of every position.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.text import BYTE_BASE, BYTE_VALUES, chunks, mix, prefix_hashes, span_hashes
from reelhouse.session import work_root

WIDTH = 100
GRAM = 32
INDEX_BYTES = 1 << 20
# Stretches are parted by the bytes before their hashed string, so that no key rests on one short phrase.
PARTS = 4


class RunLengthIndex:
    """A run-compressed Burrows-Wheeler transform of some texts, sorted by ``width`` bytes.

    ``matches`` gives the matches of the indexed texts among themselves, ``stream`` those of others.
    """

    def __init__(self, texts: list[bytes], width: int = WIDTH):
        self.width = width
        # Symbol 0 ends every text; seven symbols of nine bits fill one number.
        symbols = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64) + 1
        self.ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        symbols[self.ends] = 0
        self.size = size = len(symbols)
        padded = np.concatenate((symbols, np.zeros(width, dtype=np.int64)))
        key = np.zeros(size, dtype=np.int64)
        held = min(7, width)
        for i in range(held):
            key = key << 9 | padded[i:i + size]
        levels = [(1, symbols), (held, np.unique(key, return_inverse=True)[1])]
        while held < width:
            step = min(held, width - held)
            rank = levels[-1][1]
            after = np.concatenate((rank[step:] + 1, np.zeros(step, dtype=np.int64)))[:size]
            held += step
            levels.append((held, np.unique(rank * (size + 1) + after, return_inverse=True)[1]))
        order = np.argsort(levels[-1][1], kind="stable")
        match = self._match(levels, order)
        before = symbols[order - 1]
        sampled = np.concatenate(([True], before[1:] != before[:-1]))
        # Strings that differ in their last byte only become equal one position earlier.
        groups = np.flatnonzero(match < width)
        almost = match[groups] == width - 1
        sampled[groups[almost | np.concatenate((almost[1:], [False]))]] = True
        self.samples = np.unique(np.append((order[sampled] - 1) % size, size - 1))
        row = np.empty(size, dtype=np.int64)
        row[order] = np.arange(size)
        self.lengths = match[row[self.samples]]
        self._keep_runs(symbols, order, before)

    def _keep_runs(self, symbols: np.ndarray, order: np.ndarray, before: np.ndarray) -> None:
        """Store the transform as runs, each with the text positions of its first and last row.

        Rows that share ``width`` bytes stand in order of appearance, not in that of their further bytes.  So a
        step to the byte before leads to a row that shares ``width`` bytes with the right one, which is all that counts.
        """
        self.text = symbols.astype(np.int16)
        starts = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        ends = np.append(starts[1:], self.size)
        heads = before[starts]
        # Runs by their byte: those of one byte are found next to each other, in order.
        by_head = np.argsort(heads, kind="stable")
        held = np.concatenate(([0], np.cumsum((ends - starts)[by_head])))[:-1]
        steps = np.empty(len(starts), dtype=np.int32)
        steps[by_head] = held
        self.starts, self.run_ends, self.heads, self.steps = (x.astype(np.int32) for x in (starts, ends - 1, heads, steps))
        self.first, self.last = order[starts].astype(np.int32), order[ends - 1].astype(np.int32)
        self.by_head, self.head_keys = by_head.astype(np.int32), heads[by_head] * len(starts) + by_head

    def _common(self, at: np.ndarray, texts: np.ndarray, place: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes from ``place`` in the streamed texts stand at ``at`` in the index, up to ``most``."""
        found, left = np.zeros(len(at), dtype=np.int64), np.flatnonzero(most > 0)
        while len(left):
            symbol = texts[place[left] + found[left]]
            left = left[(self.text[at[left] + found[left]] == symbol) & (symbol > 0)]
            found[left] += 1
            left = left[found[left] < most[left]]
        return found

    def stream(self, texts: list[bytes]) -> list[np.ndarray]:
        """The matching statistics of texts: how long a string from each position the index holds, up to ``width``.

        All texts are read together from their ends, one byte of each at a time.  Each follows a row of the transform.  If
        the row's run has the text's next byte, the match grows by one.  Otherwise the nearest runs of that byte,
        before and after, offer the texts at their sampled ends, and the longer match is taken.
        """
        length = np.array([len(text) for text in texts])
        ends = np.cumsum(length + 1) - 1
        symbols = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int16) + 1
        symbols[ends] = 0
        out = np.zeros(len(symbols), dtype=np.int64)
        row, match = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        for step in range(1, int(length.max(initial=0)) + 1):
            live = np.flatnonzero(length >= step)
            place = ends[live] - step
            symbol, at, held = symbols[place].astype(np.int64), row[live], match[live]
            run = np.searchsorted(self.starts, at, side="right") - 1
            off = np.flatnonzero(self.heads[run] != symbol)
            if len(off):
                near = np.searchsorted(self.head_keys, symbol[off] * len(self.starts) + run[off])
                most, longest = np.minimum(held[off], self.width - 1), np.full(len(off), -1)
                for side, sample, edge in ((near - 1, self.last, self.run_ends), (near, self.first, self.starts)):
                    found = self.by_head[np.clip(side, 0, len(self.by_head) - 1)]
                    fits = (side >= 0) & (side < len(self.by_head)) & (self.heads[found] == symbol[off])
                    common = np.where(fits, self._common(sample[found], symbols, place[off] + 1, np.where(fits, most, 0)), -1)
                    better = common > longest
                    longest[better], run[off[better]] = common[better], found[better]
                    at[off[better]] = edge[found[better]]
                held[off] = longest  # -1: the index does not hold this byte at all
            row[live] = np.where(held >= 0, self.steps[run] + at - self.starts[run], 0)
            out[place] = match[live] = np.minimum(held + 1, self.width)
        return [out[end - n:end] for n, end in zip(length.tolist(), ends.tolist())]

    def _match(self, levels: list[tuple[int, np.ndarray]], order: np.ndarray) -> np.ndarray:
        """Common length of each sorted position with the one before it."""
        one, other = order[1:], order[:-1]
        whole = levels[-1][1][one] == levels[-1][1][other]
        match = np.zeros(len(one), dtype=np.int64)
        for length, rank in [*levels[-2:0:-1], *levels[:1] * 6]:
            a, b = one + match, other + match
            inside = np.maximum(a, b) < len(rank)
            same = inside & (rank[np.where(inside, a, 0)] == rank[np.where(inside, b, 0)])
            match += length * (same & (match + length < self.width))
        return np.concatenate(([0], np.where(whole, self.width, match)))

    def matches(self) -> np.ndarray:
        """The match length of every position inside its text, streamed from the samples."""
        at = np.arange(self.size)
        sample = np.searchsorted(self.samples, at)
        length = np.minimum(self.lengths[sample] + self.samples[sample] - at, self.width)
        return np.minimum(length, self.ends[np.searchsorted(self.ends, at)] - at)


def stretches(chunk, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """(key, hash, text, start, windows, offset) of a chunk's stretches; the hashed string is ``offset`` after the start."""
    data, offsets = chunk.data, chunk.offsets
    span = width - gram + 1
    if len(data) < width:
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.uint64, *[np.int64] * 4))
    prefix = prefix_hashes(BYTE_VALUES[data], BYTE_BASE)
    grams = np.arange(len(data) - gram + 1)
    hashes = least = span_hashes(prefix, grams, grams + gram, BYTE_BASE)
    # The leftmost smallest hash of every window, from windows of half the size.
    place, size = grams, 1
    while size < span:
        step = min(size, span - size)
        right = least[step:] < least[:-step]
        place = np.where(right, place[step:], place[:-step])
        least = np.minimum(least[step:], least[:-step])
        size += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    whole = np.arange(len(place)) + width <= offsets[1:][text]
    new = whole & np.concatenate(([True], (place[1:] != place[:-1]) | ~whole[:-1]))
    starts = np.flatnonzero(new)
    windows = np.diff(np.append(np.cumsum(whole)[starts] - 1, whole.sum()))
    hashed = span_hashes(prefix, starts, starts + windows + width - 1, BYTE_BASE)
    return hashes[place[starts]], hashed, text[starts], starts - offsets[text[starts]], windows, place[starts] - starts


def remove_repeats(docs: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """Cut every byte covered by a string of ``width`` bytes that also starts earlier.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``,
    the bytes left.  Earlier means in a document with a smaller id, or further left in the
    same one.  Strings are judged on the texts as given and never cross documents.  A null
    text is empty.  Rows without ``doc_id`` are left out; exact repeats of a row share
    one result.  Different texts of one id count as documents of their own, in the order of their hashes.
    Other columns are ignored.

    Copies inside one chunk are settled before the shuffle, so a passage that most
    documents share is a few rows for each task, not one for each copy.
    """
    if not width // 4 <= gram <= width or width - gram > 126:
        raise ValueError("the hashed strings must be shorter than the repeats, by 126 bytes at most")

    # ``place`` is (start * 128 + offset) * 128 + windows; -1 - place marks a stretch known to be a repeat.
    borders = np.linspace(0, width - gram + 1, PARTS + 1).astype(int).tolist()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            key, hashed, text, start, windows, offset = stretches(chunk, width, gram)
            doc = chunk.rows.column("doc_id").to_numpy()[text]
            order = np.lexsort((start, doc, hashed))
            key, hashed, doc, place = key[order], hashed[order], doc[order], ((start * 128 + offset) * 128 + windows)[order]
            first = np.concatenate(([True], hashed[1:] != hashed[:-1]))[:len(hashed)]
            at = np.flatnonzero(first)[np.cumsum(first) - 1] if len(first) else np.zeros(0, dtype=np.int64)
            again = (doc != doc[at]) | (place != place[at])
            own = mix(mix(doc.astype(np.uint64)) + place.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(again, own, key).view(np.int64)), pa.array(hashed.view(np.int64)),
                 pa.array(doc), pa.array(np.where(again, -1 - place, place))],
                names=["key", "stretch", "doc_id", "place"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of stretches to compare; known repeats pass through without."""
        for chunk in chunks(batches):
            rows = []
            docs_, wanted = chunk.rows.column("doc_id").to_pylist(), chunk.rows.column("found")
            for row, doc in enumerate(docs_):
                text = chunk.text(row)
                places = wanted[row].values.to_numpy()
                known = places < 0
                for place in places[~known].tolist():
                    start, offset, windows = place >> 14, place >> 7 & 127, place & 127
                    for low, high in pairwise(borders):
                        # Windows with ``low`` to ``high`` - 1 bytes before the hashed string share all from here to there.
                        a, b = max(0, offset - high + 1), min(windows, offset - low + 1)
                        if a < b:
                            around = text[start + offset - low:start + offset - high + 1 + width]
                            key = int.from_bytes(blake2b(around, digest_size=8).digest(), "little", signed=True)
                            rows.append((key, doc, (start + a) << 14 | b - a, text[start + a:start + b + width - 1]))
                for start, windows in _runs(-1 - places[known]):
                    rows.append((hash((doc, start)), doc, -1 - start, int(windows).to_bytes(8, "little")))
            yield _batch(rows, ("key", "doc_id", "place", "body"),
                         (pa.int64(), pa.int64(), pa.int64(), pa.binary()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(width)
        for batch in batches:
            place = batch.column("place").to_numpy()
            known, new = batch.filter(pa.array(place < 0)), batch.filter(pa.array(place >= 0))
            yield _spans([(doc, -1 - place, int.from_bytes(windows, "little")) for doc, place, windows in
                          zip(*(known.column(c).to_pylist() for c in ("doc_id", "place", "body")))])
            for row in zip(*(new.column(c).to_pylist() for c in ("key", "doc_id", "place", "body"))):
                if block.bytes > INDEX_BYTES:
                    yield _spans(block.repeats(next_key=row[0]))
                block.add(row)
        yield _spans(block.repeats(next_key=None))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows, spans = [], chunk.rows.column("spans")
            for row, doc in enumerate(chunk.rows.column("doc_id").to_pylist()):
                text, removed, count, kept, end = chunk.text(row), 0, 0, [], 0
                found = spans[row].values
                if found is not None and len(found):
                    start = found.field("start").to_numpy()
                    for a, b in _joined(start, start + found.field("windows").to_numpy() + width - 1):
                        kept.append(text[end:a])
                        removed, count, end = removed + b - a, count + 1, b
                kept.append(text[end:])
                rows.append((doc, len(text), removed, count, b"".join(kept)))
            yield _batch(rows, ("doc_id", "n_bytes", "n_removed", "n_spans", "kept"),
                         (*[pa.int64()] * 4, pa.binary()))

    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    raw = F.xxhash64("text")
    several = rows.groupBy("doc_id").agg((F.min(raw) < F.max(raw)).alias("several")).where("several")
    if not several.isEmpty():
        work_root(docs.sparkSession)
        # Stored, because rows computed again could get other numbers.
        named = (rows.distinct().select(F.col("doc_id").alias("given"), raw.alias("raw"), "text").orderBy("given", "raw")
                 .withColumn("doc_id", F.monotonically_increasing_id()).checkpoint())
        cut_texts = remove_repeats(named, width, gram).join(named.drop("text"), "doc_id").drop("doc_id")
        asked = rows.select(F.col("doc_id").alias("given"), raw.alias("raw"))
        return asked.join(cut_texts, ["given", "raw"]).drop("raw").withColumnRenamed("given", "doc_id")
    by_key = Window.partitionBy("key")
    by_stretch = Window.partitionBy("key", "stretch").orderBy("doc_id", "place")
    found = (rows.mapInArrow(find, "key long, stretch long, doc_id long, place long")
             .withColumn("copy", F.rank().over(by_stretch))
             .withColumn("differs", F.min("stretch").over(by_key) != F.max("stretch").over(by_key))
             .where("place < 0 or copy > 1 or differs")
             .withColumn("place", F.when((F.col("copy") > 1) & (F.col("place") >= 0), -1 - F.col("place"))
                         .otherwise(F.col("place")))
             .groupBy("doc_id").agg(F.collect_list("place").alias("found")))
    spans = (rows.join(found, "doc_id").mapInArrow(fetch, "key long, doc_id long, place long, body binary")
             .repartition("key").sortWithinPartitions("key", "doc_id", "place")
             .mapInArrow(compare, "doc_id long, start long, windows long")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    return (rows.join(spans, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def _joined(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(order) else ends
    new = np.concatenate(([True], starts[1:] > ends[:-1]))[:len(starts)]
    last = np.append(np.flatnonzero(new)[1:], len(starts)) - 1 if len(starts) else new
    return list(zip(starts[new].tolist(), ends[last].tolist())) if len(starts) else []


def _runs(places: np.ndarray) -> list[tuple[int, int]]:
    """(start, windows) of neighbouring stretches taken together."""
    return [(a, b - a) for a, b in _joined(places >> 14, (places >> 14) + (places & 127))]


class Block:
    """Stretches in the order of their keys, compared about a megabyte at a time.

    A key that goes on beyond a block leaves its index behind, and the key's later stretches are streamed against it.
    """

    def __init__(self, width: int):
        self.width, self.rows, self.bytes = width, [], 0
        self.key, self.before = None, []  # the key that went on, and the indexes of its earlier stretches

    def add(self, row: tuple) -> None:
        if not self.rows or self.rows[-1][:3] != row[:3]:
            self.rows.append(row)
            self.bytes += len(row[3])

    def repeats(self, next_key: int | None) -> list[tuple]:
        """(doc, start, windows) of the windows that an earlier stretch holds too; empties the block."""
        keys = np.array([row[0] for row in self.rows] + [next_key or 0], dtype=np.int64)
        # A stretch whose key no other has repeats nothing.
        same = np.concatenate(([False], keys[1:] == keys[:-1], [False]))
        met = (same[1:] | same[:-1])[:-1] | (keys[:-1] == self.key if self.before else False)
        rows, out = [row for row, wanted in zip(self.rows, met.tolist()) if wanted], []
        going_on = next_key is not None and keys[-2] == next_key
        if rows:
            index = RunLengthIndex([row[3] for row in rows], self.width)
            matches = np.split(index.matches(), index.ends[:-1] + 1)
            streamed = [row[3] for row in rows if self.before and row[0] == self.key]
            for earlier in self.before:
                for i, found in enumerate(earlier.stream(streamed) if streamed else []):
                    matches[i][:len(found)] = np.maximum(matches[i][:len(found)], found)
            for (_, doc, place, _), found in zip(rows, matches):
                edges = np.flatnonzero(np.diff(np.concatenate(([0], found == self.width, [0]))))
                out += [(doc, (place >> 14) + a, b - a) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
            if going_on:
                self.before = [*(self.before if self.key == next_key else []), index]
        if not going_on:
            self.before = []
        self.key, self.rows, self.bytes = next_key, [], 0
        return out


def _batch(rows: list[tuple], names: tuple, types: tuple) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list(names))


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    return _batch(rows, ("doc_id", "start", "windows"), (pa.int64(),) * 3)


def repeat_digests(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from every document as repeated strings, and a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
