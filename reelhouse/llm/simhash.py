"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints that differ in few bits are found through the words of a covering code.
The binary Golay code of length 23 covers every 23-bit string within three bits by exactly
one code word.  A 64-bit fingerprint is cut into three blocks (the last one padded
with zeros) and every two blocks together have pairs of code words as anchors.  Two
fingerprints with at most four different bits have at most two in the closest two
blocks.  Some string lies within one bit of both there, and both are copied to its
anchor if each is copied to the anchors of all strings within one bit of it.
Fingerprints are compared at each anchor only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.forest import Forest
from reelhouse.operators.graph import connected_components
from reelhouse.session import work_root

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# The bits that are set in every byte value, lowest bit first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE_BYTES = 1 << 20


def shingles(text: bytes, shingle_words: int, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[bytes, np.ndarray]]:
    """Word-shingles of a text, piece by piece: words joined by blanks, and (start, end) of each shingle.

    Every piece but the first begins with the last words of the one before, so that no shingle is
    lost.  A text with fewer words than a shingle is one shingle.
    """
    held, start, any_yet = [], 0, False
    while start < len(text):
        space = SPACE.search(text, start + piece_bytes)
        end = space.start() if space else len(text)
        words = held + text[start:end].lower().split()
        start = end
        if len(words) < shingle_words and (start < len(text) or any_yet or not words):
            held = words
            continue
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        size = min(shingle_words, len(words))
        yield b" ".join(words), np.column_stack([starts[:len(words) - size + 1], ends[size - 1:]])
        held, any_yet = words[len(words) - size + 1:], True


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS, piece_bytes: int = PIECE_BYTES) -> int:
    """The 64-bit SimHash of a text's word shingles.

    A-Z count as a-z and words are what lies between ASCII white space.  A bit is set if
    more than half of the shingles' hashes, repeats included, have it set.  A shorter
    text is one shingle; a text without words has fingerprint zero.  A long text is read
    in pieces of ``piece_bytes``.
    """
    set_in, count = np.zeros(64, dtype=np.int64), 0
    for joined, spans in shingles(text, shingle_words, piece_bytes):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans.tolist()], dtype="<u8")
        columns = hashes.view(np.uint8).reshape(-1, 8)
        set_in += np.concatenate([np.bincount(columns[:, i], minlength=256) @ BITS for i in range(8)])
        count += len(hashes)
    return int.from_bytes(np.packbits(2 * set_in > count, bitorder="little").tobytes(), "little")


# The Golay code: multiples of this polynomial over two elements.
GENERATOR = 0b110001110101
BLOCK = 23
CHECK_BITS = 11


def _remainder(value: int) -> int:
    for bit in range(BLOCK - 1, CHECK_BITS - 1, -1):
        if value >> bit & 1:
            value ^= GENERATOR << (bit - CHECK_BITS)
    return value


def _code_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of every byte at each of three places; the error behind each remainder."""
    remainders = np.array([[_remainder(byte << 8 * place & (1 << BLOCK) - 1) for byte in range(256)]
                           for place in range(3)])
    errors = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    for flips in range(4):
        for bits in combinations(range(BLOCK), flips):
            error = sum(1 << bit for bit in bits)
            errors[_remainder(error)] = error
    return remainders, errors


REMAINDERS, ERRORS = _code_tables()


def nearest_word(block: np.ndarray) -> np.ndarray:
    """The number (12 bits) of the one code word within three bits of each 23-bit string."""
    rest = REMAINDERS[0][block & 255] ^ REMAINDERS[1][block >> 8 & 255] ^ REMAINDERS[2][block >> 16]
    return (block ^ ERRORS[rest]) >> CHECK_BITS


def anchors(prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor that a fingerprint is copied to.

    Of ``max_bits`` differences at most two thirds lie in the closest two of three
    blocks; half of those, rounded up, is how far from a fingerprint anchors are taken.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("anchors cover fingerprints that differ in at most four bits")
    reach = -(-(2 * max_bits // 3) // 2)
    blocks = [(prints >> np.uint64(BLOCK * i)).astype(np.int64) & (1 << BLOCK) - 1 for i in range(3)]
    flips = np.array([0] + [1 << bit for bit in range(BLOCK)] * reach, dtype=np.int64)
    near = [nearest_word(block[:, None] ^ flips) for block in blocks]
    rows, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(3), 2)):
        both = np.concatenate([near[i] << 12 | near[j][:, :1], near[i][:, :1] << 12 | near[j]], axis=1)
        both.sort(axis=1)
        new = np.ones(both.shape, dtype=bool)
        new[:, 1:] = both[:, 1:] != both[:, :-1]
        rows.append(np.nonzero(new)[0])
        keys.append(both[new] | pair << 24)
    return np.concatenate(rows), np.concatenate(keys)


def close_pairs(anchor: np.ndarray, prints: np.ndarray, max_bits: int,
                small: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows, sorted by anchor, that link all close fingerprints at an anchor.

    Small groups are compared pair by pair.  In a large group each row reached takes all
    rows close to it that were not reached before, so a dense group is used up after
    few comparisons.  The pairs join the same sets as all close pairs would.
    """
    starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    sizes = np.diff(np.append(starts, len(anchor)))
    size = np.repeat(sizes, sizes)
    left, right = [], []
    rows = np.flatnonzero((size > 1) & (size <= small))
    for step in range(1, small):
        rows = rows[rows + step < len(anchor)]
        rows = rows[anchor[rows] == anchor[rows + step]]
        if not len(rows):
            break
        close = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits]
        left.append(close)
        right.append(close + step)
    for start, count in zip(starts[sizes > small], sizes[sizes > small]):
        rest = np.arange(start, start + count)
        while len(rest):
            queue, rest = [rest[0]], rest[1:]
            while queue and len(rest):
                row = queue.pop()
                close = np.bitwise_count(prints[rest] ^ prints[row]) <= max_bits
                left.append(np.full(int(close.sum()), row))
                right.append(rest[close])
                queue += rest[close].tolist()
                rest = rest[~close]
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document; the 64 bits are held in a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint((text.as_py() or "").encode(), shingle_words)
                             for text in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return (docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
            .mapInArrow(hashed, "doc_id long, fingerprint long"))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, hub): rows that share a hub are joined by chains of close fingerprints."""

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy()
            for at in range(0, len(own), 1 << 14):
                part = own[at:at + (1 << 14)]
                rows, keys = anchors(part.view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])],
                                                 names=["anchor", "fingerprint"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
        for batch in chain(batches, [None]):
            if batch is None:
                whole, held = held, None
            else:
                anchor = np.concatenate((held[0], batch.column("anchor").to_numpy()))
                own = np.concatenate((held[1], batch.column("fingerprint").to_numpy()))
                cut = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
                whole, held = (anchor[:cut], own[:cut]), (anchor[cut:], own[cut:])
            if len(whole[0]):
                values, index = np.unique(whole[1], return_inverse=True)
                left, right = close_pairs(whole[0], whole[1].view(np.uint64), max_bits)
                sets = Forest(len(values))
                sets.join_pairs(index[left], index[right])
                items, roots = sets.links()
                yield pa.RecordBatch.from_arrays([pa.array(values[items]), pa.array(values[roots])],
                                                 names=["fingerprint", "hub"])

    copies = prints.select("fingerprint").mapInArrow(copied, "anchor long, fingerprint long")
    return (copies.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compared, "fingerprint long, hub long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``max_bits`` (at most four) bits are
    linked; ``component_id`` is the smallest id reachable by links.  Equal fingerprints
    are compared once, whatever the number of documents.  A null or empty text has
    fingerprint zero, which links like any other.  Rows without ``doc_id`` are left out;
    repeated rows come back each.  Other columns are ignored.
    """
    work_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(distinct, max_bits), "fingerprint", "hub")
    named = distinct.join(groups, "fingerprint")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = named.join(smallest, "component").select("fingerprint", "component_id")
    alone = distinct.join(groups, "fingerprint", "left_anti").withColumnRenamed("first_id", "component_id")
    return (prints.join(linked.unionByName(alone), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
