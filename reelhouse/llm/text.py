"""Texts as flat NumPy arrays: bytes, words and rolling hashes of whole batches.

Arrow hands a Spark task its strings as one byte buffer with row offsets.  The
helpers here work on that buffer directly, so a word or a byte costs a few array
operations and no Python object.  A batch is cut into chunks of a few megabytes.  A
longer text is several chunks where the caller names the bytes at which it may be cut.
Otherwise it is a chunk of its own, which needs memory in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

U64 = np.uint64
# Odd multipliers of the polynomial hashes modulo 2^64 and their inverses.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F

# The white space that separates words: blank, tab, line feed, vertical tab,
# form feed and carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Every byte value gets its own 64-bit number, from a fixed seed.
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=U64)


@dataclass
class Chunk:
    """Rows of one batch with their texts as one byte array.

    ``offsets`` has one entry more than there are rows: text ``i`` is
    ``data[offsets[i]:offsets[i + 1]]``.  A null text is empty.  ``more`` says that the
    chunk is a part of one long text that goes on in the next chunk.
    """

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray
    more: bool = False

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES, max_rows: int = 1 << 20, lower: bool = False,
           cut: np.ndarray | None = None) -> Iterator[Chunk]:
    """Cut batches into chunks of about ``max_bytes`` of text.

    A chunk holds whole texts.  If ``cut`` marks byte values, a text longer than
    ``max_bytes`` is cut before such bytes into chunks of its own.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        texts = pc.utf8_lower(texts) if lower else texts
        _, ends, data = texts.buffers()
        if len(texts) == 0:
            continue
        offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(texts), first + max_rows)
            if cut is not None and offsets[first + 1] - offsets[first] > max_bytes:
                yield from _parts(batch.slice(first, 1), raw[offsets[first]:offsets[first + 1]], max_bytes, cut)
                first += 1
                continue
            yield Chunk(batch.slice(first, last - first), raw[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last


def _parts(row: pa.RecordBatch, data: np.ndarray, max_bytes: int, cut: np.ndarray) -> Iterator[Chunk]:
    """One long text in chunks of ``max_bytes``, longer only where no byte allows a cut."""
    start, seen = 0, max_bytes
    while seen < len(data):
        places = np.flatnonzero(cut[data[max(start + 1, seen - max_bytes):seen]])
        if len(places):
            end = max(start + 1, seen - max_bytes) + int(places[-1])
            yield Chunk(row, data[start:end], np.array([0, end - start]), True)
            start, seen = end, end
        seen += max_bytes
    yield Chunk(row, data[start:], np.array([0, len(data) - start]))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, CHUNK_BYTES + 1), base, dtype=U64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if count <= 2 * CHUNK_BYTES:
            _powers[base] = known
    return known[:count]


def inverse(base: int) -> int:
    """The number that undoes a multiplication by ``base`` modulo 2^64."""
    return pow(base, -1, 1 << 64)


def prefix_hashes(values: np.ndarray, base: int) -> np.ndarray:
    """Running polynomial sums, from which ``span_hashes`` reads any span."""
    out = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * powers(base, len(values)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The hash of each span of values; equal spans have equal hashes anywhere."""
    shift = powers(inverse(base), len(prefix))
    return mix((prefix[ends] - prefix[starts]) * shift[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a one-to-one mapping)."""
    values = values ^ (values >> U64(33))
    values = values * U64(0xFF51AFD7ED558CCD)
    values ^= values >> U64(33)
    values *= U64(0xC4CEB9FE1A85EC53)
    values ^= values >> U64(33)
    return values


@dataclass
class Words:
    """All words of a chunk: byte spans, hashes and each text's first word.

    Words ``first[i]`` to ``first[i + 1]`` belong to text ``i``.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def word_spans(chunk: Chunk, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a chunk start and end; ``between`` marks the bytes that part them."""
    data = chunk.data
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[chunk.offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def words(chunk: Chunk, between: np.ndarray = SPACES) -> Words:
    """Find and hash the words of every text of a chunk."""
    starts, ends = word_spans(chunk, between)
    hashes = span_hashes(prefix_hashes(BYTE_VALUES[chunk.data], BYTE_BASE), starts, ends, BYTE_BASE)
    return Words(starts, ends, hashes, np.searchsorted(starts, chunk.offsets))
