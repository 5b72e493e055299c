"""Pack tokenised documents into fixed-length training sequences.

Each task reads its documents in order and keeps a fixed number of open sequences.  A
document goes where it fits best; if it fits nowhere, the fullest sequence is closed
and a new one opened.  What is still open at the end of the tasks is merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.text import (
    BYTE_BASE, BYTE_VALUES, U64, Chunk, chunks, prefix_hashes, span_hashes, word_spans)
from reelhouse.session import new_run_dir

SEQUENCE = 4096
END_OF_TEXT = 2
# The tokenizer parts words at blanks and line feeds.
BETWEEN = np.isin(np.arange(256), [0x20, 0x0A])
SIGNS = np.isin(np.arange(256), list(b".,;:!?&%$#*)"))
PLAIN = np.array([bytes([i]).isalnum() for i in range(256)])
ODD = (np.arange(256) >= 128) | (np.arange(256) == ord("<"))
SMALL = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of texts, from a tokenizer that never joins two words.

    The tokenizer works word by word, in lower case, and parts letters from signs, so each
    distinct word is tokenised once, in small letters and without the signs that follow it.  Its ids are
    remembered under the 64-bit hash of the word, in one flat array, and whole texts are
    put together from there.  The memory is emptied when it holds ``most_words`` words or
    ``most_ids`` ids, however long the words are.
    """

    BAR = "|"

    def __init__(self, path: str, most_words: int = 1 << 21, most_ids: int = 1 << 24):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most_words, self.most_ids = most_words, most_ids
        self._forget()

    def _forget(self) -> None:
        # Hashes lie in the first free place from the one that their last bits name.
        self.places = 1 << (2 * self.most_words - 1).bit_length()
        self.hashes = np.zeros(self.places, dtype=U64)
        self.entries = np.zeros(self.places, dtype=np.int64)
        self.starts = np.zeros(1, dtype=np.int64)  # where each word's ids start, and their end
        self.ids = np.zeros(0, dtype="<u4")

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a chunk, and where each text's ids start and end."""
        data, starts, ends = _word_parts(chunk)
        first = np.searchsorted(starts, chunk.offsets)
        hashes = span_hashes(prefix_hashes(BYTE_VALUES[data], BYTE_BASE), starts, ends, BYTE_BASE)
        hashes[hashes == 0] = 1  # 0 marks a free place
        entries = self._find(hashes)
        new = np.flatnonzero(entries < 0)
        if len(new):
            unknown, at = np.unique(hashes[new], return_index=True)
            if len(self.starts) + len(unknown) > self.most_words or len(self.ids) > self.most_ids:
                self._forget()
                unknown, at = np.unique(hashes, return_index=True)
                new = np.arange(len(hashes))
            spans, raw = zip(starts[new[at]].tolist(), ends[new[at]].tolist()), data.tobytes()
            self._remember(unknown, self._tokens([raw[a:b].decode() for a, b in spans]))
            entries[new] = self._find(hashes[new])
        held = self.starts[entries]
        counts = self.starts[entries + 1] - held
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.repeat(held - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[first]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of every hash; -1 if it is new."""
        places = (hashes & U64(self.places - 1)).astype(np.int64)
        held = self.hashes[places]
        out = np.where(held == hashes, self.entries[places], -1)
        left = np.flatnonzero((held != hashes) & (held != 0))
        while len(left):
            places[left] = (places[left] + 1) & (self.places - 1)
            held = self.hashes[places[left]]
            same = held == hashes[left]
            out[left[same]] = self.entries[places[left[same]]]
            left = left[~same & (held != 0)]
        return out

    def _remember(self, hashes: np.ndarray, tokens: list[bytes]) -> None:
        """Store the ids of new words, whose hashes are all different."""
        if len(hashes) >= self.places // 2:  # one chunk with very many different words
            self.places = 1 << (4 * len(hashes)).bit_length()
            self.hashes, self.entries = np.zeros(self.places, dtype=U64), np.zeros(self.places, dtype=np.int64)
        ends = self.starts[-1] + np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens))) // 4
        entries = len(self.starts) - 1 + np.arange(len(hashes))
        self.starts = np.concatenate((self.starts, ends))
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(tokens), dtype="<u4")))
        places, left = (hashes & U64(self.places - 1)).astype(np.int64), np.arange(len(hashes))
        while len(left):
            free = left[self.hashes[places[left]] == 0]
            self.hashes[places[free]] = hashes[free]
            mine = self.hashes[places[left]] == hashes[left]
            self.entries[places[left[mine]]] = entries[left[mine]]
            left = left[~mine]
            places[left] = (places[left] + 1) & (self.places - 1)

    def _tokens(self, new: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit numbers."""
        # One call tokenises many words, parted by a sign of its own that none of them has.
        joined = [word for word in new if self.BAR not in word]
        ids = self._ids(f" {self.BAR} ".join([*joined, ""]))
        bars, raw = 4 * np.flatnonzero(ids == self._ids(self.BAR)[0]), ids.tobytes()
        parted = map(raw.__getitem__, map(slice, [0, *(bars + 4).tolist()], bars.tolist()))
        return [self._ids(word).tobytes() if self.BAR in word else next(parted) for word in new]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")


def _word_parts(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's bytes with A-Z in small letters, and the spans of words and of the signs that end them.

    Words stay as they are if they hold accents, which the tokenizer joins to letters before it
    makes those small, or the sign that starts special tokens.  Signs are parted only from
    a letter or digit of one byte, since others can have accents that depend on what follows.
    """
    starts, ends = word_spans(chunk, BETWEEN)
    odd = np.concatenate(([0], np.cumsum(ODD[chunk.data], dtype=np.int32)))
    kept = odd[ends] > odd[starts]
    edges = np.zeros(len(chunk.data) + 1, dtype=np.int8)
    edges[starts[kept]] += 1
    edges[ends[kept]] -= 1
    data = np.where(np.cumsum(edges[:-1], dtype=np.int8), chunk.data, SMALL[chunk.data])
    last = np.maximum.accumulate(np.where(SIGNS[data], 0, np.arange(len(data), dtype=np.int32)))[ends - 1]
    special = np.searchsorted(ends, np.flatnonzero(data == ord("<")), side="right")
    parted = (last >= starts) & (last < ends - 1) & PLAIN[data[last]]
    parted[special] = False
    starts_at, ends_at = np.zeros(len(data) + 1, dtype=bool), np.zeros(len(data) + 1, dtype=bool)
    starts_at[starts], ends_at[ends] = True, True
    starts_at[last[parted] + 1] = ends_at[last[parted] + 1] = True
    return data, np.flatnonzero(starts_at), np.flatnonzero(ends_at)


@cache
def tokenizer_of(path: str) -> WordTokenizer:
    """One tokenizer for each file in a worker process: tasks share what it remembers."""
    return WordTokenizer(path)


class OpenSequences:
    """A fixed number of open sequences; ``place`` returns those it closes."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.open: list[tuple[int, list]] = []  # tokens held, pieces

    def place(self, piece: tuple, tokens: int) -> list | None:
        if tokens == self.length:
            return [piece]
        fitting = [(held, i) for i, (held, _) in enumerate(self.open) if held + tokens <= self.length]
        closed = None
        if fitting:
            held, i = max(fitting)
            pieces = self.open[i][1]
            self.open[i] = (held + tokens, pieces)
            pieces.append(piece)
            if held + tokens == self.length:
                closed = self.open.pop(i)[1]
            return closed
        if len(self.open) == self.most:
            i = max(range(self.most), key=lambda i: self.open[i][0])
            closed = self.open.pop(i)[1]
        self.open.append((tokens, [piece]))
        return closed


def _table(pieces: Iterable[tuple], sequence: int) -> list[tuple]:
    """Pieces (doc, start, ids, doc_tokens) of one sequence with their offsets."""
    out, offset = [], 0
    for doc, start, ids, total in pieces:
        out.append((doc, start, ids, total, sequence, offset))
        offset += len(ids) // 4
    return out


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE,
         open_sequences: int = 64, merged_tasks: int = 32) -> DataFrame:
    """Pieces of documents with the sequence and the offset where each one lies.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``ids`` (the
    piece's token ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``
    and ``offset``.  A document longer than a sequence fills whole sequences first.
    Sequences left open by ``merged_tasks`` tasks are merged in one group of at most
    ``merged_tasks * open_sequences`` sequences, where documents are cut so that only
    its last sequence can stay short.

    ``tokenizer`` is the vocabulary file, by default ``word_bpe_49k.json`` in the folder
    that TOKENIZER_DIR names where the task runs.  A null or empty text is one end-of-text
    id.  Rows without ``doc_id`` are left out; repeated rows are packed each.  Other
    columns are ignored.
    """

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer_of(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        task = TaskContext.get().partitionId()
        space, sequence = OpenSequences(length, open_sequences), task << 32
        end, held = np.array([END_OF_TEXT], dtype="<u4"), []
        for chunk in chunks(batches, cut=BETWEEN):
            rows: list[tuple] = []
            tokens, ends = known.encode(chunk)
            if chunk.more:
                held.append(tokens)
                continue
            for i, doc in enumerate(chunk.rows.column("doc_id").to_pylist()):
                ids = np.concatenate([*held, tokens[ends[i]:ends[i + 1]], end]).tobytes()
                held = []
                for at in range(0, len(ids), 4 * length):
                    part = ids[at:at + 4 * length]
                    closed = space.place((doc, at // 4, part, len(ids) // 4), len(part) // 4)
                    if closed:
                        rows += _table(closed, sequence)
                        sequence += 1
            yield _batch(rows, False)
        rows = []
        for _, pieces in space.open:
            rows += _table(pieces, sequence)
            sequence += 1
        yield _batch(rows, True)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        group = int(rows["sequence_id"].iloc[0] >> 32) // merged_tasks
        out, sequence, filled = [], (1 << 62) + (group << 32), 0
        for r in rows.sort_values(["sequence_id", "offset"]).itertuples():
            at = 0
            while at < len(r.ids):
                part = r.ids[at:at + 4 * (length - filled)]
                out.append((r.doc_id, r.start + at // 4, part, r.doc_tokens, sequence, filled))
                at, filled = at + len(part), filled + len(part) // 4
                if filled == length:
                    sequence, filled = sequence + 1, 0
        return pd.DataFrame(out, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "packing")
    (docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
     .mapInArrow(pack_task, f"{PIECES}, open boolean")
     .write.option("compression", "zstd").parquet(path))
    packed = spark.read.schema(f"{PIECES}, open boolean").parquet(path)
    group = F.shiftright("sequence_id", 32) / merged_tasks
    merged = (packed.where("open").drop("open").groupBy(group.cast("long")).applyInPandas(merge, PIECES))
    return packed.where("not open").drop("open").unionByName(merged)


def _batch(rows: list[tuple], still_open: bool) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * 6
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    arrays = [pa.array(c, t) for c, t in zip(columns, types)] + [pa.array([still_open] * len(rows), pa.bool_())]
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "open"]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with their length and checksum in place of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of 4,096 tokens."""
    return piece_digests(pack(spark.read.parquet(f"{root}/documents.parquet")))
