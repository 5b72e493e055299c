"""Toxic documents and the sentences that make them so.

Only documents are labelled, but a document is toxic because of single sentences.  Each
sentence gets a probability of its own, and a document is toxic unless all of its
sentences are harmless (noisy-or).  Training on document labels through that formula
teaches the sentence model which sentences to blame.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.learning import FollowTheLeader, fit_in_one_task, is_held_out, sample, sigmoid
from reelhouse.llm.text import CHUNK_BYTES, Chunk, chunks, mix, words

THRESHOLD = 0.3

# Everything in ASCII but letters, digits and the apostrophe parts words.
BETWEEN = np.array([byte < 128 and not (chr(byte).isalnum() or chr(byte) == "'") for byte in range(256)])
SENTENCE_ENDS = np.zeros(256, dtype=bool)
SENTENCE_ENDS[[ord(mark) for mark in ".!?\n"]] = True


def sentence_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(feature hashes, their sentence), then (text, first byte) of every sentence.

    Features are lower-case words and their first four and six bytes, which also cover
    inflected and compound words.  Every text has one sentence at least.
    """
    found = words(chunk, BETWEEN)
    text = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(found.first))
    ended = np.concatenate(([0], np.cumsum(SENTENCE_ENDS[chunk.data])))[found.starts]
    new = np.concatenate(([True], (ended[1:] != ended[:-1]) | (text[1:] != text[:-1])))[:len(text)]
    sentence = np.cumsum(new) - 1
    prefix = found.hashes
    hashes, of = [prefix], [sentence]
    # Short pieces are read as numbers, longest first.
    padded = np.concatenate((chunk.data, np.zeros(8, dtype=np.uint8)))
    for length in (4, 6):
        long = np.flatnonzero(found.ends - found.starts > length)
        number = np.zeros(len(long), dtype=np.uint64)
        for i in range(length):
            number = number << np.uint64(8) | padded[found.starts[long] + i]
        hashes.append(mix(number | np.uint64(length << 56)))
        of.append(sentence[long])
    wordless = np.flatnonzero(np.diff(found.first) == 0)
    texts = np.concatenate((text[new], wordless))
    return (np.concatenate(hashes), np.concatenate(of), texts,
            np.concatenate((found.starts[new], chunk.offsets[wordless])) - chunk.offsets[texts])


def noisy_or(chance: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The probability that at least one sentence of a text is toxic."""
    return -np.expm1(np.bincount(text, np.log1p(-np.minimum(chance, 1 - 1e-12)), minlength=texts))


def sentence_chances(batches: Iterator[pa.RecordBatch], made: dict[str, np.ndarray] | None,
                     part_bytes: int = CHUNK_BYTES
                     ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with the (text, first byte, probability) of all their sentences; 0 without a model.

    A long text is read in parts that end between sentences, and comes back as one row.
    """
    model = made or {"features": np.zeros(0, np.uint64), "weights": np.zeros(0), "bias": [-np.inf]}
    # Few features have a weight; a table of their first bits rules out nearly all others.
    listed = np.zeros(1 << 20, dtype=bool)
    listed[model["features"] >> np.uint64(44)] = True
    held, seen = [], 0
    for chunk in chunks(batches, max_bytes=part_bytes, lower=True, cut=SENTENCE_ENDS):
        hashes, of, text, start = sentence_features(chunk)
        maybe = np.flatnonzero(listed[hashes >> np.uint64(44)])
        place = np.searchsorted(model["features"], hashes[maybe])
        place = np.minimum(place, max(0, len(model["features"]) - 1))
        hit = model["features"][place] == hashes[maybe] if len(maybe) else np.zeros(0, dtype=bool)
        chance = sigmoid(model["bias"][0] + np.bincount(of[maybe[hit]], model["weights"][place[hit]],
                                                        minlength=len(text))) * bool(made)
        if held or chunk.more:
            held.append((len(hashes) > 0, text, start + seen, chance))
            seen += len(chunk.data)
            if chunk.more:
                continue
            # A part without words is no sentence, unless the whole text has none.
            worded = [part[1:] for part in held if part[0]] or [held[0][1:]]
            text, start, chance = (np.concatenate(values) for values in zip(*worded))
            held, seen = [], 0
        yield chunk.rows, text, start, chance


def train(batches: list[pa.RecordBatch], rounds: int = 6, batch: int = 16) -> dict[str, np.ndarray]:
    """Feature hashes with their weights, and the bias, from labelled texts."""
    kept, label = [], []
    for chunk in chunks(batches, max_rows=batch, lower=True):
        hashes, of, text, _ = sentence_features(chunk)
        kept.append((hashes, of.astype(np.int32), text))
        label.append(np.array(chunk.rows.column("label").to_pylist(), dtype=float))
    # A feature of one or two chunks of texts says little about others.
    each = [np.unique(hashes) for hashes, _, _ in kept]
    seen, count = np.unique(np.concatenate([np.zeros(1, np.uint64), *each]), return_counts=True)
    seen = seen[count > 2] if (count > 2).any() else seen[:1]
    for i, (hashes, of, text) in enumerate(kept):
        at = np.minimum(np.searchsorted(seen, hashes), len(seen) - 1)
        known = seen[at] == hashes
        kept[i] = at[known], of[known], text
    model, bias = FollowTheLeader((len(seen),), rate=0.5, l1=0.3, l2=0.01), FollowTheLeader((1,), rate=0.1)
    start, draw = -5.0, np.random.Generator(np.random.PCG64(12))
    for _ in range(rounds):
        for i in draw.permutation(len(kept)):
            at, of, text = kept[i]
            chance = sigmoid(start + bias.weights[0] + np.bincount(of, model.weights[at], minlength=len(text)))
            whole = np.clip(noisy_or(chance, text, len(label[i])), 1e-9, 1)
            blame = np.where(label[i] > 0, -(1 - whole) / whole, 1.0)[text] * chance
            used, place = np.unique(at, return_inverse=True)
            model.step(np.bincount(place, blame[of], minlength=len(used)), used)
            bias.step(np.array([blame.sum()]))
    used = np.flatnonzero(model.weights)
    return {"features": seen[used], "weights": model.weights[used], "bias": start + bias.weights}


def score(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000,
          threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted, offending) of every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); at most ``sample_rows`` of them, outside the
    held-out quarter, are learned from.  ``offending`` holds ``start`` (byte in the lower-case
    text) and ``score`` of every sentence that reaches the threshold alone.  A null or empty
    text has one empty sentence.  Without labels every score is 0.  Rows without
    ``doc_id`` are left out; repeated rows come back each.  Other columns are ignored.
    """
    rows = docs.where(F.col("doc_id").isNotNull())
    made = fit_in_one_task(sample(rows, labels.select("doc_id", F.col("toxic").cast("int").alias("label")),
                                  sample_rows), train)
    model = docs.sparkSession.sparkContext.broadcast(made)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text, start, chance in sentence_chances(batches, model.value):
            whole = noisy_or(chance, text, part.num_rows)
            bad = np.flatnonzero(chance >= threshold)
            bad = bad[np.lexsort((start[bad], text[bad]))]
            ends = np.searchsorted(text[bad], np.arange(part.num_rows + 1))
            sentences = pa.StructArray.from_arrays([pa.array(start[bad]), pa.array(chance[bad])],
                                                   names=["start", "score"])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(whole),
                 pa.array((whole >= threshold).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), sentences)],
                names=["doc_id", "held_out", "score", "predicted", "offending"])

    return (rows.select("doc_id", is_held_out().alias("held_out"), "text")
            .mapInArrow(predict, "doc_id long, held_out boolean, score double, predicted int, "
                                 "offending array<struct<start: long, score: double>>"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score and the offending sentences of every document."""
    return score(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
