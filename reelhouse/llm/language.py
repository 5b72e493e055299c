"""Language identification by character n-grams.

Single letters and groups of three characters are counted, weighted by how few documents
hold them, and fed to a multinomial logistic regression.  It is trained by
follow-the-regularised-leader with elastic-net penalties, which leaves most weights zero.
A temperature fitted on rows kept back from training turns its scores into
probabilities that can be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.learning import FollowTheLeader, fit_in_one_task, is_held_out, sample
from reelhouse.llm.text import mix

BUCKETS = 1 << 13
UNKNOWN = "und"
BLOCK_CHARS, BLOCK_ROWS = 1 << 20, 128


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


# White space, digits, and commas and full stops of scripts without blanks.  No n-gram spans
# them, and whether a letter beside them is lower-cased one way or another doesn't depend on what follows.
CUT = re.compile(r"[\s\d、。，！？]")


def pieces(text: str, chars: int) -> Iterator[str]:
    """A text in pieces of ``chars`` characters, each going on to the next place where it can be cut."""
    start = 0
    while start < len(text):
        place = CUT.search(text, start + chars)
        end = place.start() if place else len(text)
        yield text[start:end]
        start = end


def gram_counts(texts: list[str], piece_chars: int = BLOCK_CHARS) -> np.ndarray:
    """How often each hashed n-gram occurs in each text; none without letters.

    A text of more than ``piece_chars`` characters is counted piece by piece.
    """
    if any(len(text) > piece_chars for text in texts):
        return np.stack([sum((_gram_counts([piece])[0] for piece in pieces(text, piece_chars)),
                             np.zeros(BUCKETS, dtype=np.int64)) for text in texts])
    return _gram_counts(texts)


def _gram_counts(texts: list[str]) -> np.ndarray:
    lowered = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), dtype=np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
    letter = letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    middle = np.flatnonzero(letter)
    three = codes[middle - 1] | codes[middle] << np.uint64(21) | codes[middle + 1] << np.uint64(42)
    shift = np.uint64(64 - 13)
    buckets = np.concatenate([mix(codes[middle]) >> shift, mix(three) >> shift]).astype(np.int64)
    rows = np.concatenate([row[middle]] * 2)
    return np.bincount(rows * BUCKETS + buckets, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a few rows and about a million characters, with their texts."""
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        first, size = 0, 0
        for i, text in enumerate(texts):
            if i > first and (size + len(text) > BLOCK_CHARS or i - first == BLOCK_ROWS):
                yield batch.slice(first, i - first), texts[first:i]
                first, size = i, 0
            size += len(text)
        if texts:
            yield batch.slice(first), texts[first:]


def features(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Damped counts times rarity, scaled to length one."""
    out = np.log1p(counts, dtype=np.float32) * rarity.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def train(counts: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, classes: int, rarity: np.ndarray,
          rounds: int = 4, batch: int = 32) -> tuple[np.ndarray, float]:
    """Weights and temperature from sparse (bucket, count) rows; every tenth row calibrates."""

    def dense(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), BUCKETS), dtype=np.float32)
        for i, row in enumerate(rows):
            out[i, counts[row][0]] = counts[row][1]
        return features(out, rarity)

    draw = np.random.Generator(np.random.PCG64(11))
    order = draw.permutation(len(label))
    kept_back, learned = (order[::10], np.delete(order, np.s_[::10])) if len(order) >= 50 else (order, order)
    model = FollowTheLeader((BUCKETS, classes), rate=1.0, l1=0.02, l2=0.1)
    for _ in range(rounds):
        for at in range(0, len(learned), batch):
            rows = learned[at:at + batch]
            x = dense(rows)
            error = softmax(x @ model.weights)
            error[np.arange(len(rows)), label[rows]] -= 1
            model.step(x.T @ error)
        learned = draw.permutation(learned)
    scores = np.concatenate([dense(kept_back[i:i + 256]) @ model.weights for i in range(0, len(kept_back), 256)])
    choices = np.geomspace(0.02, 10, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(kept_back)), label[kept_back]] + 1e-12).mean()
            for t in choices]
    return model.weights, float(choices[int(np.argmin(loss))])


def identify(docs: DataFrame, sample_rows: int = 8000) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document.

    The model learns from ``text`` and non-null ``lang`` of at most ``sample_rows`` documents
    outside the held-out quarter; document frequencies are counted over all documents
    outside it.  ``lang_pred`` is a language learned and ``score`` its calibrated
    probability.  A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is nothing to learn from.  Rows without ``doc_id`` are left out;
    repeated rows come back each.  Other columns are ignored.
    """
    rows = docs.where(F.col("doc_id").isNotNull())

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(BUCKETS, dtype=np.int64), 0
        for part, texts in blocks(batches):
            held += (gram_counts(texts) > 0).sum(axis=0)
            total += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.flatnonzero(held), -1)),
                                          pa.array(np.append(held[held > 0], total))], names=["bucket", "docs"])

    learnable = rows.where(F.col("lang").isNotNull() & ~is_held_out())
    frequency = (learnable.select("text").mapInArrow(count_documents, "bucket long, docs long")
                 .groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas())
    total = frequency.loc[frequency["bucket"] < 0, "docs"].sum()
    frequency = frequency[frequency["bucket"] >= 0]
    rarity = np.ones(BUCKETS) + np.log1p(total)
    rarity[frequency["bucket"]] = 1 + np.log((1 + total) / (1 + frequency["docs"]))

    def fit(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
        counts, label = [], []
        for part, texts in blocks(batches):
            for row in gram_counts(texts):
                at = np.flatnonzero(row)
                counts.append((at.astype(np.int16), row[at].astype(np.float32)))
            label += part.column("label").to_pylist()
        names, number = np.unique(label, return_inverse=True)
        weights, temperature = train(counts, number, len(names), rarity)
        return {"names": names, "weights": weights.astype(np.float32), "temperature": np.array(temperature)}

    labels = learnable.select("doc_id", F.col("lang").alias("label"))
    made = fit_in_one_task(sample(rows, labels, sample_rows), fit)
    model = docs.sparkSession.sparkContext.broadcast((made, rarity))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, rarity = model.value
        for part, texts in blocks(batches):
            name, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if made:
                counts = gram_counts(texts)
                known = counts.any(axis=1)
                chance = softmax(features(counts[known], rarity) @ made["weights"] / made["temperature"])
                if known.any():
                    name[known] = made["names"][chance.argmax(axis=1)]
                    score[known] = chance.max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(name, pa.string()), pa.array(score)],
                names=["doc_id", "held_out", "lang_pred", "score"])

    return (rows.select("doc_id", is_held_out().alias("held_out"), "text")
            .mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    return identify(spark.read.parquet(f"{root}/documents.parquet"))
