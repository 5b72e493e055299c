"""Document quality as an ordered grade.

Ratings are graded: unusable (0), usable with reservations (1) and good (2).  One weighted sum of
hashed text features, the shapes of its letters and its words, is compared with two fixed, ordered
thresholds (cumulative-link regression), so all grades share what they say about the text.  The
model gives an expected grade and the probability of reaching a grade, by which documents
are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.learning import FollowTheLeader, fit_in_one_task, is_held_out, sample, sigmoid
from reelhouse.llm.text import CHUNK_BYTES, SPACES, Chunk, chunks, mix, words
from reelhouse.llm.toxicity import BETWEEN

BUCKETS = 1 << 11
WORD_BITS = 16
GRADES = 3
ROWS = 512

# The shape of a text: small letters and bytes of other scripts, capitals and digits
# are each one sign; all other bytes stand for themselves.
SHAPES = np.array([ord("a") if byte >= 128 or chr(byte).islower() else ord("A") if chr(byte).isupper()
                   else ord("0") if chr(byte).isdigit() else byte for byte in range(256)], dtype=np.uint64)


def parts(chunk: Chunk, part_bytes: int, between: np.ndarray, lower: bool = False) -> Iterator[Chunk]:
    """The texts of a chunk; a single long one in parts that end between words."""
    return chunks([chunk.rows], max_bytes=part_bytes if chunk.rows.num_rows == 1 else 1 << 62, lower=lower, cut=between)


def text_features(chunk: Chunk, part_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Hashed shares of letter shapes and of words said again, one row for each text.

    Features are groups of three shapes, and words in their text's order that equal the
    word before.  Shares are taken as square roots, so each kind has length one at most.
    """
    rows = chunk.rows.num_rows
    out, count, again = np.zeros((rows, BUCKETS), dtype=np.int64), np.zeros(rows), np.zeros(rows)
    # A part of a long text begins with the last two bytes and the last word of the part before.
    tail, last = np.zeros(0, dtype=np.uint8), np.zeros(0, dtype=np.uint64)
    for part in parts(chunk, part_bytes, SPACES):
        data = np.concatenate((tail, part.data))
        text = np.concatenate((np.zeros(len(tail), dtype=np.int64), np.repeat(np.arange(rows), np.diff(part.offsets))))
        shape = SHAPES[data]
        inside = np.flatnonzero(text[2:] == text[:-2]) if len(data) > 2 else np.zeros(0, dtype=np.int64)
        three = shape[inside] | shape[inside + 1] << np.uint64(8) | shape[inside + 2] << np.uint64(16)
        bucket = (mix(three) >> np.uint64(64 - 11)).astype(np.int64)
        out += np.bincount(text[inside] * BUCKETS + bucket, minlength=rows * BUCKETS).reshape(rows, BUCKETS)
        found = words(part)
        hashes = np.concatenate((last, found.hashes))
        of = np.concatenate((np.zeros(len(last), dtype=np.int64), np.repeat(np.arange(rows), np.diff(found.first))))
        same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1]))
        again += np.bincount(of[same], minlength=rows)
        count += np.diff(found.first)
        tail, last = data[-2:], hashes[-1:]
    out = np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1)).astype(np.float32)
    return np.column_stack([out, np.sqrt(again / np.maximum(count, 1)), np.ones(rows)]).astype(np.float32)


def word_features(chunk: Chunk, part_bytes: int = CHUNK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each text's different lower-case words, text by text, and their number per text."""
    both = np.zeros(0, dtype=np.int64)
    for part in parts(chunk, part_bytes, BETWEEN, lower=True):
        found = words(part, BETWEEN)
        of = np.repeat(np.arange(part.rows.num_rows), np.diff(found.first))
        bucket = (mix(found.hashes) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        both = np.union1d(both, of << WORD_BITS | bucket)
    return ((both & (1 << WORD_BITS) - 1).astype(np.int32),
            np.bincount(both >> WORD_BITS, minlength=len(chunk.offsets) - 1))


def word_scores(buckets: np.ndarray, count: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of each text's words, taken as a vector of length one."""
    of = np.repeat(np.arange(len(count)), count)
    return np.bincount(of, weights[buckets], minlength=len(count)) / np.sqrt(np.maximum(count, 1))


def tails(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The probability of reaching grade 1 and grade 2 for every score.

    ``thresholds`` holds the first one and the logarithm of the distance to the second, so they stay in order.
    """
    above = score - thresholds[0]
    return np.column_stack([sigmoid(above), sigmoid(above - np.exp(thresholds[1]))])


def chances(chunk: Chunk, model: dict[str, np.ndarray]) -> np.ndarray:
    """The probability of reaching grade 1 and grade 2 for every text."""
    score = text_features(chunk) @ model["weights"] + word_scores(*word_features(chunk), model["words"])
    return tails(score, model["thresholds"])


def train(batches: list[pa.RecordBatch], rounds: int = 20, batch: int = 64) -> dict[str, np.ndarray]:
    """Weights of shapes and words, and the thresholds, from graded texts."""
    x, grade, said = [], [], []
    for chunk in chunks(batches, max_rows=ROWS):
        x.append(text_features(chunk))
        buckets, count = word_features(chunk)
        said += np.split(buckets, np.cumsum(count)[:-1])
        grade += chunk.rows.column("label").to_pylist()
    x, grade = np.concatenate(x), np.array(grade)
    weights = FollowTheLeader((x.shape[1],), rate=1.0, l2=0.01)
    # Most words say nothing about the grade; the penalty leaves them without a weight.
    words_score = FollowTheLeader((1 << WORD_BITS,), rate=0.5, l1=0.6, l2=0.01)
    thresholds = FollowTheLeader((GRADES - 1,), rate=0.2)
    draw = np.random.Generator(np.random.PCG64(13))
    for _ in range(rounds):
        for at in np.array_split(draw.permutation(len(x)), max(1, len(x) // batch)):
            buckets, count = np.concatenate([said[i] for i in at]), np.array([len(said[i]) for i in at])
            score = x[at] @ weights.weights + word_scores(buckets, count, words_score.weights)
            reached = np.column_stack([np.ones(len(at)), tails(score, thresholds.weights), np.zeros(len(at))])
            rows = np.arange(len(at))
            upper, lower = reached[rows, grade[at]], reached[rows, grade[at] + 1]
            chance = np.maximum(upper - lower, 1e-9)
            slope_up, slope_down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
            by_score = slope_down - slope_up
            by_distance = np.exp(thresholds.weights[1]) * (
                np.where(grade[at] == 2, slope_up, 0) - np.where(grade[at] == 1, slope_down, 0))
            weights.step(x[at].T @ by_score)
            used, place = np.unique(buckets, return_inverse=True)
            each = np.repeat(by_score / np.sqrt(np.maximum(count, 1)), count)
            words_score.step(np.bincount(place, each, minlength=len(used)), used)
            thresholds.step(np.array([-by_score.sum(), by_distance.sum()]))
    return {"weights": weights.weights, "words": words_score.weights, "thresholds": thresholds.weights}


def ratings(labels: DataFrame) -> DataFrame:
    """(doc_id, label): grades from the judgements ``quality`` and ``toxic`` (0 or 1 each)."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("label"))


def grade_documents(docs: DataFrame, graded: DataFrame, sample_rows: int = 8000,
                    least: float = 0.5) -> DataFrame:
    """(doc_id, held_out, expected_grade, usable, selected) of every document.

    ``graded`` has ``doc_id`` and ``label``, a grade from 0 to 2; at most ``sample_rows`` of them,
    outside the held-out quarter, are learned from.  ``usable`` is the probability of grade
    1 or more, and a document is selected if it reaches ``least``.  A null text is graded as
    an empty one.  Without ratings every document is selected, with null grades.  Rows
    without ``doc_id`` are left out; repeated rows come back each.  Other columns are ignored.
    """
    rows = docs.where(F.col("doc_id").isNotNull())
    made = fit_in_one_task(sample(rows, graded, sample_rows), train)
    scored = rows.select("doc_id", is_held_out().alias("held_out"), "text")
    if made is None:
        nothing = F.lit(None).cast("double")
        return scored.select("doc_id", "held_out", nothing.alias("expected_grade"), nothing.alias("usable"),
                             F.lit(True).alias("selected"))
    model = docs.sparkSession.sparkContext.broadcast(made)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, max_rows=ROWS):
            reached = chances(chunk, model.value)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column("doc_id"), chunk.rows.column("held_out"), pa.array(reached.sum(axis=1)),
                 pa.array(reached[:, 0]), pa.array(reached[:, 0] >= least)],
                names=["doc_id", "held_out", "expected_grade", "usable", "selected"])

    return scored.mapInArrow(predict, "doc_id long, held_out boolean, expected_grade double, usable double, "
                                      "selected boolean")


def usable_documents(docs: DataFrame, graded: DataFrame, sample_rows: int = 8000,
                     least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``grade_documents`` selects, with all their columns.

    Rows are judged where they are read, without a shuffle; those without ``doc_id`` too.
    """
    made = fit_in_one_task(sample(docs, graded, sample_rows), train)
    if made is None:
        return docs
    model = docs.sparkSession.sparkContext.broadcast(made)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, max_rows=ROWS):
            reached = chances(chunk, model.value)
            yield chunk.rows.filter(pa.array(reached[:, 0] >= least))

    return docs.mapInArrow(select, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The expected grade of every document, and whether it is good enough to train on."""
    return grade_documents(spark.read.parquet(f"{root}/documents.parquet"),
                           ratings(spark.read.parquet(f"{root}/labels.parquet")))
