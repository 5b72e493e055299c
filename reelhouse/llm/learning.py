"""What the text classifiers share: held-out rows, bounded samples and an optimiser.

A model is fitted by one task on a sample whose number of rows is a parameter; all
other rows are only scored.  A fitted model is a few arrays, sent as bytes.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by a checksum of the id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents outside the held-out quarter.

    ``labels`` has ``doc_id`` and ``label``.  The rows are those with the smallest hashes
    of their ids, so that a rerun takes the same ones.  The chosen ids are at most
    ``rows`` and are broadcast; the texts stay where they are read.
    """
    chosen = (labels.where(F.col("label").isNotNull() & ~is_held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def fit_in_one_task(rows: DataFrame, fit: Callable[[list[pa.RecordBatch]], dict[str, np.ndarray]]
                    ) -> dict[str, np.ndarray] | None:
    """Fit a model on a bounded sample; None if the sample is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            out = io.BytesIO()
            np.savez(out, **fit(held))
            yield pa.RecordBatch.from_arrays([pa.array([out.getvalue()], pa.binary())], names=["model"])

    made = rows.repartition(1).sortWithinPartitions("doc_id", "label").mapInArrow(run, "model binary").first()
    return dict(np.load(io.BytesIO(made["model"]))) if made else None


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


class FollowTheLeader:
    """Follow-the-regularised-leader with elastic-net penalties, one rate per weight."""

    def __init__(self, shape: tuple[int, ...], rate: float = 0.5, l1: float = 0.0, l2: float = 0.0):
        self.pull, self.squares = np.zeros(shape), np.zeros(shape)
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.weights = np.zeros(shape)

    def step(self, gradient: np.ndarray, at=slice(None)) -> None:
        """Add a gradient, of all weights or of those that ``at`` picks."""
        before = self.squares[at]
        after = before + gradient * gradient
        self.pull[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * self.weights[at]
        self.squares[at] = after
        pull = self.pull[at]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0)
        self.weights[at] = -shrunk / ((1 + np.sqrt(after)) / self.rate + self.l2)
