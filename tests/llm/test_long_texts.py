"""A text read in many small parts gives what the whole text gives."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reelhouse.llm.language import BUCKETS, gram_counts
from reelhouse.llm.quality import text_features, word_features
from reelhouse.llm.simhash import fingerprint
from reelhouse.llm.text import BYTE_BASE, BYTE_VALUES, chunks, mix
from reelhouse.llm.toxicity import BETWEEN, noisy_or, sentence_chances, train
from tests.llm.rows import odd_texts, prose

TEXTS = [text for text in odd_texts() if text is not None and len(text) < 10_000] + [
    "again again again " * 40, prose(1, 300).replace(" ", "。"), "ΟΔΟΣ ΣΟΦΟΣ. " * 50, " . ! " * 60]


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("size", [1, 7, 100, 1 << 20])
def test_fingerprints(size):
    for text in TEXTS:
        assert fingerprint(text.encode(), piece_bytes=size) == plain_fingerprint(text), text[:60]


def plain_gram_counts(text: str) -> Counter:
    codes = [ord(c) if c.isalpha() else 32 for c in f" {text.lower()} "]
    grams = [g for a, b, c in zip(codes, codes[1:], codes[2:]) if b != 32 for g in (b, a | b << 21 | c << 42)]
    return Counter((mix(np.array(grams, dtype=np.uint64)) >> np.uint64(64 - 13)).tolist())


@pytest.mark.parametrize("size", [1, 50, 1 << 20])
def test_language_counts(size):
    for text, row in zip(TEXTS, gram_counts(TEXTS, size)):
        want = plain_gram_counts(text)
        assert row.tolist() == [want[bucket] for bucket in range(BUCKETS)], text[:60]


@pytest.mark.parametrize("size", [1, 50])
def test_quality_features(size):
    for text in TEXTS:
        (chunk,) = chunks([pa.RecordBatch.from_pydict({"text": [text]})])
        assert (text_features(chunk, size) == text_features(chunk)).all(), text[:60]
        assert all((a == b).all() for a, b in zip(word_features(chunk, size), word_features(chunk))), text[:60]


def mixed(value: int) -> int:
    return int(mix(np.array([value % 2**64], dtype=np.uint64))[0])


def plain_toxicity(text: str, weights: dict[int, float], bias: float) -> float:
    """One minus the product of all sentences' probabilities of being harmless."""
    harmless, spoken = 1.0, False
    for sentence in re.split(rb"[.!?\n]", text.lower().encode()):
        said = "".join(chr(b) if not BETWEEN[b] else " " for b in sentence).split(" ")
        features = []
        for word in (w.encode("latin-1") for w in said if w):
            features.append(mixed(sum(int(BYTE_VALUES[b]) * pow(BYTE_BASE, i, 2**64) for i, b in enumerate(word))))
            features += [mixed(int.from_bytes(word[:n], "big") | n << 56) for n in (4, 6) if len(word) > n]
        if features:
            harmless *= 1 - 1 / (1 + math.exp(-bias - sum(weights.get(f, 0) for f in features)))
            spoken = True
    return 1 - harmless if spoken else 1 / (1 + math.exp(-bias))


def test_toxicity():
    # A made-up insult in every third text.
    texts = [f"{prose(i, 9)}. {'You grumblewort!' if i % 3 == 0 else 'Well.'} {prose(i + 500, 9)}?" for i in range(300)]
    model = train([pa.RecordBatch.from_pydict({"text": texts, "label": [int(i % 3 == 0) for i in range(300)]})])
    asked = TEXTS + texts[::30] + ["\n".join(texts[1:9])]
    weights = dict(zip(model["features"].tolist(), model["weights"].tolist()))
    want = [plain_toxicity(text, weights, model["bias"][0]) for text in asked]
    assert max(want) > 0.5 > min(want)
    found = []
    for size in (1, 60, 1 << 20):
        scores, places = [], []
        for rows, text, start, chance in sentence_chances([pa.RecordBatch.from_pydict({"text": asked})], model, size):
            scores += noisy_or(chance, text, rows.num_rows).tolist()
            places += sorted(start[chance > 0.5].tolist())
        assert np.allclose(scores, want, atol=1e-6)
        found.append(sorted(places))
    assert found[0] == found[1] == found[2] and found[0]
