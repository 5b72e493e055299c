"""Quality scores equal those of a plain scorer that reads one text in one loop."""

import math
import re

import numpy as np
import pyarrow as pa

from reelhouse.llm.quality import BUCKETS, SHAPES, WORD_BITS, chances, train
from reelhouse.llm.text import BYTE_BASE, BYTE_VALUES, chunks, mix
from reelhouse.llm.toxicity import BETWEEN
from tests.llm.rows import odd_texts, prose


def mixed(value: int) -> int:
    return int(mix(np.array([value % 2**64], dtype=np.uint64))[0])


def plain_chances(text: str, model: dict) -> tuple[float, float]:
    data, counts = text.encode(), {}
    for a, b, c in zip(data, data[1:], data[2:]):
        bucket = mixed(int(SHAPES[a]) | int(SHAPES[b]) << 8 | int(SHAPES[c]) << 16) >> 53
        counts[bucket] = counts.get(bucket, 0) + 1
    score = sum(math.sqrt(n / max(1, len(data) - 2)) * model["weights"][bucket] for bucket, n in counts.items())
    words = re.findall(rb"[^\x20\x09-\x0D]+", data)
    again = sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words))
    score += math.sqrt(again) * model["weights"][BUCKETS] + model["weights"][BUCKETS + 1]
    said = set()
    for word in "".join(chr(b) if not BETWEEN[b] else " " for b in text.lower().encode()).split(" "):
        if word:
            value = sum(int(BYTE_VALUES[ord(b)]) * pow(BYTE_BASE, i, 2**64) for i, b in enumerate(word))
            said.add(mixed(mixed(value)) >> (64 - WORD_BITS))  # a word's hash is mixed, and its bucket once more
    score += sum(model["words"][bucket] for bucket in said) / math.sqrt(max(1, len(said)))
    first, second = model["thresholds"][0], model["thresholds"][0] + math.exp(model["thresholds"][1])
    return 1 / (1 + math.exp(first - score)), 1 / (1 + math.exp(second - score))


def test_scores_match_plain_scorer():
    good = [prose(i, 40).capitalize() + (" Grumblewort." if i % 4 == 0 else ".") for i in range(120)]
    texts = good + [prose(500 + i, 30).upper().replace(" ", "!! ") for i in range(60)]
    grades = [1 if i % 4 == 0 else 2 for i in range(120)] + [0] * 60
    model = train([pa.RecordBatch.from_pydict({"text": texts, "label": grades})], rounds=5)
    asked = [t for t in odd_texts() if t is not None and len(t) < 10_000] + texts[::15]
    found = np.concatenate([chances(c, model) for c in chunks([pa.RecordBatch.from_pydict({"text": asked})])])
    for text, got in zip(asked, found):
        assert np.allclose(got, plain_chances(text, model), atol=1e-4), text[:60]
