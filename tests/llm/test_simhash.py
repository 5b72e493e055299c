import random

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm.simhash import anchors, close_pairs, fingerprint, near_duplicates
from tests.llm.rows import documents, empty, odd_texts, prose


def slow_fingerprint(spark, text):
    """Bit by bit, with Spark's own XXH64."""
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [r[0] % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string")
              .select(F.xxhash64("s")).collect()]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint(spark):
    for text in ("", "One", "a b c", "a B c d e f a b c d e", prose(1, 50)):
        assert fingerprint(text.encode()) == slow_fingerprint(spark, text)


def test_close_fingerprints_always_share_an_anchor():
    draw = random.Random(2)
    for bits in range(5):
        for _ in range(300):
            one = draw.getrandbits(64)
            other = one
            for bit in draw.sample(range(64), bits):
                other ^= 1 << bit
            rows, keys = anchors(np.array([one, other], dtype=np.uint64))
            assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_large_groups_link_as_small_ones_do():
    draw = np.random.Generator(np.random.PCG64(3))
    prints = np.uint64(1) << draw.integers(0, 64, 300, dtype=np.uint64)
    prints ^= np.uint64(1) << draw.integers(0, 64, 300, dtype=np.uint64)
    from reelhouse.llm.forest import Forest
    roots = []
    for small in (64, 1000):
        sets = Forest(300)
        sets.join_pairs(*close_pairs(np.zeros(300, dtype=np.int64), prints, 3, small))
        roots.append(sets.roots(np.arange(300)).tolist())
    assert roots[0] == roots[1]


def test_components_match_brute_force(spark):
    base = prose(9, 300).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 300, 12)]
    texts = odd_texts() + near + near[:3]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    prints = [fingerprint((t or "").encode()) for t in texts]
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4 and component[j] < component[i]:
                    component[i], changed = component[j], True
    assert [got[10 + i].component_id for i in range(len(texts))] == [10 + c for c in component]
    assert len(set(component[len(odd_texts()):])) < len(near)
    assert [got[10 + i].fingerprint % 2**64 for i in range(len(texts))] == prints


def test_empty_table(spark):
    assert near_duplicates(empty(spark)).collect() == []
