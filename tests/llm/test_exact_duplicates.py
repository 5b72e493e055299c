import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm.exact_duplicates import FuseFilter, duplicate_groups
from tests.llm.rows import documents, empty, odd_texts


def expected(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    return {doc: (min(ids), len(ids), doc == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for doc in ids}


def test_groups_match_brute_force(spark):
    texts = odd_texts() + odd_texts()[::-1]
    got = duplicate_groups(documents(spark, texts), shard_digests=7).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected([(10 + i, t) for i, t in enumerate(texts)])


def test_texts_that_share_a_digest_stay_apart(spark):
    texts = ["aa", "bb", "aa", "c", "bb", "dd", None, ""]
    got = duplicate_groups(documents(spark, texts), digest=lambda text: F.length(text).cast("string")).collect()
    full = expected([(10 + i, t) for i, t in enumerate(texts)])
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == {d: v[:3] for d, v in full.items()}


def test_rows_of_one_id_count_with_their_own_text(spark):
    rows = [(1, "a b"), (1, "c"), (2, "a  b"), (1, "a b"), (3, "d"), (3, "d")]
    got = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == [
        (1, 1, 1), (1, 1, 3), (1, 1, 3), (2, 1, 3), (3, 3, 2), (3, 3, 2)]


def test_empty_table(spark):
    assert duplicate_groups(empty(spark)).collect() == []


def test_filter_misses_no_key_and_passes_few_others():
    draw = np.random.Generator(np.random.PCG64(1))
    for count in (0, 1, 2, 50, 20_000):
        keys = draw.integers(0, 2**64, count, dtype=np.uint64)
        made = FuseFilter.build(np.concatenate([keys, keys]))
        assert made.passes(keys).all()
        assert made.passes(draw.integers(0, 2**64, 20_000, dtype=np.uint64)).mean() < 0.01
