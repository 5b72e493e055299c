import re
from collections import defaultdict

import pytest

from reelhouse.llm.mixing import mix_plan, mixed_documents
from tests.llm.rows import documents, empty, odd_texts


def expected_targets(sizes):
    """Share by weight, hold sources at their limit and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, free, target = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] >= 2 * sizes[s]}
        for s in above or free:
            target[s] = 2 * sizes[s] if above else level * weight[s]
            left -= target[s] if above else 0
        free = free - above if above else set()
    return target


def test_plan_follows_targets_and_limits(spark):
    texts = odd_texts() * 2
    docs = documents(spark, texts)
    plan = mix_plan(docs, slots=4).collect()
    assert sorted(r.doc_id for r in plan) == list(range(10, 10 + len(texts)))
    sizes, taken, source_size = defaultdict(int), defaultdict(int), {}
    for r in plan:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id - 10] or ""))
        assert 0 <= r.taken <= 2 * r.size
        assert r.position is None or 0 <= r.position <= 1
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        source_size[r.source] = (r.source_size, r.target)
    targets = expected_targets(sizes)
    for source, (size, target) in source_size.items():
        assert size == sizes[source] and target == pytest.approx(targets[source])
        assert abs(taken[source] - target) <= 1
    assert sorted(mix_plan(docs, slots=4).collect()) == sorted(plan)


def test_stream_holds_the_words_taken_in_order(spark):
    docs = documents(spark, odd_texts())
    plan = mix_plan(docs)
    stream = mixed_documents(docs, plan)
    assert stream.columns == docs.columns
    words, taken = defaultdict(int), {r.doc_id: r.taken for r in plan.collect()}
    rows = stream.collect()
    for r in rows:
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == {doc: n for doc, n in taken.items() if n}


def test_heavy_sources_come_early_and_light_ones_late(spark):
    docs = documents(spark, ["word " * 50] * 400, extra=False).where("source in ('a', 'b', 'c')")
    plan = mix_plan(docs).where("first_taken > 0 and second_taken = 0").toPandas()
    middle = plan.groupby("source")["position"].mean()
    assert middle.get("a", 0) < middle["c"]


def test_empty_and_wordless_tables(spark):
    assert mix_plan(empty(spark)).collect() == []
    assert [r.taken for r in mix_plan(documents(spark, [None, "", " "])).collect()] == [0, 0, 0]
