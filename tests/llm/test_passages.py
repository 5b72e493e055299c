import pytest

from reelhouse.llm.passages import COVER, PERIOD, remove_repeated_passages
from tests.llm.rows import documents, empty, odd_texts, prose


def expected(texts, window):
    """Remember the first document of every window, text by text."""
    first, out = {}, []
    split = [(t or "").encode().split() for t in texts]
    for doc, words in enumerate(split):
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), doc)
    for doc, words in enumerate(split):
        removed = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < doc:
                removed[i:i + window] = [True] * window
        out.append((len(words), sum(removed), b" ".join(w for w, r in zip(words, removed) if not r).decode()))
    return out


def test_every_distance_has_a_step_onto_the_cover():
    for distance in range(PERIOD):
        assert any((a - b) % PERIOD == distance for a in COVER for b in COVER)


def test_removed_words_match_brute_force(spark):
    shared = prose(20, 61)
    texts = odd_texts() + odd_texts()[3:12] + [
        f"{prose(i, 7 * i % 90)} {shared[i * 3:]} {prose(90 + i, 30)}" for i in range(1, 30)]
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(documents(spark, texts)).collect()}
    want = expected(texts, 50)
    assert [got[10 + i] for i in range(len(texts))] == want
    assert sum(w[1] > 0 for w in want) > 20


@pytest.mark.parametrize("part_bytes", [1, 900])
def test_long_texts_in_parts(spark, part_bytes):
    shared = prose(20, 130)
    texts = [prose(1, 400), None, " \n" * 600, f"{prose(2, 300)} {shared} {prose(3, 200)} {shared}", shared, "x " * 700,
             f"{shared} {prose(4, 90)} {shared[200:]}", "x " * 300, f"{prose(5, 150)} {prose(1, 400)[90:]}", "a" * 2000]
    got = {r.doc_id: tuple(r)[1:] for r in
           remove_repeated_passages(documents(spark, texts), part_bytes=part_bytes).collect()}
    assert [got[10 + i] for i in range(len(texts))] == expected(texts, 50)


def test_an_id_with_two_texts_leaves_others_alone(spark):
    shared, other = prose(30, 80), prose(31, 70)
    rows = [(1, shared), (2, other), (2, f"{prose(32, 300)} {shared}"), (3, None), (4, other), (5, prose(33, 400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(1, 80, 0), (2, 70, 0), (2, 380, 80), (3, 0, 0), (4, 70, 70), (5, 400, 0)]


def test_empty_table(spark):
    assert remove_repeated_passages(empty(spark)).collect() == []
