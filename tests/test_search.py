"""Searches equal a plain scorer and a plain edit-distance comparison."""

import math
import random
import re
from collections import Counter

from reelhouse.plans.search import POSTINGS, build_overview_index, find_persons, person_names, search_overviews
from reelhouse.sources.tables import TableStore

WORDS = ["river", "stone", "Élan", "straße", "night", "x9"]


def plain_search(docs, queries):
    """BM25 of every document and query, one at a time."""
    texts = {movie: re.findall(r"[^\W_]+", text.casefold()) for movie, text in docs.items() if text}
    texts = {movie: terms for movie, terms in texts.items() if terms}
    average = sum(map(len, texts.values())) / len(texts)
    out = []
    for number, items in enumerate(queries, 1):
        score = Counter()
        for item in items:
            wanted = item.casefold().split()
            found = {m: sum(t[i:i + len(wanted)] == wanted for i in range(len(t))) for m, t in texts.items()}
            n = sum(f > 0 for f in found.values())
            for m, f in found.items():
                if f:
                    damped = f + 1.2 * (0.25 + 0.75 * len(texts[m]) / average)
                    score[m] += math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f / damped
        best = sorted((-round(s, 6), m) for m, s in score.items())[:10]
        out += [(number, i, m, -s) for i, (s, m) in enumerate(best, 1)]
    return out


def test_a_repeated_word_fills_no_single_row(spark, scratch):
    store = TableStore(spark, scratch)
    build_overview_index(store, spark.createDataFrame([(1, "stone " * 5000 + "river", "2024-12-16")],
                                                      "movieId long, overview string, file_date string"))
    assert store.read(POSTINGS).where("term = 'stone'").count() == 5000
    assert [r.movie_id for r in search_overviews(store, [["stone river"]]).collect()] == [1]


def test_search_matches_plain_scorer(spark, scratch):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(WORDS, k=draw.randrange(1, 30))) + "; STONE stone", "2024-12-16") for i in range(60)]
    # Made-up corrections: a later text, a text withdrawn, one without words, and a row without an id.
    rows += [(1, "river river river", "2024-12-23"), (2, None, "2024-12-23"), (3, "--", "2024-12-23"),
             (4, "a night", "2024-12-23"), (4, "river", "2024-12-23"), (None, "river", "2024-12-23")]
    latest = {}
    for movie, text, date in rows:
        latest[movie] = max(latest.get(movie, ("", "")), (date, text or ""))
    docs = {movie: text for movie, (_, text) in latest.items() if movie is not None}
    queries = [["river"], ["RIVER stone", "ÉLAN"], ["stone stone", "strasse"], ["missing"], ["x9", "x9"]]
    store = TableStore(spark, scratch)
    build_overview_index(store, spark.createDataFrame(rows, "movieId long, overview string, file_date string"))
    got = sorted(tuple(r) for r in search_overviews(store, queries).collect())
    right = plain_search(docs, queries)
    assert [r[:3] for r in got] == [r[:3] for r in right]
    assert all(abs(a[3] - b[3]) < 2e-6 for a, b in zip(got, right))


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_names_within_one_edit_are_found(spark):
    draw = random.Random(4)
    persons = [(i, "".join(draw.choices("abé😀", k=draw.randrange(0, 6)))) for i in range(120)] + [(7, None), (None, "ab")]
    typed = ["".join(draw.choices("abé😀", k=draw.randrange(0, 6))) for _ in range(80)] + [None, "AB"]
    ids = {}
    for i, name in persons:
        if i is not None and name:
            ids.setdefault(name, set()).add(i)
    right = {(t, n, int(t != n), len(held), min(held)) for t in set(typed) - {None} for n, held in ids.items()
             if within_one_edit(t, n)}
    got = find_persons(person_names(spark.createDataFrame(persons, "person_id long, name string")),
                       spark.createDataFrame([(t,) for t in typed], "typed string")).collect()
    assert len(got) == len(right) and {tuple(r) for r in got} == right


def test_shortened_names_are_never_sent_to_every_task(spark, scratch):
    spark.createDataFrame([(i, f"name {i}") for i in range(50)], "person_id long, name string").write.parquet(f"{scratch}/p")
    names = person_names(spark.read.parquet(f"{scratch}/p"))
    found = find_persons(names, names.selectExpr("name AS typed"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("edits = 0").count() == 50
