"""Held-out accuracy on texts made up for the tests, with odd rows among them."""

import random

from pyspark.sql import functions as F

from reelhouse.llm.language import identify
from reelhouse.llm.quality import grade_documents, ratings, usable_documents
from reelhouse.llm.toxicity import score
from tests.llm.rows import documents, empty, odd_texts, prose

SYLLABLES = {"aa": "ka ti lo mu se".split(), "bb": "schn pf üch äu zt".split(), "cc": "ñez ción rro lla yu".split()}


def test_languages(spark):
    draw = random.Random(6)
    truth = ["aa", "bb", "cc"] * 70
    texts = [" ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(12)) for lang in truth]
    odd = [None, "", "123 !?", "\n"]
    df = documents(spark, texts + odd)
    langs = F.get(F.array(*map(F.lit, truth)), (F.col("doc_id") - 10).cast("int"))
    got = {r.doc_id: r for r in identify(df.withColumn("lang", langs)).collect()}
    assert len(got) == len(texts) + len(odd)
    held_out = [i for i in range(len(truth)) if got[10 + i].held_out]
    assert len(held_out) > 20 and all(got[10 + i].lang_pred == truth[i] for i in held_out)
    assert all(0.5 < got[10 + i].score <= 1 for i in held_out)
    for i in range(len(truth), len(got)):
        assert (got[10 + i].lang_pred, got[10 + i].score) == ("und", 0.0)
    nothing = identify(documents(spark, ["some text"]).withColumn("lang", F.lit(None).cast("string"))).collect()
    assert [(r.lang_pred, r.score) for r in nothing] == [("und", 0.0)]


def test_toxic_sentences(spark):
    # A made-up insult in one sentence of every third text.
    texts = [". ".join(prose(100 * i + j, 6) for j in range(5)) + "." for i in range(300)]
    toxic = [i % 3 == 0 for i in range(300)]
    texts = [text.replace(". ", ". You grumblewort. ", 1) if bad else text for text, bad in zip(texts, toxic)]
    labels = spark.createDataFrame([(10 + i, int(bad)) for i, bad in enumerate(toxic)] + [(5, None)],
                                   "doc_id long, toxic int")
    got = {r.doc_id: r for r in score(documents(spark, texts + odd_texts()), labels).collect()}
    assert len(got) == 300 + len(odd_texts()) and all(0 <= r.score <= 1 for r in got.values())
    for i, bad in enumerate(toxic):
        if got[10 + i].held_out:
            assert got[10 + i].predicted == bad
            where = [texts[i].index("You grumblewort")] if bad else []
            assert [s.start for s in got[10 + i].offending] == where
    assert [r.score for r in score(documents(spark, ["text"]), labels.limit(0)).collect()] == [0.0]


def test_grades(spark):
    good = [prose(i, 40).capitalize() + "." for i in range(200)]
    junk = [prose(500 + i, 30).upper().replace(" ", "!! ") for i in range(100)]
    texts = good + junk
    labels = spark.createDataFrame([(10 + i, int(i < 200), int(i < 20)) for i in range(300)],
                                   "doc_id long, quality int, toxic int")
    docs = documents(spark, texts + odd_texts())
    got = {r.doc_id: r for r in grade_documents(docs, ratings(labels)).collect()}
    assert len(got) == 300 + len(odd_texts())
    assert all(got[10 + i].selected == (i < 200) for i in range(300) if got[10 + i].held_out)
    assert all(0 <= r.expected_grade <= 2 for r in got.values())
    kept = usable_documents(docs, ratings(labels))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {doc for doc, r in got.items() if r.selected}
    assert all(r.selected for r in grade_documents(docs, ratings(labels.limit(0))).collect())
    assert grade_documents(empty(spark), ratings(labels)).collect() == []


def test_grades_depend_on_words(spark):
    # A made-up insult, of the same letter shapes as any other word, in every third text.
    texts = [prose(i, 40) + (" grumblewort " if i % 3 == 0 else " marketplace ") + prose(900 + i, 40) for i in range(400)]
    texts += [prose(2000 + i, 30).upper().replace(" ", "!! ") for i in range(100)]
    labels = spark.createDataFrame([(10 + i, int(i < 400), int(i < 400 and i % 3 == 0)) for i in range(500)],
                                   "doc_id long, quality int, toxic int")
    got = {r.doc_id - 10: r for r in grade_documents(documents(spark, texts), ratings(labels)).collect() if r.held_out}
    reserved = [r.expected_grade for i, r in got.items() if i < 400 and i % 3 == 0]
    good = [r.expected_grade for i, r in got.items() if i < 400 and i % 3]
    assert len(reserved) > 20 and max(reserved) < min(good)
    assert all(r.selected == (i < 400) for i, r in got.items())
