"""The corpus pipeline, stage by stage and as a whole, on documents made up for the tests."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, empty, odd_texts, prose


def test_repeated_ids(spark):
    first, second, third, fourth = (prose(i, 200) for i in range(4))
    near = third + " end"
    rows = [(1, first), (2, first), (2, second), (3, third), (3, third), (4, near), (4, fourth), (5, fourth)]
    docs = (spark.createDataFrame(rows, "doc_id long, text string")
            .withColumns({"source": F.lit("a"), "n_chars": F.length("text")}))

    def found(df):
        return sorted((r.doc_id, r.text) for r in df.collect())

    docs = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert found(docs) == sorted([(1, first), (2, second), (3, third), (4, near), (4, fourth)])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert found(kept) == [(1, first), (2, second), (3, third), (4, fourth)]
    # The mix takes one and a half times all words, so every text comes once or twice.
    several = docs.where(F.col("doc_id") == 4).union(kept.where("doc_id < 4"))
    mixed = corpus_pipeline.mix_sources(spark, several, "")
    assert mixed.columns == docs.columns
    taken = Counter((r.doc_id, r.text[:100]) for r in mixed.collect())
    assert len(taken) == 5 and max(taken.values()) == 2
    assert mixed.agg(F.sum(F.size(F.split("text", " ")))).first()[0] == round(1.5 * 1001)


def judged(spark, folder, docs, labels):
    """Documents and labels stored as the pipeline reads them."""
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_every_stage_keeps_what_it_should(spark, scratch):
    good = [prose(i, 80).capitalize() + "." for i in range(90)]
    junk = [prose(500 + i, 60).upper().replace(" ", "!! ") for i in range(60)]
    near = good[5][:-1] + " end."
    texts = good + junk + [good[3], good[3], near] + odd_texts()
    labels = [(10 + i, int(i < 90), 0) for i in range(150)]
    docs = judged(spark, scratch, documents(spark, texts), labels)

    usable = corpus_pipeline.keep_usable(spark, docs, scratch)
    ids = {r.doc_id - 10 for r in usable.collect()}
    assert usable.columns == docs.columns and set(range(90)) | {150, 151, 152} <= ids and not ids & set(range(90, 150))
    unique = corpus_pipeline.drop_exact_copies(spark, usable, scratch)
    assert ids - {r.doc_id - 10 for r in unique.collect()} >= {150, 151}
    apart = corpus_pipeline.drop_near_copies(spark, unique, scratch)
    left = {r.doc_id - 10 for r in apart.collect()}
    assert set(range(90)) <= left and 152 not in left
    mixed = corpus_pipeline.mix_sources(spark, apart, scratch)
    assert mixed.columns == docs.columns
    packed = corpus_pipeline.pack_sequences(spark, mixed, scratch)
    taken = Counter(r.doc_id for r in mixed.collect())
    whole = packed.groupBy("doc_id").agg(F.count_if(F.col("start") == 0).alias("n")).collect()
    assert {r.doc_id: r.n for r in whole} == taken

    pieces = corpus_pipeline.run(spark, scratch)
    assert set(pieces.columns) == set(packed.columns) and {r.doc_id for r in pieces.collect()} <= {i + 10 for i in left}


def test_no_documents(spark, scratch):
    judged(spark, scratch, empty(spark), [(1, 1, 0)])
    assert corpus_pipeline.run(spark, scratch).collect() == []
