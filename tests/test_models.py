"""The revenue model beats predicting the training median on held-out movies."""

from reelhouse import jobs
from reelhouse.operators.models import fit_revenue_model, held_out_score, predict_revenue
from tests.conftest import data_dir


def test_revenue_model_beats_median_baseline(spark):
    train, held_out = jobs._revenue_model_inputs(spark, data_dir("sf0.01"))
    train = train.checkpoint()
    predictions = predict_revenue(fit_revenue_model(train), held_out)
    assert predictions.count() == held_out.count()
    assert predictions.where("predicted_revenue <= 0").count() == 0
    score = held_out_score(predictions, held_out, train)
    assert score.model_error <= 0.9 * score.baseline_error


def test_genre_tagger_learns_genre_words_on_held_out_movies(spark):
    import random

    from reelhouse.operators.models import fit_genre_tagger, tag_genres

    # Made-up overviews: each genre has its own words, mixed with shared filler
    # words; some rows are empty, accented or share no known word.
    rng = random.Random(5)
    words = {"western": ["sheriff", "saloon", "outlaw", "ranch"],
             "space": ["galaxy", "starship", "orbit", "alien"],
             "romance": ["wedding", "kiss", "lovers", "heart"]}
    filler = ["city", "night", "family", "secret", "journey", "time"]
    docs, labels = [], []
    for movie_id in range(1, 601):
        genre = list(words)[movie_id % 3]
        text = " ".join(rng.choice(words[genre] if rng.random() < 0.5 else filler)
                        for _ in range(12))
        docs.append((movie_id, text))
        labels.append((movie_id, genre))
    docs += [(1001, ""), (1002, "café déjà vu"), (1003, "zzz qqq")]
    labels += [(1001, "western"), (1002, "romance"), (1003, "space")]
    doc_df = spark.createDataFrame(docs, "movie_id bigint, text string")
    label_df = spark.createDataFrame(labels, "movie_id bigint, genre_name string")
    train, held_out = doc_df.randomSplit([0.8, 0.2], seed=3)
    model, names = fit_genre_tagger(train, label_df.join(train, "movie_id", "left_semi"))
    tags = tag_genres(model, names, held_out).collect()
    top = {r.movie_id: r.genre_name for r in tags if r.rnk == 1}
    assert set(top) == {r.movie_id for r in held_out.collect()}
    truth = dict(labels)
    known = [m for m in top if m < 1000]
    assert sum(top[m] == truth[m] for m in known) >= 0.9 * len(known)


def test_genre_from_overview_tags_every_movie_with_an_overview(spark):
    root = data_dir("odd")
    docs, _ = jobs._genre_tagging_inputs(spark, root)
    tags = jobs.genre_from_overview(spark, root)
    assert tags.select("movie_id").distinct().count() == docs.count()
    assert tags.groupBy("movie_id").count().where("count > 3").count() == 0


def test_term_counts_are_never_sent_to_every_task(spark, scratch):
    from reelhouse.operators.models import fit_genre_tagger, tag_genres

    # Made-up overviews of very many words in a small file, which Spark takes for a small table.
    docs = [(i, " ".join(["sheriff galaxy"] * 500)) for i in range(20)]
    spark.createDataFrame(docs, "movie_id long, text string").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    weights, priors = fit_genre_tagger(docs, docs.selectExpr("movie_id", "'western' AS genre_name"))
    tags = tag_genres(weights, priors, docs)
    assert tags.count() == 20
    plan = tags._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [term" in plan and "BroadcastHashJoin [term" not in plan
