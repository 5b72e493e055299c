"""Learned models over the catalogue, with Spark ML pipelines and aggregations."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import TERM_SEPARATOR
from reelhouse.session import work_root

# No limit on iterations: the largest number that Spark ML takes.
SETTLED = 2**31 - 1


@dataclass
class HeldOutScore:
    model_error: float
    baseline_error: float


def revenue_features(movies: DataFrame, genres: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per movie: log budget, year, runtime and its genre and country names.

    ``genres`` and ``countries`` are (movie_id, name) links; a movie's names
    are gathered into a set bounded by the size of the dimension.
    """
    g = genres.groupBy("movie_id").agg(F.collect_set("name").alias("genres"))
    c = countries.groupBy("movie_id").agg(F.collect_set("name").alias("countries"))
    empty = F.array().cast("array<string>")
    return (movies.join(g, "movie_id", "left").join(c, "movie_id", "left")
            .select("movie_id", "revenue",
                    F.log(F.col("budget").cast("double")).alias("log_budget"),
                    F.col("year_release_date").cast("double").alias("year"),
                    F.col("duration").cast("double").alias("duration"),
                    F.coalesce("genres", empty).alias("genres"),
                    F.coalesce("countries", empty).alias("countries")))


def fit_revenue_model(train: DataFrame, reg: float = 0.01):
    """Ridge regression of log revenue on log budget, year, runtime, genres and countries.

    Solved with the normal equations: one pass over the training rows
    aggregates the Gram matrix, whose size is the number of features.  The
    features are three numbers plus one indicator per genre and per country, so
    they are bounded by the fixed-size genre and country lists however many
    movies there are.
    """
    stages = [
        Imputer(inputCols=["year", "duration"], outputCols=["year_f", "duration_f"], strategy="median"),
        CountVectorizer(inputCol="genres", outputCol="genre_vec", binary=True),
        CountVectorizer(inputCol="countries", outputCol="country_vec", binary=True),
        VectorAssembler(inputCols=["log_budget", "year_f", "duration_f", "genre_vec", "country_vec"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_revenue", solver="normal",
                         regParam=reg),
    ]
    return Pipeline(stages=stages).fit(train.withColumn("log_revenue", F.log("revenue")))


def predict_revenue(model, movies: DataFrame) -> DataFrame:
    return model.transform(movies).select(
        "movie_id", F.exp("prediction").alias("predicted_revenue"))


def held_out_score(predictions: DataFrame, held_out: DataFrame, train: DataFrame) -> HeldOutScore:
    """Mean absolute error of log revenue, against predicting the training median."""
    median = train.agg(F.percentile_approx("revenue", 0.5, 10_000)).first()[0]
    scored = predictions.join(held_out.select("movie_id", "revenue"), "movie_id")
    row = scored.agg(
        F.avg(F.abs(F.log("predicted_revenue") - F.log("revenue"))).alias("model"),
        F.avg(F.abs(F.log(F.lit(float(median))) - F.log("revenue"))).alias("baseline")).first()
    return HeldOutScore(model_error=row["model"], baseline_error=row["baseline"])


def cluster_movies(features: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means groups of movies over standardised numeric and genre features.

    ``features`` holds movie_id, log_budget, log_revenue, runtime, year and a
    ``genres`` array; missing numbers are filled with the column median.  The
    iterations end when no centre moves any more.  Returns (movie_id, cluster).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler

    numeric = ["log_budget", "log_revenue", "runtime", "year"]
    stages = [
        Imputer(inputCols=numeric, outputCols=[c + "_f" for c in numeric], strategy="median"),
        CountVectorizer(inputCol="genres", outputCol="genre_vec", binary=True),
        VectorAssembler(inputCols=[c + "_f" for c in numeric] + ["genre_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=SETTLED),
    ]
    model = Pipeline(stages=stages).fit(features)
    return model.transform(features).select("movie_id", F.col("cluster").cast("int"))


def _term_counts(docs: DataFrame) -> DataFrame:
    """(movie_id, term, n): how often each document uses each of its terms.

    Spark takes the rows for as few as the documents, and would send them all through the driver to
    every task.  So joins with them ask for a merge.
    """
    terms = F.explode(F.split("text", TERM_SEPARATOR)).alias("term")
    return (docs.select("movie_id", terms).where(F.col("term") != "")
            .groupBy("movie_id", "term").agg(F.count(F.lit(1)).alias("n")))


def fit_genre_tagger(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """A multinomial naive Bayes model from overview terms to genre names.

    ``docs`` holds (movie_id, text) with text already folded; ``labels``
    (movie_id, genre_name).  A movie with several genres counts for each.
    Every term of a labelled movie enters the model, so the term weights are
    a table, not an object on the driver: (term, weights), one log
    probability per genre.  Returned with the genres' log priors, the most
    frequent genre first.
    """
    work_root(docs.sparkSession)
    counted = labels.groupBy("genre_name").count().collect()  # one row per genre
    counted.sort(key=lambda row: (-row["count"], row["genre_name"]))
    priors = {row["genre_name"]: math.log(row["count"] / sum(r["count"] for r in counted)) for row in counted}
    genres = labels.groupBy("movie_id").agg(F.collect_set("genre_name").alias("genres"))
    uses = [F.sum(F.when(F.array_contains("genres", name), F.col("n")).otherwise(0)) for name in priors]
    terms = _term_counts(docs).join(genres.hint("merge"), "movie_id").groupBy("term").agg(F.array(*uses).alias("uses")).checkpoint()
    size = terms.agg(F.count(F.lit(1)), *[F.sum(F.col("uses")[i]) for i in range(len(priors))]).first()
    weights = [F.log((F.col("uses")[i] + 1) / F.lit(float((total or 0) + size[0])))
               for i, total in enumerate(size[1:])]
    return terms.select("term", F.array(*weights).alias("weights")), priors


def tag_genres(weights: DataFrame, priors: dict[str, float], docs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most likely genres of each document: (movie_id, genre_name, score, rnk).

    A document without a known term gets the most frequent genres.
    """
    sums = [F.sum(F.col("n") * F.col("weights")[i]) for i in range(len(priors))]
    known = _term_counts(docs).join(weights.hint("merge"), "term").groupBy("movie_id").agg(F.array(*sums).alias("sums"))
    likely = F.array(*[F.struct((F.lit(prior) + F.coalesce(F.col("sums")[i], F.lit(0.0))).alias("log"),
                                F.lit(-i).alias("turn"), F.lit(name).alias("genre_name"))
                       for i, (name, prior) in enumerate(priors.items())])
    ranked = (docs.select("movie_id").join(known, "movie_id", "left")
              .select("movie_id", F.sort_array(likely, asc=False).alias("ranked")))
    # Relative to the best genre, so that the exponentials stay in range.
    best = F.col("ranked")[0]["log"]
    whole = F.aggregate("ranked", F.lit(0.0), lambda total, one: total + F.exp(one["log"] - best))
    return (ranked.select("movie_id", best.alias("best"), whole.alias("whole"),
                          F.posexplode(F.slice("ranked", 1, k)).alias("place", "one"))
            .select("movie_id", "one.genre_name", (F.exp(F.col("one.log") - F.col("best")) / F.col("whole"))
                    .alias("score"), (F.col("place") + 1).alias("rnk")))
