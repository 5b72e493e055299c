"""Finding movies by words of their overview, and persons by misspelt names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import TERM_SEPARATOR, fold_text, normalise_title
from reelhouse.operators.loads import replace_table
from reelhouse.sources.tables import TableStore

POSTINGS, LENGTHS = "overview_terms", "overview_lengths"
SLICES = 64
# How much repeated words and long texts count in the BM25 score.
REPEAT, LENGTH_SHARE = 1.2, 0.75


def _terms(text: str):
    return F.filter(F.split(fold_text(text), TERM_SEPARATOR), lambda t: t != "")


def _slice(term: str):
    return F.pmod(F.xxhash64(term), F.lit(SLICES)).cast("int")


def build_overview_index(store: TableStore, raw_movie: DataFrame) -> None:
    """Store where each term stands in the overview of every movie's latest delivery.

    Terms are split as :func:`reelhouse.plans.analyses.overview_term_counts` splits them.  The index is partitioned by a
    hash of the term and sorted by term, so a search reads little more than its own terms.
    """
    latest = (raw_movie.where(F.col("movieId").isNotNull()).groupBy(F.col("movieId").alias("movie_id"))
              .agg(F.max(F.struct("file_date", "overview")).alias("row")).select("movie_id", "row.overview"))
    docs = latest.select("movie_id", _terms("overview").alias("terms")).where(F.size("terms") > 0)
    replace_table(store, LENGTHS, docs.select("movie_id", F.size("terms").alias("length")))
    postings = (docs.select("movie_id", F.posexplode("terms").alias("place", "term"))
                .select("term", "movie_id", "place", _slice("term").alias("slice")))
    # Large slices are split over several tasks, so no task sorts more when there are more movies.
    replace_table(store, POSTINGS, postings.hint("rebalance", "slice")
                  .sortWithinPartitions("slice", "term", "movie_id"), ["slice"])


def search_overviews(store: TableStore, queries: Sequence[Sequence[str]], best: int = 10) -> DataFrame:
    """(query_no, rnk, movie_id, score): the best movies for each query, from the stored index.

    A query is a list of words or phrases.  A phrase counts where its terms follow one another.
    Scores are BM25, rounded to 6 decimals; ties go to the smaller id.
    """
    spark = store.spark
    items = spark.createDataFrame([(q, i, text) for q, texts in enumerate(queries, 1) for i, text in enumerate(texts)],
                                  "query_no int, item int, text string")
    wanted = (items.select("query_no", "item", _terms("text").alias("terms"))
              .select("query_no", "item", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term")))
    slices = [r[0] for r in wanted.select(_slice("term")).distinct().collect()]
    docs, length = store.read(LENGTHS).agg(F.count(F.lit(1)), F.avg("length")).first()
    # As many rows as the queries have words: small enough for every task.
    places = (store.read(POSTINGS).where(F.col("slice").isin(slices)).join(F.broadcast(wanted), "term")
              .select("query_no", "item", "size", "movie_id", "offset", "place"))
    found = (places.groupBy("query_no", "item", "size", "movie_id", (F.col("place") - F.col("offset")).alias("start"))
             .agg(F.count(F.lit(1)).alias("held")).where("held = size")
             .groupBy("query_no", "item", "movie_id").agg(F.count(F.lit(1)).alias("f")))
    rarity = found.groupBy("query_no", "item").agg(F.count(F.lit(1)).alias("n"))
    weight = F.log(1 + (F.lit(docs) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damped = F.col("f") + REPEAT * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(length))
    scored = (found.join(F.broadcast(rarity), ["query_no", "item"]).join(store.read(LENGTHS), "movie_id")
              .groupBy("query_no", "movie_id")
              .agg(F.round(F.sum(weight * (REPEAT + 1) * F.col("f") / damped), 6).alias("score")).where("score > 0"))
    by_score = Window.partitionBy("query_no").orderBy(F.desc("score"), "movie_id")
    return (scored.withColumn("rnk", F.row_number().over(by_score)).where(F.col("rnk") <= best)
            .select("query_no", "rnk", "movie_id", "score"))


def person_names(person: DataFrame) -> DataFrame:
    """Every normalised name that a person ever carried, with the number of persons and the smallest id."""
    return (person.where(F.col("person_id").isNotNull()).select("person_id", "name").distinct()
            .select("person_id", normalise_title("name").alias("name")).where("name != ''")
            .groupBy("name").agg(F.count_distinct("person_id").alias("person_count"),
                                 F.min("person_id").alias("first_person_id")))


def find_persons(names: DataFrame, typed: DataFrame) -> DataFrame:
    """The names that differ from a typed one by at most one letter put in, left out or replaced.

    Two such names become equal if at most one letter is left out of each.  So both
    are filed under hashes of themselves and all their versions one letter shorter, and only names that meet there are
    compared.  Spark takes the versions for as few as the names, and would send them all through the driver to every
    task.  So the joins ask for a merge.
    """

    def versions(column: str):
        shorter = F.expr(f"transform(sequence(1, length({column})), "
                         f"i -> xxhash64(concat(left({column}, i - 1), substring({column}, i + 1))))")
        return F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(column)), F.when(F.length(column) > 0, shorter)
                                                   .otherwise(F.array().cast("array<bigint>"))))).alias("version")

    asked = typed.select("typed").where(F.col("typed").isNotNull()).distinct()
    met = (asked.select("typed", versions("typed")).join(names.select("name", versions("name")).hint("merge"), "version")
           .select("typed", "name", F.levenshtein("typed", "name").alias("edits")).where("edits <= 1").distinct())
    return met.join(names.hint("merge"), "name").select("typed", "name", "edits", "person_count", "first_person_id")
