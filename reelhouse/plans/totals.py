"""Yearly country totals that each delivery updates by what it changed.

The totals after a delivery are those before it, less the old values of every movie that the
delivery touched, plus the new ones.  Other movies are not counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import as_number
from reelhouse.operators.loads import replace_partitions
from reelhouse.sources.tables import TableStore

TABLE = "country_year_totals"
KEYS = ["year_release_date", "country_id"]
SUMS = ["movie_count", "total_revenue", "revenue_new", "revenue_corrected"]


def counted_movies(movies: DataFrame, links: DataFrame, min_year: int) -> DataFrame:
    """(movie_id, year, country, revenue, first_date): what each movie adds to its countries.

    Year and revenue are the largest non-NULL values in the movie's latest delivery.
    """
    versions = movies.where(F.col("movie_id").isNotNull()).groupBy("movie_id", "file_date").agg(
        F.max("year_release_date").alias("year_release_date"), F.max(as_number("revenue")).alias("revenue"))
    latest = versions.groupBy("movie_id").agg(
        F.min("file_date").alias("first_date"), F.max(F.struct("file_date", "year_release_date", "revenue")).alias("row"))
    countries = links.where("movie_id IS NOT NULL AND country_id IS NOT NULL").select("movie_id", "country_id").distinct()
    return (latest.where(F.col("row.year_release_date") >= min_year).join(countries, "movie_id")
            .select("movie_id", F.col("row.year_release_date").alias("year_release_date"), "country_id",
                    F.coalesce("row.revenue", F.lit(0.0)).alias("revenue"), "first_date"))


def update_country_totals(store: TableStore, movies: DataFrame, links: DataFrame, file_date: str,
                          previous: str | None, min_year: int = 2015) -> None:
    """Store the totals after ``file_date``, from those after the ``previous`` delivery.

    ``movies`` and ``links`` are the silver tables.  Only movies with a row or a link in this delivery are
    read with their history.  Running a delivery again gives the same rows.
    """
    touched = (movies.where(F.col("file_date") == file_date).select("movie_id")
               .union(links.where(F.col("file_date") == file_date).select("movie_id")).distinct())

    def state(compare) -> DataFrame:
        return counted_movies(*(t.where(compare(F.col("file_date"))).join(touched, "movie_id", "left_semi")
                                for t in (movies, links)), min_year)

    fresh = F.col("first_date") == file_date
    none = F.lit(0.0)
    after = state(lambda date: date <= file_date).select(
        *KEYS, F.lit(1).cast("long").alias("movie_count"), F.col("revenue").alias("total_revenue"),
        F.when(fresh, F.col("revenue")).otherwise(none).alias("revenue_new"),
        F.when(fresh, none).otherwise(F.col("revenue")).alias("revenue_corrected"))
    changes = [after]
    if previous is not None:
        less = -F.col("revenue")
        changes.append(state(lambda date: date < file_date).select(
            *KEYS, F.lit(-1).cast("long").alias("movie_count"), less.alias("total_revenue"),
            none.alias("revenue_new"), less.alias("revenue_corrected")))
        changes.append(store.read_batch(TABLE, previous).where("movie_count > 0").select(
            *KEYS, "movie_count", "total_revenue", none.alias("revenue_new"), none.alias("revenue_corrected")))
    rows = changes[0]
    for more in changes[1:]:
        rows = rows.unionByName(more)
    totals = rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]).select(F.lit(file_date).alias("file_date"), *KEYS, *SUMS)
    replace_partitions(store, TABLE, totals, "file_date", [file_date])
