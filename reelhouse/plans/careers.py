"""How performers' careers run, and how crowded the weeks around a release are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import as_number


def latest_values(movies: DataFrame, **values: F.Column) -> DataFrame:
    """One row per non-NULL movie: the largest non-NULL value of each column in its latest delivery."""
    versions = movies.where(F.col("movie_id").isNotNull()).groupBy("movie_id", "file_date").agg(
        *[F.max(v).alias(name) for name, v in values.items()])
    return (versions.groupBy("movie_id").agg(F.max(F.struct("file_date", *values)).alias("row"))
            .select("movie_id", *[F.col(f"row.{name}").alias(name) for name in values]))


def performer_careers(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Movies and revenue of every performer by year, with running totals and the gap since the year before.

    ``credits`` are distinct (movie_id, person_id).  Movies without a year are left out.
    """
    dated = latest_values(movies, year_release_date=F.col("year_release_date"), revenue=as_number("revenue"))
    years = (credits.join(dated.where("year_release_date IS NOT NULL"), "movie_id")
             .groupBy("person_id", "year_release_date")
             .agg(F.count(F.lit(1)).alias("movie_count"), F.sum(F.coalesce("revenue", F.lit(0.0))).alias("revenue")))
    career = Window.partitionBy("person_id").orderBy("year_release_date")
    so_far = career.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return years.select("*", F.sum("movie_count").over(so_far).alias("movies_so_far"),
                        F.sum("revenue").over(so_far).alias("revenue_so_far"),
                        (F.col("year_release_date") - F.lag("year_release_date").over(career)).alias("years_since_previous"))


def release_competition(movies: DataFrame, movie_genre: DataFrame, days: int = 7) -> DataFrame:
    """For every movie and genre, the other movies of the genre released at most ``days`` before or after.

    Movies are first counted by genre and day, so the window reads one row for each day and no pairs are made.
    """
    dated = latest_values(movies, release_date=F.col("release_date"), budget=F.col("budget"))
    genres = movie_genre.where(F.col("genre_id").isNotNull()).select("movie_id", "genre_id").distinct()
    own = (dated.where("release_date IS NOT NULL").join(genres, "movie_id")
           .select("movie_id", "genre_id", F.unix_date("release_date").alias("day"),
                   F.coalesce("budget", F.lit(0)).cast("long").alias("budget")))
    by_day = own.groupBy("genre_id", "day").agg(F.count(F.lit(1)).alias("movies"), F.sum("budget").alias("budgets"))
    near = Window.partitionBy("genre_id").orderBy("day").rangeBetween(-days, days)
    around = by_day.select("genre_id", "day", F.sum("movies").over(near).alias("movies"),
                           F.sum("budgets").over(near).alias("budgets"))
    return (own.join(around, ["genre_id", "day"])
            .select("movie_id", "genre_id", (F.col("movies") - 1).alias("rival_count"),
                    (F.col("budgets") - F.col("budget")).alias("rival_budget")))
