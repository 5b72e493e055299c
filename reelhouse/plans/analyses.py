"""Analyses of the catalogue built on the silver tables.

They read silver tables across every delivery; ``movies_current`` (the
latest delivered version of each movie) is the usual starting point.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import as_number, is_number_text, is_whole_int32_text, strict_date
from reelhouse.functions.text import TERM_SEPARATOR, fold_text, normalise_title
from reelhouse.operators.history import change_status, dated_versions
from reelhouse.operators.quality import orphan_counts
from reelhouse.operators.relational import latest_version

Silver = Mapping[str, DataFrame]

CURRENT_COLUMNS = ["movie_id", "title", "budget", "release_date", "revenue", "vote_average",
                   "vote_count", "year_release_date", "file_date"]
COMPARED_COLUMNS = ["title", "budget", "popularity", "release_date", "revenue", "duration_time",
                    "movie_status", "tag_line", "vote_average", "vote_count", "year_release_date"]


def movies_current(silver: Silver) -> DataFrame:
    """The latest delivered version of every movie with a non-NULL id."""
    return latest_version(silver["movies"], "movie_id", "file_date", CURRENT_COLUMNS)


def yearly_release_summary(current: DataFrame) -> DataFrame:
    """Movies, total budget and total revenue per release year (NULL year included)."""
    return current.groupBy("year_release_date").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.sum("budget").alias("total_budget"),
        F.sum(as_number("revenue")).alias("total_revenue"))


def cast_size_per_movie(current: DataFrame, cast: DataFrame) -> DataFrame:
    """Distinct credited performers of every current movie (0 when none)."""
    sizes = (cast.where(F.col("person_id").isNotNull() & F.col("movie_id").isNotNull())
             .select("movie_id", "person_id").distinct()
             .groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast_size")))
    return (current.select("movie_id", "year_release_date").join(sizes, "movie_id", "left")
            .select("movie_id", "year_release_date",
                    F.coalesce("cast_size", F.lit(0)).cast("bigint").alias("cast_size")))


def person_filmography(cast: DataFrame, person: DataFrame) -> DataFrame:
    """Distinct movies per credited performer, with the performer's latest name."""
    films = (cast.where(F.col("person_id").isNotNull() & F.col("movie_id").isNotNull())
             .select("person_id", "movie_id").distinct()
             .groupBy("person_id").agg(F.count(F.lit(1)).alias("movie_count")))
    names = latest_version(person, "person_id", "file_date", ["person_id", "file_date", "name"])
    return (films.join(names.select("person_id", "name"), "person_id", "left")
            .select("person_id", "name", "movie_count"))


def movie_batch_changes(movies: DataFrame) -> DataFrame:
    """new / changed / unchanged for every movie in every delivery."""
    return change_status(movies, "movie_id", COMPARED_COLUMNS)


def country_name_history(country: DataFrame) -> DataFrame:
    """Dated naming versions of every country."""
    return dated_versions(country, "country_id", "country_name")


def duplicate_titles(current: DataFrame) -> DataFrame:
    """Normalised title and year pairs held by two or more current movies."""
    titled = (current.select("movie_id", "year_release_date",
                             normalise_title("title").alias("norm_title"))
              .where(F.col("norm_title").isNotNull() & F.col("year_release_date").isNotNull()))
    return (titled.groupBy("norm_title", "year_release_date")
            .agg(F.countDistinct("movie_id").alias("movie_count"),
                 F.min("movie_id").alias("first_movie_id"))
            .where(F.col("movie_count") >= 2))


def genre_pair_counts(current: DataFrame, movie_genre: DataFrame, genre: DataFrame) -> DataFrame:
    """Movies per unordered pair of genres found together on a current movie.

    A movie's genre set is bounded by the genre dimension, so the pairs per
    movie are bounded too.
    """
    known = genre.select("genre_id").where(F.col("genre_id").isNotNull()).distinct()
    links = (movie_genre.select("movie_id", "genre_id").join(known, "genre_id", "left_semi")
             .join(current.select("movie_id"), "movie_id", "left_semi").distinct())
    a = links.select("movie_id", F.col("genre_id").alias("genre_a"))
    b = links.select("movie_id", F.col("genre_id").alias("genre_b"))
    pairs = a.join(b, "movie_id").where(F.col("genre_a") < F.col("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("movie_count"))


def overview_term_counts(raw_movie: DataFrame) -> DataFrame:
    """Movies using each overview term and the term's total occurrences.

    Over distinct (movie, overview) pairs: text is NFC-normalised and
    case-folded, then split at runs of characters that are neither letters
    nor digits.  A movie's terms are sorted within its row, where the first of equal ones
    counts the movie.  So only the terms are grouped, never the terms of each movie.
    """
    docs = (raw_movie.where(F.col("movieId").isNotNull())
            .select("movieId", "overview").distinct()
            .where(F.col("overview").isNotNull()))
    movies = (docs.select("movieId", F.split(fold_text("overview"), TERM_SEPARATOR).alias("terms"))
              .groupBy("movieId").agg(F.sort_array(F.flatten(F.collect_list("terms"))).alias("terms")))
    terms = movies.select(F.explode(F.transform("terms", lambda term, i: F.struct(
        term.alias("term"), (~term.eqNullSafe(F.get("terms", i - 1))).cast("long").alias("first")))).alias("one"))
    return (terms.select("one.*").where(F.col("term") != "").groupBy("term")
            .agg(F.sum("first").alias("movie_count"), F.count(F.lit(1)).alias("occurrences")))


def movie_language_roles(raw_movie_language: DataFrame, raw_language: DataFrame,
                         raw_language_role: DataFrame) -> DataFrame:
    """Each movie's languages with the role each plays and both names.

    Names are taken from each id's latest delivery; a NULL role id keeps its
    row with a NULL role name.
    """
    links = (raw_movie_language.where(F.col("movieId").isNotNull() & F.col("languageId").isNotNull())
             .select(F.col("movieId").alias("movie_id"), F.col("languageId").alias("language_id"),
                     F.col("languageRoleId").alias("role_id")).distinct())
    languages = latest_version(raw_language, "languageId", "file_date",
                               ["languageId", "file_date", "languageName"]) \
        .select(F.col("languageId").alias("language_id"), F.col("languageName").alias("language_name"))
    roles = latest_version(raw_language_role, "roleId", "file_date",
                           ["roleId", "file_date", "languageRole"]) \
        .select(F.col("roleId").alias("role_id"), F.col("languageRole").alias("role_name"))
    return (links.join(languages, "language_id", "left").join(roles, "role_id", "left")
            .select("movie_id", "language_id", "role_id", "language_name", "role_name"))


# Bridge tables with their dimension label, id column and dimension table.
BRIDGE_DIMENSIONS = {
    "movie_cast": ("person", "person_id", "person"),
    "movie_genre": ("genre", "genre_id", "genre"),
    "movie_language": ("language", "language_id", "languages"),
    "movie_company": ("company", "company_id", "production_company"),
    "production_country": ("country", "country_id", "country"),
}


def bridge_orphans(silver: Silver) -> DataFrame:
    """Orphaned bridge rows per bridge, missing side and delivery."""
    frames = []
    for bridge, (label, key, dim) in BRIDGE_DIMENSIONS.items():
        counts = orphan_counts(silver[bridge], {
            "movie": ("movie_id", silver["movies"].select("movie_id")),
            label: (key, silver[dim].select(key)),
        })
        frames.append(counts.select(F.lit(bridge).alias("bridge"), "missing", "file_date",
                                    "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quarantine_reason() -> F.Column:
    """The first failing check of a delivered movie row, or NULL if it passes."""
    return (F.when(F.col("movieId").isNull(), F.lit("missing_id"))
            .when(F.col("budget").isNotNull() & ~is_whole_int32_text("budget"), F.lit("bad_budget"))
            .when(F.col("revenue").isNotNull() & ~is_number_text("revenue"), F.lit("bad_revenue"))
            .when(F.col("releaseDate").isNotNull() & strict_date("releaseDate").isNull(),
                  F.lit("bad_release_date")))


def approx_distinct_performers_by_year(current: DataFrame, cast: DataFrame,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct performers per release year.

    ``movie_count`` (movies with at least one credit) is exact.
    """
    credits = cast.where(F.col("person_id").isNotNull()).select("movie_id", "person_id")
    joined = current.select("movie_id", "year_release_date").join(credits, "movie_id")
    # Two aggregates instead of one: an exact distinct count next to a sketch
    # would make Spark carry a sketch buffer for every (year, movie) group.
    performers = joined.groupBy("year_release_date").agg(
        F.approx_count_distinct("person_id", rsd).alias("performers"))
    movies = (joined.select("year_release_date", "movie_id").distinct()
              .groupBy("year_release_date").agg(F.count(F.lit(1)).alias("movie_count"))
              .withColumnRenamed("year_release_date", "__year"))
    both = performers.join(movies, performers["year_release_date"].eqNullSafe(movies["__year"]))
    return both.select("year_release_date", "performers", "movie_count")


def approx_revenue_quantiles_by_genre(current: DataFrame, movie_genre: DataFrame,
                                      genre: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of revenue per genre name.

    ``percentile_approx`` keeps a bounded summary per genre (relative rank
    error 1/accuracy); ``movie_count`` is exact.
    """
    movies = (current.select("movie_id", as_number("revenue").alias("revenue"))
              .where(F.col("revenue") > 0))
    names = genre.select("genre_id", "genre_name").distinct()
    pairs = movie_genre.select("movie_id", "genre_id").join(names, "genre_id") \
        .select("movie_id", "genre_name").distinct()
    joined = movies.join(pairs, "movie_id")
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return joined.groupBy("genre_name").agg(F.count(F.lit(1)).alias("movie_count"),
                                            q.alias("q")) \
        .select("genre_name", "movie_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def top_companies_by_links(movie_company: DataFrame, share: float = 0.01) -> DataFrame:
    """Companies linked to at least ``share`` of all distinct movie-company links.

    Counts are exact: the distinct links are counted per company with partial
    aggregation; only the total reaches the driver, as one number.  The
    threshold is compared in decimal arithmetic, so a company at exactly
    ``share`` of the links is kept.
    """
    from decimal import Decimal

    links = (movie_company.where(F.col("movie_id").isNotNull() & F.col("company_id").isNotNull())
             .select("movie_id", "company_id").distinct())
    per_company = links.groupBy("company_id").agg(F.count(F.lit(1)).alias("movies"))
    total = per_company.agg(F.sum("movies")).first()[0] or 0
    return per_company.where(F.col("movies") >= F.lit(Decimal(str(share)) * total))
