"""Gold layer: joined and ranked tables built from one or more deliveries.

Every builder takes the silver tables and a list of delivery dates (``None``
for all).  Deliveries are independent of each other, so several are built
in one pass with ``file_date`` as an extra join and grouping key instead of
one job per delivery.  Movies and bridges are cut to the delivery; the
dimensions they are labelled with are read across every delivery.

The ``save_*`` functions write a builder's rows into the gold table with the
load each table uses: per-delivery rankings upsert on a key that includes
``create_date``; the other tables upsert on a key without it, so a later
delivery moves a key's rows into its own ``create_date`` partition; the fact
table is rebuilt for one delivery.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import as_number, create_date
from reelhouse.operators.loads import replace_table, upsert
from reelhouse.operators.relational import label_bridge, latest_per_key, rank_within, rank_within_large
from reelhouse.sources.deliveries import delivery_dates
from reelhouse.sources.tables import TableStore

Silver = Mapping[str, DataFrame]

MOVIE_COLUMNS = ["movie_id", "title", "budget", "popularity", "release_date", "revenue",
                 "duration_time", "movie_status", "tag_line", "vote_average", "vote_count",
                 "year_release_date", "ingestion_date", "environment", "file_date"]

# Dimensions that can label a movie in a yearly ranking:
# bridge table, dimension table, id column, name column.
RANKING_DIMENSIONS = {
    "country": ("production_country", "country", "country_id", "country_name"),
    "genre": ("movie_genre", "genre", "genre_id", "genre_name"),
    "language": ("movie_language", "languages", "language_id", "language_name"),
    "company": ("movie_company", "production_company", "company_id", "company_name"),
}

# Silver tables that the gold tables read; the first group has rows per movie.
MOVIE_TABLES = ("movies", "production_country", "movie_company", "movie_genre", "movie_language")
GOLD_SOURCES = MOVIE_TABLES + ("country", "production_company", "genre", "languages")

# Gold table names.
COUNTRY_RANKING = "result_group_movie_country"
GENRE_RANKING = "results_genres_ranking"
GENRE_SAMPLE = "results_genres_sample"
MOVIE_GENRE_LANGUAGE = "results_mov_genres_language"
COUNTRY_COMPANY = "results_country_prod_company"
MOVIE_FACTS = "results_movie"


def _in(df: DataFrame, deliveries: Sequence[str] | None) -> DataFrame:
    if deliveries is None:
        return df
    return df.where(F.col("file_date").isin(list(deliveries)))


def delivery_movies(silver: Silver, deliveries: Sequence[str] | None,
                    min_year: int | None = None) -> DataFrame:
    """Silver movie rows of the deliveries, released in ``min_year`` or later.

    A NULL year never passes the bound.
    """
    movies = _in(silver["movies"], deliveries)
    if min_year is not None:
        movies = movies.where(F.col("year_release_date") >= min_year)
    return movies


def yearly_ranking(silver: Silver, dimension: str, deliveries: Sequence[str] | None = None,
                   min_year: int = 2015) -> DataFrame:
    """Budget and revenue totals per release year and dimension name, ranked.

    For each delivery: its movies since ``min_year`` join the distinct
    (movie, name) pairs of its bridge rows (names from every delivery of the
    dimension); repeated movie rows count each time.  Totals are summed per
    (year, name); revenue text is read as a number and non-numbers are
    skipped.  The dense rank orders by total budget, then total revenue,
    both descending with NULLs last.
    """
    bridge, dim, key, name = RANKING_DIMENSIONS[dimension]
    movies = delivery_movies(silver, deliveries, min_year).select(
        "file_date", "movie_id", "year_release_date", "budget",
        as_number("revenue").alias("revenue_value"))
    pairs = label_bridge(_in(silver[bridge], deliveries), silver[dim], key, name)
    totals = (movies.join(pairs, ["file_date", "movie_id"])
              .groupBy("file_date", "year_release_date", name)
              .agg(F.sum("budget").alias("total_budget"),
                   F.sum("revenue_value").alias("total_revenue")))
    # Companies grow with the data; the other dimensions are fixed lists.
    rank = rank_within_large if dimension == "company" else rank_within
    ranked = rank(totals, ["file_date", "year_release_date"],
                  [F.desc_nulls_last("total_budget"), F.desc_nulls_last("total_revenue")])
    return ranked.select("year_release_date", name, "total_budget", "total_revenue",
                         F.col("rank").cast("int").alias("rank"),
                         create_date("file_date").alias("create_date"))


def genre_sample(silver: Silver, deliveries: Sequence[str] | None = None,
                 min_year: int = 2015) -> DataFrame:
    """One movie row's budget and revenue per release year and genre name.

    The row with the smallest movie id (then budget, revenue) is taken.
    """
    bridge, dim, key, name = RANKING_DIMENSIONS["genre"]
    movies = delivery_movies(silver, deliveries, min_year).select(
        "file_date", "movie_id", "year_release_date", "budget", "revenue")
    pairs = label_bridge(_in(silver[bridge], deliveries), silver[dim], key, name)
    picked = (movies.join(pairs, ["file_date", "movie_id"])
              .groupBy("file_date", "year_release_date", name)
              .agg(F.min(F.struct("movie_id", "budget", "revenue")).alias("pick")))
    return picked.select("year_release_date", name, F.col("pick.budget").alias("budget"),
                         F.col("pick.revenue").alias("revenue"),
                         create_date("file_date").alias("create_date"))


def movie_genre_language(silver: Silver, deliveries: Sequence[str] | None = None,
                         min_year: int = 2000) -> DataFrame:
    """Each movie since ``min_year`` with every language and genre name it has.

    m languages and n genres give m x n rows; a movie missing either gives
    none.  When two ids share a name the smallest id is kept.
    """
    movies = delivery_movies(silver, deliveries, min_year).select(
        "file_date", "movie_id", "title", "duration_time", "release_date", "vote_average")
    languages = label_bridge(_in(silver["movie_language"], deliveries), silver["languages"],
                             "language_id", "language_name", keep_id=True)
    genres = label_bridge(_in(silver["movie_genre"], deliveries), silver["genre"],
                          "genre_id", "genre_name", keep_id=True)
    rows = movies.join(languages, ["file_date", "movie_id"]).join(genres, ["file_date", "movie_id"])
    return rows.select("movie_id", "language_id", "genre_id", "title", "duration_time",
                       "release_date", "vote_average", "language_name", "genre_name",
                       create_date("file_date").alias("create_date"))


def country_company(silver: Silver, deliveries: Sequence[str] | None = None,
                    min_year: int = 2010) -> DataFrame:
    """Each movie since ``min_year``, all its columns, with country and company names.

    Countries come from the delivery's bridge rows named from every delivery
    of the country table; companies from the companies delivered in the
    delivery, linked through the movie-company bridge of every delivery.
    """
    movies = delivery_movies(silver, deliveries, min_year).select(*MOVIE_COLUMNS)
    countries = label_bridge(_in(silver["production_country"], deliveries), silver["country"],
                             "country_id", "country_name", keep_id=True)
    companies = (_in(silver["production_company"], deliveries)
                 .select("file_date", "company_id", "company_name")
                 .join(silver["movie_company"].select("movie_id", "company_id").distinct(),
                       "company_id")
                 .repartition("file_date", "movie_id")
                 .groupBy("file_date", "movie_id", "company_name")
                 .agg(F.min("company_id").alias("company_id")))
    rows = movies.join(countries, ["file_date", "movie_id"]).join(companies, ["file_date", "movie_id"])
    return rows.select(*MOVIE_COLUMNS, "country_id", "country_name", "company_name", "company_id",
                       create_date("file_date").alias("create_date"))


def movie_facts(silver: Silver, delivery: str) -> DataFrame:
    """Distinct movie x country x company facts for one delivery's movies.

    Bridges and dimensions are read across every delivery.  Each bridge is
    labelled and reduced to distinct rows before the fan-out, as the movies are, so
    repeated rows never multiply the join and its rows are distinct.
    """
    movies = delivery_movies(silver, [delivery]).select(
        "movie_id", "year_release_date", F.col("budget").cast("double").alias("budget"),
        as_number("revenue").alias("revenue")).repartition("movie_id").distinct()
    # The bridges hold every delivery: cut them to this delivery's movies first.
    silver = of_movies(silver, movies)
    countries = (silver["production_country"].select("movie_id", "country_id")
                 .join(silver["country"].select("country_id", "country_name").distinct(), "country_id")
                 .repartition("movie_id").distinct())
    companies = (silver["movie_company"].select("movie_id", "company_id")
                 .join(silver["production_company"].select("company_id", "company_name").distinct(),
                       "company_id")
                 .repartition("movie_id").distinct())
    rows = movies.join(countries, "movie_id").join(companies, "movie_id")
    return rows.select("year_release_date", "country_name", "company_name", "budget", "revenue",
                       "movie_id", "country_id", "company_id")


# ---------------------------------------------------------------------------
# late rows: what a new delivery changes in the gold rows of earlier ones


def of_movies(silver: Silver, movies: DataFrame) -> dict[str, DataFrame]:
    """The silver tables cut to the rows of the given movies (dimensions stay whole)."""
    ids = movies.select("movie_id").distinct()
    return {name: silver[name].join(ids, "movie_id", "left_semi") if name in MOVIE_TABLES
            else silver[name] for name in GOLD_SOURCES}


def newly_named(silver: Silver, dimension: str, delivery: str) -> DataFrame:
    """Ids to which ``delivery`` gives a name that no other delivery gave them."""
    _, dim, key, name = RANKING_DIMENSIONS[dimension]
    new = F.col("file_date") == delivery
    return (silver[dim].where(new).select(key, name)
            .subtract(silver[dim].where(~new).select(key, name)).select(key).distinct())


def changed_deliveries(silver: Silver, dimension: str, delivery: str) -> list[str]:
    """``delivery`` and the others whose yearly ranking its new names change."""
    bridge, _, key, _ = RANKING_DIMENSIONS[dimension]
    relabelled = silver[bridge].join(newly_named(silver, dimension, delivery), key, "left_semi")
    return sorted({delivery, *delivery_dates(relabelled)})


def changed_movies(silver: Silver, delivery: str, dimensions: Sequence[str],
                   late_bridges: Sequence[str] = ()) -> DataFrame:
    """Ids of the movies whose joined rows ``delivery`` can change.

    These are the movies it brings, those linked to an id that it names anew
    in one of ``dimensions``, and those it links in one of ``late_bridges``
    (bridges that the joined table reads across deliveries).
    """
    found = [_in(silver[table], [delivery]) for table in ("movies", *late_bridges)]
    for dimension in dimensions:
        bridge, _, key, _ = RANKING_DIMENSIONS[dimension]
        found.append(silver[bridge].join(newly_named(silver, dimension, delivery), key, "left_semi"))
    return reduce(DataFrame.union, [df.select("movie_id") for df in found]).distinct()


# ---------------------------------------------------------------------------
# saving


def save_yearly_ranking(store: TableStore, table: str, rows: DataFrame, name: str,
                        deliveries: Sequence[str] | None = None) -> None:
    """Upsert a per-delivery ranking on (year, name, create_date)."""
    upsert(store, table, rows, ["year_release_date", name, "create_date"],
           partition_by="create_date", partitions=deliveries)


def save_latest(store: TableStore, table: str, rows: DataFrame, keys: Sequence[str],
                deliveries: Sequence[str] | None = None) -> None:
    """Upsert on ``keys`` across ``create_date`` partitions.

    When ``rows`` span several deliveries, each key keeps the rows of its
    latest delivery, exactly as running the deliveries one after another.
    """
    if deliveries is None or len(deliveries) > 1:
        rows = latest_per_key(rows, keys, "create_date")
    upsert(store, table, rows, keys, partition_by="create_date", partitions=deliveries)


def save_movies(store: TableStore, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
    """Replace all rows of the movies in ``rows``, which span every delivery.

    Each of ``keys`` keeps the rows of its latest delivery, as in :func:`save_latest`.
    """
    upsert(store, table, latest_per_key(rows, keys, "create_date"), ["movie_id"],
           partition_by="create_date")


def stamped_facts(rows: DataFrame, day) -> DataFrame:
    """Fact rows as inserted on ``day``: with that ``created_date`` and a NULL ``updated_date``."""
    return rows.select("*", F.lit(day).cast("date").alias("created_date"),
                       F.lit(None).cast("date").alias("updated_date"))


def rebuild_facts(store: TableStore, rows: DataFrame, day) -> None:
    """Empty the fact table (creating it if absent) and load one delivery."""
    replace_table(store, MOVIE_FACTS, stamped_facts(rows, day))
