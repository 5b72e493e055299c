"""Reports over the gold tables: top-k budget and revenue summaries,
a yearly leaderboard and a title listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import mean_2dp
from reelhouse.operators.relational import group_summary, top_k

DEFAULT_YEARS = (2010, 2015)
TITLE_LISTING_COLUMNS = ["movie_id", "country_id", "company_id", "title", "budget", "revenue",
                         "duration_time", "release_date", "country_name", "company_name",
                         "create_date"]


def _in_years(df: DataFrame, years: tuple[int, int]) -> DataFrame:
    lo, hi = years
    return df.where(F.col("year_release_date").between(lo, hi))


def top_by_revenue(facts: DataFrame, key: str, count_name: str,
                   years: tuple[int, int] = DEFAULT_YEARS, k: int = 10,
                   per_movie: bool = False) -> DataFrame:
    """The ``k`` groups of ``key`` with the largest total revenue.

    Over fact rows released within ``years`` (inclusive).  By default a movie
    counts once per fact row, so once per partner of the other dimension;
    with ``per_movie`` the rows are first reduced to distinct (key, movie)
    values.  Ties are broken by the group name, NULLs last.
    """
    rows = _in_years(facts, years)
    if per_movie:
        rows = rows.select(key, "movie_id", "year_release_date", "budget", "revenue").distinct()
    summary = group_summary(rows, key, count_name, count_all=per_movie)
    ordered = top_k(summary, [F.desc_nulls_last("total_revenue"), F.asc_nulls_last(key)], k)
    return ordered.select(key, count_name, "total_budget", "avg_budget", "total_revenue",
                          "avg_revenue")


def top_countries(facts: DataFrame, years=DEFAULT_YEARS, k: int = 10,
                  per_movie: bool = False) -> DataFrame:
    return top_by_revenue(facts, "country_name", "total_country", years, k, per_movie)


def top_companies(facts: DataFrame, years=DEFAULT_YEARS, k: int = 10,
                  per_movie: bool = False) -> DataFrame:
    return top_by_revenue(facts, "company_name", "total_company", years, k, per_movie)


def country_totals(ranking: DataFrame, years=DEFAULT_YEARS, k: int = 10) -> DataFrame:
    """Second-level summary of the country ranking: its yearly totals summed.

    ``total_country`` counts ranking rows (one per year and delivery).
    """
    rows = _in_years(ranking, years)
    summary = rows.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("total_country"),
        F.sum("total_budget").alias("total_budget"),
        mean_2dp("total_budget").alias("avg_budget"),
        F.sum("total_revenue").alias("total_revenue"),
        mean_2dp("total_revenue").alias("avg_revenue"))
    ordered = top_k(summary, [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("country_name")], k)
    return ordered.select("country_name", "total_country", "total_budget", "avg_budget",
                          "total_revenue", "avg_revenue")


def leaderboard(ranking: DataFrame, year: int = 2015) -> DataFrame:
    """One release year of a ranking, in rank order (then delivery, then name, NULLs last)."""
    return (ranking.where(F.col("year_release_date") == year)
            .orderBy("rank", "create_date", F.asc_nulls_last(ranking.columns[1])))


def title_listing(country_company: DataFrame) -> DataFrame:
    """The movie, country and company listing ordered by title, NULL titles first."""
    return country_company.select(*TITLE_LISTING_COLUMNS).orderBy(F.asc_nulls_first("title"))
