"""The whole catalogue seen at once: documents, totals, master companies, related movies.

All functions read the silver tables across every delivery.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import as_number
from reelhouse.functions.text import normalise_title
from reelhouse.operators.graph import connected_components
from reelhouse.operators.relational import latest_version
from reelhouse.plans.analyses import movies_current

Silver = Mapping[str, DataFrame]

# Lists of a movie document: id column, list of ids, list of names, bridge, dimension, name column.
DOCUMENT_LISTS = [
    ("genre_id", "genre_ids", "genres", "movie_genre", "genre", "genre_name"),
    ("language_id", "language_ids", "languages", "movie_language", "languages", "language_name"),
    ("country_id", "country_ids", "countries", "production_country", "country", "country_name"),
    ("company_id", "company_ids", "companies", "movie_company", "production_company", "company_name"),
]


def _links(bridge: DataFrame, key: str) -> DataFrame:
    return (bridge.where(F.col("movie_id").isNotNull() & F.col(key).isNotNull())
            .select("movie_id", key).distinct())


def _named_lists(links: DataFrame, dimension: DataFrame, key: str, name: str, ids: str, names: str,
                 order: list[str]) -> DataFrame:
    """Per movie the linked ids in ``order`` and, beside them, their latest names."""
    latest = latest_version(dimension, key, "file_date", [key, "file_date", name]).drop("file_date")
    listed = F.array_sort(F.collect_list(F.struct(*order, name)))
    return (links.join(latest, key, "left").groupBy("movie_id").agg(listed.alias("listed"))
            .select("movie_id", F.col(f"listed.{key}").alias(ids), F.col(f"listed.{name}").alias(names)))


def movie_documents(silver: Silver, raw_cast: DataFrame) -> DataFrame:
    """One document per movie with its genres, languages, countries, companies and cast.

    Ids are in ascending order, performers in billing order (their smallest
    ``castOrder``, those without one last).  A list is empty if nothing is linked.
    """
    docs = movies_current(silver).select("movie_id", "title", "year_release_date")
    lists = []
    for key, ids, names, bridge, dimension, name in DOCUMENT_LISTS:
        lists.append(_named_lists(_links(silver[bridge], key), silver[dimension], key, name, ids, names, [key]))
    billed = (raw_cast.where(F.col("movieId").isNotNull() & F.col("personId").isNotNull())
              .groupBy(F.col("movieId").alias("movie_id"), F.col("personId").alias("person_id"))
              .agg(F.min("castOrder").alias("place"))
              .withColumn("unplaced", F.col("place").isNull()))
    lists.append(_named_lists(billed, silver["person"], "person_id", "name", "person_ids", "performers",
                              ["unplaced", "place", "person_id"]))
    for found in lists:
        ids, names = found.columns[1:]
        docs = (docs.join(found, "movie_id", "left")
                .withColumns({ids: F.coalesce(ids, F.array().cast("array<bigint>")),
                              names: F.coalesce(names, F.array().cast("array<string>"))}))
    return docs


def _split(name: str, values: Column) -> Column:
    """The total and each value: an array of (by, value) with ``by`` false for the total."""
    total = F.struct(F.lit(False).alias("by"), F.lit(None).cast("bigint").alias("value"))
    each = F.transform(values, lambda v: F.struct(F.lit(True).alias("by"), v.cast("bigint").alias("value")))
    return F.explode(F.concat(F.array(total), each)).alias(name)


def revenue_cube(silver: Silver) -> DataFrame:
    """Movies, budget and revenue by release year, genre and country with all subtotals.

    A movie takes the values of its latest delivery and is copied once to each
    group it belongs to, so plain sums count it once per group and nothing has to be
    made distinct afterwards.  Without genres or countries it counts under NULL.
    """
    per_delivery = (silver["movies"].where(F.col("movie_id").isNotNull()).groupBy("movie_id", "file_date")
                    .agg(F.max("year_release_date").alias("year"), F.max("budget").alias("budget"),
                         F.max(as_number("revenue")).alias("revenue")))
    movies = (per_delivery.groupBy("movie_id")
              .agg(F.max(F.struct("file_date", "year", "budget", "revenue")).alias("m"))
              .select("movie_id", "m.year", "m.budget", "m.revenue"))
    nothing = F.array(F.lit(None).cast("bigint"))
    for bridge, key in (("movie_genre", "genre_id"), ("production_country", "country_id")):
        ids = silver[bridge].where(F.col(key).isNotNull()).groupBy("movie_id").agg(F.collect_set(key).alias(key))
        movies = movies.join(ids, "movie_id", "left").withColumn(key, F.coalesce(key, nothing))
    groups = (movies.select("budget", "revenue", "genre_id", "country_id", _split("y", F.array("year")))
              .select("budget", "revenue", "country_id", "y", _split("g", F.col("genre_id")))
              .select("budget", "revenue", "y", "g", _split("c", F.col("country_id"))))
    return (groups.groupBy(F.col("y.by").alias("by_year"), F.col("g.by").alias("by_genre"),
                           F.col("c.by").alias("by_country"),
                           F.col("y.value").cast("int").alias("year_release_date"),
                           F.col("g.value").alias("genre_id"), F.col("c.value").alias("country_id"))
            .agg(F.count(F.lit(1)).alias("movie_count"), F.sum("budget").alias("total_budget"),
                 F.sum("revenue").alias("total_revenue")))


def company_master(silver: Silver) -> DataFrame:
    """Companies that ever shared a normalised name, under the smallest id of their group.

    ``movie_count`` is the number of movies of the whole group.
    """
    companies = silver["production_company"].where(F.col("company_id").isNotNull())
    named = (companies.select("company_id", normalise_title("company_name").alias("norm_name"))
             .where("norm_name <> ''"))
    groups = connected_components(named, "company_id", "norm_name")
    links = silver["movie_company"].where(F.col("company_id").isNotNull()).select("company_id", "movie_id").distinct()
    masters = (companies.select("company_id").union(links.select("company_id")).distinct()
               .join(groups, "company_id", "left")
               .select("company_id", F.coalesce("component", "company_id").alias("master_id")))
    films = (links.where(F.col("movie_id").isNotNull()).join(masters, "company_id")
             .select("master_id", "movie_id").distinct()
             .groupBy("master_id").agg(F.count(F.lit(1)).alias("movie_count")))
    return (masters.join(films, "master_id", "left")
            .select("company_id", "master_id",
                    F.coalesce("movie_count", F.lit(0)).cast("bigint").alias("movie_count")))


def related_movies(cast: DataFrame, excluded: tuple[int, ...] = (1,), least: float = 0.1) -> DataFrame:
    """Pairs of movies whose shared performers weigh at least ``least`` together.

    A performer with c movies weighs 1/c.  With a movie's performers sorted from rare to
    busy, the first one that a pair shares must be followed, itself included, by a
    weight of at least ``least`` in both casts.  Only such credits bring movies
    together, so busy performers, which come last, hardly ever do, and no pair is missed.
    Only the ids of one cast travel with a pair.
    """
    credits = _links(cast, "person_id").where(~F.col("person_id").isin(list(excluded)))
    movies = credits.groupBy("person_id").agg(F.count(F.lit(1)).alias("c"))
    credits = credits.join(movies, "person_id")
    slack = 1e-9
    busiest_first = Window.partitionBy("movie_id").orderBy(F.desc("c"), F.desc("person_id"))
    leading = (credits.withColumn("rest", F.sum(1 / F.col("c")).over(
                   busiest_first.rowsBetween(Window.unboundedPreceding, 0)))
               .where(F.col("rest") >= least - 2 * slack).where("c > 1").select("movie_id", "person_id"))
    a = leading.withColumnRenamed("movie_id", "movie_a")
    b = leading.withColumnRenamed("movie_id", "movie_b")
    pairs = a.join(b, "person_id").where("movie_a < movie_b").select("movie_a", "movie_b").distinct()
    casts = (credits.where("c > 1").groupBy("movie_id")
             .agg(F.collect_list(F.struct("c", "person_id")).alias("people")))
    # Bound to a name, the common ids are worked out once for each pair.
    both = F.transform(F.array(F.array_intersect("ids_a", "people_b.person_id")), lambda ids: F.filter(
        "people_b", lambda one: F.array_contains(ids, one["person_id"])))[0]
    score = F.aggregate("both", F.lit(0.0), lambda total, one: total + 1 / one["c"])
    return (pairs.join(casts.select(F.col("movie_id").alias("movie_a"), F.col("people.person_id").alias("ids_a")), "movie_a")
            .join(casts.toDF("movie_b", "people_b"), "movie_b")
            .select("movie_a", "movie_b", both.alias("both"))
            .select("movie_a", "movie_b", F.size("both").alias("shared"), score.alias("score"))
            .where(F.col("score") >= least - slack))
