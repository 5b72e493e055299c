"""The weekly run: load one delivery end to end.

``run_weekly`` loads the twelve silver datasets for a delivery, builds the
five gold tables from the stored silver tables, saves the five reports and
returns the row counts per table and delivery.  Names and links that arrive
late also correct the gold rows of earlier deliveries, so after each run a gold
table holds what one build over all loaded deliveries gives.  Every step is a
restart-safe load (see :mod:`reelhouse.operators.loads`), so a run that
stopped part way is simply started again for the same delivery, and running
a finished delivery again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.datasets import DATASETS
from reelhouse.operators.loads import append, merge_columns, refresh_table, replace_partitions, replace_table
from reelhouse.operators.quality import batch_counts
from reelhouse.operators.relational import latest_per_key, latest_version
from reelhouse.plans import gold, reports
from reelhouse.plans.silver import Silver, load_silver
from reelhouse.session import work_root
from reelhouse.sources.deliveries import delivery_dates, read_raw
from reelhouse.sources.tables import TableStore

SILVER_STEPS = [f"silver:{name}" for name in DATASETS]
GOLD_STEPS = ["gold:movie_genre_language", "gold:country_company", "gold:genre_ranking",
              "gold:country_ranking", "gold:movie_facts"]
REPORT_STEPS = ["report:top_countries", "report:top_companies", "report:country_totals",
                "report:year_leaderboard", "report:titles"]
STEPS = SILVER_STEPS + GOLD_STEPS + REPORT_STEPS

# Gold tables under the names audits report them by.
GOLD_TABLES = {
    gold.MOVIE_GENRE_LANGUAGE: "gold_movie_genre_language",
    gold.COUNTRY_COMPANY: "gold_country_company",
    gold.GENRE_RANKING: "gold_genre_ranking",
    gold.COUNTRY_RANKING: "gold_country_ranking",
}

CUMULATIVE_FACTS = "results_movie_cumulative"
FACT_CONFLICTS = "results_movie_conflicts"
REPORT_HISTORY = "report_history"


def _day(file_date: str, load_time) -> dt.date:
    if load_time is None:
        return dt.date.fromisoformat(file_date)
    if isinstance(load_time, str):
        load_time = dt.datetime.fromisoformat(load_time)
    return load_time.date() if isinstance(load_time, dt.datetime) else load_time


def run_weekly(silver_store: TableStore, gold_store: TableStore, raw_root: str, file_date: str,
               environment: str = "dev", load_time=None,
               steps: Sequence[str] | None = None, parallelism: int = 4, read=read_raw) -> None:
    """Run the steps of one weekly delivery (all of them by default).

    ``read(spark, raw_root, dataset, file_date)`` gives the delivered rows:
    :func:`~reelhouse.sources.read_raw` from Parquet tables (the default) or
    :func:`~reelhouse.sources.read_delivery_files` from dated CSV and JSON files.

    Silver loads, then gold builds, then reports: the steps within each phase
    are independent of each other, so up to ``parallelism`` of them are
    submitted to Spark at once from a thread pool.  The first failing step
    fails the run.
    """
    wanted = list(STEPS if steps is None else steps)
    unknown = set(wanted) - set(STEPS)
    if unknown:
        raise ValueError(f"unknown steps {sorted(unknown)}")
    silver = Silver.stored(silver_store)
    for phase in (SILVER_STEPS, GOLD_STEPS, REPORT_STEPS):
        todo = [s for s in phase if s in wanted]
        if not todo:
            continue
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = [pool.submit(_run_step, step, silver_store, gold_store, silver, raw_root,
                                   file_date, environment, load_time, read) for step in todo]
            for future in futures:
                future.result()


def _run_step(step: str, silver_store: TableStore, gold_store: TableStore, silver: Silver,
              raw_root: str, file_date: str, environment: str, load_time, read) -> None:
    kind, name = step.split(":")
    if kind == "silver":
        delivery = read(silver_store.spark, raw_root, name, file_date)
        load_silver(silver_store, name, delivery, file_date, environment, load_time)
    elif step == "gold:movie_genre_language":
        movies = gold.changed_movies(silver, file_date, ["language", "genre"])
        rows = gold.movie_genre_language(gold.of_movies(silver, movies))
        gold.save_movies(gold_store, gold.MOVIE_GENRE_LANGUAGE, rows,
                         ["movie_id", "language_id", "genre_id"])
    elif step == "gold:country_company":
        movies = gold.changed_movies(silver, file_date, ["country"], ["movie_company"])
        rows = gold.country_company(gold.of_movies(silver, movies))
        gold.save_movies(gold_store, gold.COUNTRY_COMPANY, rows,
                         ["movie_id", "country_id", "company_id"])
    elif step == "gold:genre_ranking":
        # A year and genre keeps its latest delivery's row, so a correction of an
        # earlier delivery is merged with all later ones.
        changed = gold.changed_deliveries(silver, "genre", file_date)
        changed = [file_date] if changed == [file_date] else None
        gold.save_latest(gold_store, gold.GENRE_RANKING,
                         gold.yearly_ranking(silver, "genre", changed),
                         ["year_release_date", "genre_name"], changed)
    elif step == "gold:country_ranking":
        changed = gold.changed_deliveries(silver, "country", file_date)
        gold.save_yearly_ranking(gold_store, gold.COUNTRY_RANKING,
                                 gold.yearly_ranking(silver, "country", changed),
                                 "country_name", changed)
    elif step == "gold:movie_facts":
        gold.rebuild_facts(gold_store, gold.movie_facts(silver, file_date),
                           _day(file_date, load_time))
    else:
        _save_report(gold_store, name)


def _save_report(store: TableStore, name: str) -> None:
    if name in ("top_countries", "top_companies"):
        facts = store.read(gold.MOVIE_FACTS)
        rows = (reports.top_countries(facts) if name == "top_countries"
                else reports.top_companies(facts))
    elif name in ("country_totals", "year_leaderboard"):
        ranking = store.read(gold.COUNTRY_RANKING)
        rows = (reports.country_totals(ranking) if name == "country_totals"
                else reports.leaderboard(ranking))
    else:
        rows = reports.title_listing(store.read(gold.COUNTRY_COMPANY))
    replace_table(store, f"report_{name}", rows)


def table_counts(silver_store: TableStore, gold_store: TableStore,
                 facts_delivery: str | None = None) -> DataFrame:
    """Rows per delivery of every written silver and gold table."""
    tables = {}
    for ds in DATASETS.values():
        if silver_store.is_declared(ds.silver_table):
            tables[ds.silver_name] = silver_store.read(ds.silver_table)
    for table, label in GOLD_TABLES.items():
        if gold_store.is_declared(table):
            tables[label] = gold_store.read(table).withColumn(
                "file_date", F.date_format("create_date", "yyyy-MM-dd"))
    if gold_store.is_declared(gold.MOVIE_FACTS) and facts_delivery is not None:
        tables["gold_movie_facts"] = gold_store.read(gold.MOVIE_FACTS).withColumn(
            "file_date", F.lit(facts_delivery))
    return batch_counts(tables)


# ---------------------------------------------------------------------------
# taking a delivery back


def withdraw_delivery(silver_store: TableStore, gold_store: TableStore, file_date: str,
                      load_time=None, parallelism: int = 4) -> list[str]:
    """Leave every table as if a delivery had never arrived; returns the deliveries that stay.

    The delivery's silver partitions are emptied.  Gold rows that it replaced come back, and
    names and links known only from it go: each gold table is refreshed from the deliveries
    left.  Withdrawing a delivery again changes nothing.
    """
    for ds in DATASETS.values():
        if silver_store.partition_exists(ds.silver_table, "file_date", file_date):
            nothing = silver_store.spark.createDataFrame([], silver_store.schema(ds.silver_table))
            replace_partitions(silver_store, ds.silver_table, nothing, "file_date", [file_date])
    silver = Silver.stored(silver_store)
    left = delivery_dates(silver["movies"])
    builds = {
        gold.MOVIE_GENRE_LANGUAGE: (gold.movie_genre_language(silver), ["movie_id", "language_id", "genre_id"]),
        gold.COUNTRY_COMPANY: (gold.country_company(silver), FACT_KEYS),
        gold.GENRE_RANKING: (gold.yearly_ranking(silver, "genre"), ["year_release_date", "genre_name"]),
        gold.COUNTRY_RANKING: (gold.yearly_ranking(silver, "country"), ["year_release_date", "country_name", "create_date"]),
    }
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for done in [pool.submit(refresh_table, gold_store, table, latest_per_key(rows, keys, "create_date"))
                     for table, (rows, keys) in builds.items()]:
            done.result()
    if left:
        gold.rebuild_facts(gold_store, gold.movie_facts(silver, left[-1]), _day(left[-1], load_time))
    else:
        refresh_table(gold_store, gold.MOVIE_FACTS, gold_store.read(gold.MOVIE_FACTS).where("false"))
    return left


# ---------------------------------------------------------------------------
# facts of every delivery

FACT_KEYS = ["movie_id", "country_id", "company_id"]
FACT_PARTS = 16


def cumulative_facts(silver: Silver, delivery: str) -> DataFrame:
    """One delivery's facts, one row per (movie, country, company), with ``versions``.

    Names come from each id's latest delivered row.  Where the delivery holds
    a movie with different values, ``versions`` counts them and the row takes the
    largest (year, then budget, then revenue).
    """
    countries = latest_version(silver["country"], "country_id", "file_date",
                               ["country_id", "file_date", "country_name"])
    companies = latest_version(silver["production_company"], "company_id", "file_date",
                               ["company_id", "file_date", "company_name"])
    named = {**silver, "country": countries, "production_company": companies}
    values = F.struct("year_release_date", "budget", "revenue", "country_name", "company_name")
    # Fact rows are distinct, so a key's rows are its versions.
    return (gold.movie_facts(named, delivery).groupBy(*FACT_KEYS)
            .agg(F.max(values).alias("picked"), F.count(F.lit(1)).alias("versions"))
            .select(*FACT_KEYS, "picked.year_release_date", "picked.country_name",
                    "picked.company_name", "picked.budget", "picked.revenue", "versions"))


def merge_facts(store: TableStore, silver: Silver, delivery: str) -> None:
    """Merge one delivery's facts into the cumulative table, stamped with its day.

    Keys that the delivery holds with different values are listed in the
    table ``results_movie_conflicts``, partitioned by delivery.
    """
    work_root(store.spark)
    # Partitioned by movie, so that a delivery rewrites the parts that its movies fall into.
    part = F.pmod(F.xxhash64("movie_id"), F.lit(FACT_PARTS)).cast("int")
    facts = cumulative_facts(silver, delivery).withColumn("part", part).checkpoint()
    conflicts = (facts.where("versions > 1").select(*FACT_KEYS, "versions")
                 .withColumn("file_date", F.lit(delivery)))
    replace_partitions(store, FACT_CONFLICTS, conflicts, "file_date", [delivery])
    merge_columns(store, CUMULATIVE_FACTS, facts.drop("versions"), [*FACT_KEYS, "part"],
                  dt.date.fromisoformat(delivery), partition_by="part")


# ---------------------------------------------------------------------------
# report history


def save_report_history(store: TableStore, silver: Silver, delivery: str) -> None:
    """Append a delivery's top countries and companies to the history, once."""
    if store.partition_exists(REPORT_HISTORY, "file_date", delivery):
        return
    facts = gold.movie_facts(silver, delivery)
    found = []
    for report, name, top in (("countries", "country_name", reports.top_countries),
                              ("companies", "company_name", reports.top_companies)):
        place = F.row_number().over(Window.orderBy(F.desc_nulls_last("total_revenue"),
                                                   F.asc_nulls_last(name)))
        found.append(top(facts).select(F.lit(report).alias("report"), place.alias("position"),
                                       F.col(name).alias("name"), "total_revenue",
                                       F.lit(delivery).alias("file_date")))
    # One small file, so a run that stops leaves either all rows or none.
    append(store, REPORT_HISTORY, found[0].union(found[1]).coalesce(1), ["file_date"])


def report_moves(history: DataFrame, deliveries: Sequence[str]) -> DataFrame:
    """The history with each entry's position in the delivery before (NULL if it had none)."""
    following = F.create_map(*[F.lit(d) for pair in zip(deliveries, deliveries[1:]) for d in pair]) \
        if len(deliveries) > 1 else F.lit(None).cast("map<string,string>")
    before = history.select(F.col("report").alias("r"), F.try_element_at(following, "file_date").alias("d"),
                            F.col("name").alias("n"), F.col("position").alias("previous_position"))
    same = (F.col("report") == F.col("r")) & (F.col("file_date") == F.col("d")) & F.col("name").eqNullSafe(F.col("n"))
    return (history.join(before, same, "left")
            .select("report", "file_date", "position", "name", "total_revenue", "previous_position"))
