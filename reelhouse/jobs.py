"""Runnable jobs over a folder of delivered tables.

Each job takes a session and ``root``, the folder holding the delivered
Parquet tables (``raw_movie.parquet``, ``raw_country.parquet``, ...), replays
every delivery found there in date order, and returns the resulting table
or report as a DataFrame.  Jobs that write tables do so in a fresh folder
below the session's shared work folder (``spark.checkpoint.dir``).
Read-only analyses use the silver tables derived lazily from the
deliveries (see :class:`reelhouse.plans.silver.Silver`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.datasets import DATASETS
from reelhouse.operators.relational import latest_per_key
from reelhouse.plans import bronze, gold, reports
from reelhouse.plans.silver import Silver, load_silver
from reelhouse.session import new_run_dir, work_root
from reelhouse.sources.deliveries import delivery_dates, read_raw
from reelhouse.sources.tables import TableStore

ENVIRONMENT = "dev"


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


def deliveries(spark: SparkSession, root: str) -> list[str]:
    """Delivery dates of the movie dataset, oldest first."""
    return delivery_dates(read_raw(spark, root, "movie"))


# ---------------------------------------------------------------------------
# bronze


def _bronze(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    store = _store(spark, f"bronze_{dataset}")
    return bronze.land(store, dataset, read_raw(spark, root, dataset))


def bronze_movies(spark, root):
    """Movie deliveries landed as bronze: 13 delivered columns, delivered values."""
    return _bronze(spark, root, "movie")


def bronze_language(spark, root):
    """Language list landed as bronze: id and name."""
    return _bronze(spark, root, "language")


def bronze_genre(spark, root):
    """Genre list landed as bronze: id and name."""
    return _bronze(spark, root, "genre")


def bronze_countries(spark, root):
    """Country list landed as bronze: id, ISO code and name."""
    return _bronze(spark, root, "country")


def bronze_person(spark, root):
    """Persons landed as bronze with the nested name as forename and surname, created once."""
    return _bronze(spark, root, "person")


def bronze_movie_genre(spark, root):
    """Movie-genre links landed as bronze."""
    return _bronze(spark, root, "movie_genre")


def bronze_movie_cast(spark, root):
    """Cast credits landed as bronze with character, gender and billing order."""
    return _bronze(spark, root, "movie_cast")


def bronze_language_role(spark, root):
    """Language role list landed as bronze."""
    return _bronze(spark, root, "language_role")


def bronze_production_company(spark, root):
    """Company deliveries landed as bronze: company_id and company_name."""
    return _bronze(spark, root, "production_company")


def bronze_movie_company(spark, root):
    """Movie-company links landed as bronze: movie_id and company_id."""
    return _bronze(spark, root, "movie_company")


def bronze_movie_languages(spark, root):
    """Movie-language links landed as bronze with the role id."""
    return _bronze(spark, root, "movie_language")


def bronze_production_country(spark, root):
    """Movie-country links landed as bronze."""
    return _bronze(spark, root, "production_country")


# ---------------------------------------------------------------------------
# silver


def load_all_deliveries(spark: SparkSession, root: str, dataset: str,
                        store: TableStore | None = None) -> DataFrame:
    """Load every delivery of one dataset into its silver table, in date order."""
    store = store or _store(spark, f"silver_{dataset}")
    raw = read_raw(spark, root, dataset)
    for file_date in delivery_dates(raw):
        load_silver(store, dataset, raw, file_date, ENVIRONMENT)
    return store.read(DATASETS[dataset].silver_table)


def load_all_datasets(spark: SparkSession, root: str) -> TableStore:
    """Load every delivery of all twelve datasets; returns the store of silver tables."""
    from concurrent.futures import ThreadPoolExecutor

    store = _store(spark, "silver")
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda dataset: load_all_deliveries(spark, root, dataset, store), DATASETS))
    return store


def silver_movies(spark, root):
    """Every movie delivery loaded into silver: parsed release date and year, upsert per delivery."""
    return load_all_deliveries(spark, root, "movie")


def silver_languages(spark, root):
    """Every language delivery loaded into silver, replacing that delivery's partition."""
    return load_all_deliveries(spark, root, "language")


def silver_genre(spark, root):
    """Every genre delivery loaded into silver, replacing that delivery's partition."""
    return load_all_deliveries(spark, root, "genre")


def silver_country(spark, root):
    """Every country delivery loaded into silver by upsert on the country id."""
    return load_all_deliveries(spark, root, "country")


def silver_person(spark, root):
    """Every person delivery loaded into silver with one name column, by upsert on the person id."""
    return load_all_deliveries(spark, root, "person")


def silver_movie_genre(spark, root):
    """Every movie-genre delivery loaded into silver by upsert on movie and genre."""
    return load_all_deliveries(spark, root, "movie_genre")


def silver_movie_cast(spark, root):
    """Every cast delivery loaded into silver (movie, person, character) by upsert on movie and person."""
    return load_all_deliveries(spark, root, "movie_cast")


def silver_language_role(spark, root):
    """Every language role delivery loaded into silver, replacing that delivery's partition."""
    return load_all_deliveries(spark, root, "language_role")


def silver_production_company(spark, root):
    """Every company delivery loaded into silver by upsert on the company id."""
    return load_all_deliveries(spark, root, "production_company")


def silver_movie_company(spark, root):
    """Every movie-company delivery loaded into silver by upsert on movie and company."""
    return load_all_deliveries(spark, root, "movie_company")


def silver_movie_language(spark, root):
    """Every movie-language delivery loaded into silver without the role, by upsert on movie and language."""
    return load_all_deliveries(spark, root, "movie_language")


def silver_production_country(spark, root):
    """Every movie-country delivery loaded into silver by upsert on movie and country."""
    return load_all_deliveries(spark, root, "production_country")


# ---------------------------------------------------------------------------
# gold


def gold_country_ranking(spark, root):
    """Country ranking per release year for every delivery, saved per delivery."""
    store = _store(spark, "gold_country_ranking")
    dates = deliveries(spark, root)
    rows = gold.yearly_ranking(Silver.derived(spark, root, ENVIRONMENT), "country", dates)
    gold.save_yearly_ranking(store, gold.COUNTRY_RANKING, rows, "country_name", dates)
    return store.read(gold.COUNTRY_RANKING)


def gold_genre_ranking(spark, root):
    """Genre ranking per release year; a later delivery overwrites a year and genre."""
    store = _store(spark, "gold_genre_ranking")
    dates = deliveries(spark, root)
    rows = gold.yearly_ranking(Silver.derived(spark, root, ENVIRONMENT), "genre", dates)
    gold.save_latest(store, gold.GENRE_RANKING, rows, ["year_release_date", "genre_name"], dates)
    return store.read(gold.GENRE_RANKING)


def gold_genre_sample(spark, root):
    """One movie's budget and revenue per release year and genre."""
    store = _store(spark, "gold_genre_sample")
    dates = deliveries(spark, root)
    rows = gold.genre_sample(Silver.derived(spark, root, ENVIRONMENT), dates)
    gold.save_latest(store, gold.GENRE_SAMPLE, rows, ["year_release_date", "genre_name"], dates)
    return store.read(gold.GENRE_SAMPLE)


def gold_movie_genre_language(spark, root):
    """Movies since 2000 with their language and genre names."""
    store = _store(spark, "gold_movie_genre_language")
    dates = deliveries(spark, root)
    rows = gold.movie_genre_language(Silver.derived(spark, root, ENVIRONMENT), dates)
    gold.save_latest(store, gold.MOVIE_GENRE_LANGUAGE, rows,
                     ["movie_id", "language_id", "genre_id"], dates)
    return store.read(gold.MOVIE_GENRE_LANGUAGE)


def gold_country_company(spark, root):
    """Movies since 2010 with every movie column and country and company names."""
    store = _store(spark, "gold_country_company")
    dates = deliveries(spark, root)
    rows = gold.country_company(Silver.derived(spark, root, ENVIRONMENT), dates)
    gold.save_latest(store, gold.COUNTRY_COMPANY, rows,
                     ["movie_id", "country_id", "company_id"], dates)
    return store.read(gold.COUNTRY_COMPANY)


def gold_movie_facts(spark, root):
    """The movie x country x company fact table rebuilt for the latest delivery."""
    store = _store(spark, "gold_movie_facts")
    latest = deliveries(spark, root)[-1]
    rows = gold.movie_facts(Silver.derived(spark, root, ENVIRONMENT), latest)
    gold.rebuild_facts(store, rows, latest)
    return store.read(gold.MOVIE_FACTS)


def language_yearly_ranking(spark, root):
    """Language ranking per release year for every delivery."""
    silver = Silver.derived(spark, root, ENVIRONMENT)
    return gold.yearly_ranking(silver, "language", None)


def company_yearly_ranking(spark, root):
    """Production-company ranking per release year for every delivery."""
    silver = Silver.derived(spark, root, ENVIRONMENT)
    return gold.yearly_ranking(silver, "company", None)


# ---------------------------------------------------------------------------
# reports


def _latest_facts(spark, root) -> DataFrame:
    latest = deliveries(spark, root)[-1]
    return gold.movie_facts(Silver.derived(spark, root, ENVIRONMENT), latest)


def report_top_countries(spark, root):
    """Top ten countries by revenue for 2010-2015 over the latest delivery's fact rows."""
    return reports.top_countries(_latest_facts(spark, root))


def report_top_companies(spark, root):
    """Top ten production companies by revenue for 2010-2015 over the latest delivery's fact rows."""
    return reports.top_companies(_latest_facts(spark, root))


def report_top_countries_per_movie(spark, root):
    """Top ten countries by revenue for 2010-2015, each movie counted once per country."""
    return reports.top_countries(_latest_facts(spark, root), per_movie=True)


def report_top_companies_per_movie(spark, root):
    """Top ten companies by revenue for 2010-2015, each movie counted once per company."""
    return reports.top_companies(_latest_facts(spark, root), per_movie=True)


def report_country_totals(spark, root):
    """Top ten countries by their yearly ranking totals summed over 2010-2015."""
    ranking = gold.yearly_ranking(Silver.derived(spark, root, ENVIRONMENT), "country", None)
    return reports.country_totals(ranking)


def report_year_leaderboard(spark, root):
    """The 2015 rows of the country ranking, in rank order."""
    ranking = gold.yearly_ranking(Silver.derived(spark, root, ENVIRONMENT), "country", None)
    return reports.leaderboard(ranking, 2015)


def report_titles(spark, root):
    """Movies with country, company, money and dates, ordered by title."""
    rows = gold.country_company(Silver.derived(spark, root, ENVIRONMENT), None)
    latest = latest_per_key(rows, ["movie_id", "country_id", "company_id"], "create_date")
    return reports.title_listing(latest)


# ---------------------------------------------------------------------------
# audits


def audit_raw_counts(spark, root):
    """Rows per delivery of every delivered dataset, before loading."""
    from reelhouse.operators.quality import batch_counts

    tables = {name: read_raw(spark, root, name) for name in DATASETS}
    return batch_counts(tables, label="dataset")


def audit_batch_counts(spark, root):
    """Rows per delivery of every silver table as stored by the load."""
    from reelhouse.operators.quality import batch_counts

    store = load_all_datasets(spark, root)
    return batch_counts({d.silver_name: store.read(d.silver_table) for d in DATASETS.values()})


def load_reconciliation(spark, root, store: TableStore | None = None):
    """Stored silver rows against the delivered rows: missing and unexpected copies.

    Loads every delivery first unless ``store`` holds loaded tables.
    """
    from functools import reduce

    from pyspark.sql import functions as F

    from reelhouse.operators.quality import reconcile

    store = store or load_all_datasets(spark, root)
    delivered = Silver.derived(spark, root, ENVIRONMENT)
    checked = []
    for ds in DATASETS.values():
        columns = ds.silver_schema.fieldNames() + ["file_date"]
        gaps = reconcile(delivered[ds.silver_table].select(*columns), store.read(ds.silver_table).select(*columns))
        checked.append(gaps.select(F.lit(ds.silver_name).alias("table_name"), "*"))
    return reduce(DataFrame.union, checked)


def delivery_profile(spark, root):
    """How filled and varied each delivered column is, with its most frequent value."""
    from functools import reduce

    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from reelhouse.operators.quality import column_profile

    profiles = []
    for name, ds in DATASETS.items():
        columns = {}
        for field in ds.raw_schema.fields:
            inner = field.dataType.fieldNames() if isinstance(field.dataType, T.StructType) else [None]
            columns |= {path: path for path in (f"{field.name}.{i}" if i else field.name for i in inner)}
        profiles.append(column_profile(read_raw(spark, root, name), columns)
                        .select(F.lit(ds.raw_table.removeprefix("raw_")).alias("dataset"), "*"))
    return reduce(DataFrame.union, profiles)


def load_delivery_files(spark, files_root, null_value: str = ""):
    """Load all twelve datasets from dated CSV and JSON files; summary of each stored table.

    ``files_root`` holds one folder per delivery date.  In CSV files a field
    equal to ``null_value`` is NULL.
    """
    from functools import partial, reduce

    from pyspark.sql import functions as F

    from reelhouse.operators.quality import content_summary
    from reelhouse.plans.batch import SILVER_STEPS, run_weekly
    from reelhouse.sources.deliveries import delivery_folders, read_delivery_files

    silver_store, gold_store = _weekly_stores(spark, "delivery_files")
    for file_date in delivery_folders(spark, files_root):
        run_weekly(silver_store, gold_store, files_root, file_date, ENVIRONMENT, steps=SILVER_STEPS,
                   read=partial(read_delivery_files, null_value=null_value))
    return reduce(DataFrame.union, [
        content_summary(silver_store.read(ds.silver_table), ds.silver_schema.fieldNames())
        .select(F.lit(ds.silver_name).alias("table_name"), "*") for ds in DATASETS.values()])


def load_checked_files(spark, files_root, datasets=("movie_genre", "movie_company")):
    """Load files that may hold broken lines; returns those lines with file, text and reason.

    Sound lines reach the silver tables.  The others are kept in one table for each dataset, partitioned by
    delivery, so that loading a delivery again replaces its broken lines too.
    """
    from functools import reduce

    from pyspark.sql import functions as F

    from reelhouse.operators.loads import replace_partitions
    from reelhouse.sources.checked import read_checked_lines
    from reelhouse.sources.deliveries import delivery_folders

    store = _store(spark, "checked_files")
    for file_date in delivery_folders(spark, files_root):
        for name in datasets:
            lines = read_checked_lines(spark, files_root, DATASETS[name], file_date)
            load_silver(store, name, lines.where("reason IS NULL"), file_date, ENVIRONMENT)
            replace_partitions(store, f"broken_{name}", lines.where("reason IS NOT NULL").select(
                F.lit(name).alias("dataset"), "file_date", "file", "line", "reason"), "file_date", [file_date])
    return reduce(DataFrame.unionByName, [store.read(f"broken_{name}") for name in datasets]).select(
        "dataset", "file_date", "file", "line", "reason")


def load_changed_files(spark, files_root, datasets=("movie_cast", "language", "movie_genre"), null_value: str = ""):
    """Load files whose columns may have changed; returns every change against the declared columns."""
    from reelhouse.sources.checked import column_changes, read_by_name
    from reelhouse.sources.deliveries import delivery_folders

    store, changes = _store(spark, "changed_files"), []
    for file_date in delivery_folders(spark, files_root):
        for name in datasets:
            ds = DATASETS[name]
            changes += [(name, file_date, *change) for change in column_changes(spark, files_root, ds, file_date, null_value)]
            load_silver(store, name, read_by_name(spark, files_root, ds, file_date, null_value), file_date, ENVIRONMENT)
    return spark.createDataFrame(changes, "dataset string, file_date string, column_name string, change string, "
                                          "declared_type string, found_type string, row_count bigint")


def load_strictly(spark, root, store: TableStore | None = None):
    """Load the datasets that merge by key, refusing deliveries that repeat one.

    A refused delivery leaves its table as it was.  Returns, for each table and delivery, the delivered
    rows, the keys held by more than one of them, and the rows that the table holds in the end.
    """
    from concurrent.futures import ThreadPoolExecutor
    from functools import reduce

    from pyspark.sql import functions as F

    from reelhouse.datasets import UPSERT, silver_table_schema
    from reelhouse.operators.loads import RepeatedKeyError
    from reelhouse.plans.silver import silver_rows

    store = store or _store(spark, "strict")

    def load(ds):
        raw = read_raw(spark, root, ds)
        store.declare(ds.silver_table, silver_table_schema(ds), ("file_date",))
        for file_date in delivery_dates(raw):
            try:
                load_silver(store, ds, raw, file_date, ENVIRONMENT, strict=True)
            except RepeatedKeyError:
                continue
        keys = silver_rows(raw, ds).groupBy("file_date", *ds.keys).agg(F.count(F.lit(1)).alias("rows"))
        loaded = store.read(ds.silver_table).groupBy("file_date").agg(F.count(F.lit(1)).alias("loaded_rows"))
        return (keys.groupBy("file_date").agg(F.sum("rows").alias("row_count"),
                                              F.count_if(F.col("rows") > 1).alias("repeated_keys"))
                .join(loaded, "file_date", "left")
                .select(F.lit(ds.silver_name).alias("table_name"), "file_date", "row_count", "repeated_keys",
                        F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows")))

    with ThreadPoolExecutor(max_workers=4) as pool:
        return reduce(DataFrame.union, pool.map(load, [ds for ds in DATASETS.values() if ds.load == UPSERT]))


def audit_stage_counts(spark, root):
    """Rows through the stages of the movie, language and genre join (latest delivery)."""
    from reelhouse.operators.quality import stage_counts

    latest = deliveries(spark, root)[-1]
    silver = Silver.derived(spark, root, ENVIRONMENT)

    def of(df):
        return df.where(df["file_date"] == latest)

    return stage_counts({
        "movies": of(silver["movies"]),
        "movie_language": of(silver["movie_language"]),
        "movie_genre": of(silver["movie_genre"]),
        "movies_since_2000": gold.delivery_movies(silver, [latest], 2000),
        "result": gold.movie_genre_language(silver, [latest]),
    })


def _gold_movie_genre_language_rows(spark, root):
    rows = gold.movie_genre_language(Silver.derived(spark, root, ENVIRONMENT), None)
    return latest_per_key(rows, ["movie_id", "language_id", "genre_id"], "create_date")


def audit_duplicate_groups(spark, root):
    """Repeated (title, language, genre, delivery) groups of the language-genre table."""
    from reelhouse.operators.quality import duplicate_groups

    return duplicate_groups(_gold_movie_genre_language_rows(spark, root),
                            ["title", "language_name", "genre_name", "create_date"])


def window_duplicate_rows(spark, root):
    """Silver movie rows whose id repeats within a delivery, with the repeat count."""
    from reelhouse.operators.quality import duplicate_rows

    movies = Silver.derived(spark, root, ENVIRONMENT)["movies"]
    return duplicate_rows(movies, ["movie_id", "file_date"],
                          ["movie_id", "title", "budget", "release_date", "revenue",
                           "year_release_date", "file_date"])


def audit_duplicate_gap(spark, root):
    """Total, distinct and repeated rows of silver movies (load time ignored)."""
    from reelhouse.operators.quality import duplicate_summary

    movies = Silver.derived(spark, root, ENVIRONMENT)["movies"]
    return duplicate_summary(movies, exclude=["ingestion_date"])


def table_row_counts(spark, root):
    """Row counts of three silver tables under the labels the project uses."""
    from reelhouse.operators.quality import table_counts

    silver = Silver.derived(spark, root, ENVIRONMENT)
    return table_counts({"movies": silver["movies"], "genres": silver["movie_genre"],
                         "languages": silver["language_role"]})


def distinct_release_years(spark, root):
    """The first twenty distinct release years of silver movies (NULL first)."""
    from pyspark.sql import functions as F

    movies = Silver.derived(spark, root, ENVIRONMENT)["movies"]
    return (movies.select("year_release_date").distinct()
            .orderBy(F.asc_nulls_first("year_release_date")).limit(20))


def movie_preview(spark, root):
    """The five bronze movie rows with the smallest ids."""
    from pyspark.sql import functions as F

    rows = bronze.bronze_rows(read_raw(spark, root, "movie"), "movie")
    return (rows.select("movieId", "title", "budget", "releaseDate", "revenue")
            .orderBy(F.asc_nulls_last("movieId"), "title", "budget", "releaseDate", "revenue")
            .limit(5))


def table_read_by_path(spark, root):
    """Load silver genre, then read it back by its storage location."""
    from reelhouse.sources.tables import read_path

    store = _store(spark, "table_read_by_path")
    load_all_deliveries(spark, root, "genre", store)
    return read_path(spark, store.path(DATASETS["genre"].silver_table))


DEDUP_TABLES = ("production_country", "movie_company", "country", "production_company")


def dedup_tables(spark, root):
    """Load four silver tables, rewrite each without whole-row duplicates, report."""
    import logging
    from concurrent.futures import ThreadPoolExecutor

    from reelhouse.operators.loads import dedup_table

    store = _store(spark, "dedup_tables")

    def one(dataset):
        ds = DATASETS[dataset]
        try:
            load_all_deliveries(spark, root, dataset, store)
            before, after = dedup_table(store, ds.silver_table)
            return ds.silver_name, before, after, "ok"
        except Exception:
            logging.getLogger(__name__).exception("deduplicating %s failed", ds.silver_name)
            return ds.silver_name, None, None, "failed"

    with ThreadPoolExecutor(max_workers=len(DEDUP_TABLES)) as pool:
        results = list(pool.map(one, DEDUP_TABLES))
    return spark.createDataFrame(
        results, "table_name string, rows_before bigint, rows_after bigint, status string")


def bridge_orphans(spark, root):
    """Bridge rows per delivery pointing to a movie or dimension never delivered."""
    from reelhouse.plans import analyses

    return analyses.bridge_orphans(Silver.derived(spark, root, ENVIRONMENT))


# ---------------------------------------------------------------------------
# catalogue analyses


def movies_current(spark, root):
    """The latest delivered version of every movie."""
    from reelhouse.plans import analyses

    return analyses.movies_current(Silver.derived(spark, root, ENVIRONMENT))


def yearly_release_summary(spark, root):
    """Current movies per release year: count, total budget, total revenue."""
    from reelhouse.plans import analyses

    return analyses.yearly_release_summary(movies_current(spark, root))


def cast_size_per_movie(spark, root):
    """Distinct credited performers of every current movie."""
    from reelhouse.plans import analyses

    silver = Silver.derived(spark, root, ENVIRONMENT)
    return analyses.cast_size_per_movie(analyses.movies_current(silver), silver["movie_cast"])


def person_filmography(spark, root):
    """Distinct movies of every credited performer, with the performer's current name."""
    from reelhouse.plans import analyses

    silver = Silver.derived(spark, root, ENVIRONMENT)
    return analyses.person_filmography(silver["movie_cast"], silver["person"])


def movie_batch_changes(spark, root):
    """Every delivered movie classed new, changed or unchanged against its previous delivery."""
    from reelhouse.plans import analyses

    return analyses.movie_batch_changes(Silver.derived(spark, root, ENVIRONMENT)["movies"])


def country_name_history(spark, root):
    """Dated naming versions of every country across deliveries."""
    from reelhouse.plans import analyses

    return analyses.country_name_history(Silver.derived(spark, root, ENVIRONMENT)["country"])


def duplicate_titles(spark, root):
    """Current movies sharing a normalised title and release year under different ids."""
    from reelhouse.plans import analyses

    return analyses.duplicate_titles(movies_current(spark, root))


def genre_pair_counts(spark, root):
    """Current movies per pair of genres found together on a movie."""
    from reelhouse.plans import analyses

    silver = Silver.derived(spark, root, ENVIRONMENT)
    return analyses.genre_pair_counts(analyses.movies_current(silver), silver["movie_genre"],
                                      silver["genre"])


def overview_term_counts(spark, root):
    """Movies using each overview term, and the term's occurrences."""
    from reelhouse.plans import analyses

    return analyses.overview_term_counts(read_raw(spark, root, "movie"))


def movie_language_roles(spark, root):
    """Each movie's languages with the name of the role each plays."""
    from reelhouse.plans import analyses

    return analyses.movie_language_roles(read_raw(spark, root, "movie_language"),
                                         read_raw(spark, root, "language"),
                                         read_raw(spark, root, "language_role"))


def approx_distinct_performers_by_year(spark, root):
    """Estimated distinct performers per release year, with exact movie counts."""
    from reelhouse.plans import analyses

    silver = Silver.derived(spark, root, ENVIRONMENT)
    return analyses.approx_distinct_performers_by_year(analyses.movies_current(silver),
                                                       silver["movie_cast"])


def approx_revenue_quantiles_by_genre(spark, root):
    """Approximate revenue median and 90th percentile per genre."""
    from reelhouse.plans import analyses

    silver = Silver.derived(spark, root, ENVIRONMENT)
    return analyses.approx_revenue_quantiles_by_genre(analyses.movies_current(silver),
                                                      silver["movie_genre"], silver["genre"])


def approx_top_companies(spark, root):
    """Companies holding at least 1% of the distinct movie-company links, with link counts."""
    from reelhouse.plans import analyses

    return analyses.top_companies_by_links(Silver.derived(spark, root, ENVIRONMENT)["movie_company"])


def movie_quarantine(spark, root):
    """Check every delivered movie row; load passing rows, set failing ones aside."""
    from pyspark.sql import functions as F

    from reelhouse.operators.loads import replace_partitions
    from reelhouse.plans import analyses

    store = _store(spark, "movie_quarantine")
    raw = read_raw(spark, root, "movie")
    checked = raw.withColumn("reason", analyses.quarantine_reason())
    for file_date in delivery_dates(raw):
        delivery = checked.where(F.col("file_date") == file_date)
        load_silver(store, "movie", delivery.where(F.col("reason").isNull()), file_date, ENVIRONMENT)
        replace_partitions(store, "movie_quarantine", delivery.where(F.col("reason").isNotNull()),
                           "file_date", [file_date])
    return checked.select("movieId", "file_date", "reason")


# ---------------------------------------------------------------------------
# weekly runs


def _weekly_stores(spark, label):
    root = new_run_dir(spark, label)
    return TableStore(spark, f"{root}/silver"), TableStore(spark, f"{root}/gold")


def weekly_batch_run(spark, root):
    """Run every delivery end to end, in date order; row counts per table and delivery."""
    from reelhouse.plans.batch import run_weekly, table_counts

    silver_store, gold_store = _weekly_stores(spark, "weekly_batch_run")
    dates = deliveries(spark, root)
    for file_date in dates:
        run_weekly(silver_store, gold_store, root, file_date, ENVIRONMENT)
    return table_counts(silver_store, gold_store, dates[-1])


def delivery_withdrawal(spark, root, file_date: str = "2024-12-23"):
    """Run every delivery, then take one back; row counts per table and delivery before and after."""
    from pyspark.sql import functions as F

    from reelhouse.plans.batch import GOLD_STEPS, SILVER_STEPS, run_weekly, table_counts, withdraw_delivery

    silver_store, gold_store = _weekly_stores(spark, "delivery_withdrawal")
    dates = deliveries(spark, root)
    for date in dates:
        run_weekly(silver_store, gold_store, root, date, ENVIRONMENT, steps=SILVER_STEPS + GOLD_STEPS)
    # Counted before the tables change.
    before = table_counts(silver_store, gold_store, dates[-1]).checkpoint()
    left = withdraw_delivery(silver_store, gold_store, file_date)
    after = table_counts(silver_store, gold_store, left[-1] if left else None)
    return (before.withColumnRenamed("row_count", "rows_before")
            .join(after.withColumnRenamed("row_count", "rows_after"), ["table_name", "file_date"], "full")
            .select("table_name", "file_date", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                    F.coalesce("rows_after", F.lit(0)).alias("rows_after")))


def batch_restart(spark, root):
    """Every delivery run; the last one stops half way and is started again.

    The finished last delivery is then run once more, which must change
    nothing; the counts equal those of an uninterrupted run.
    """
    from reelhouse.plans.batch import STEPS, run_weekly, table_counts

    silver_store, gold_store = _weekly_stores(spark, "batch_restart")
    dates = deliveries(spark, root)
    for file_date in dates[:-1]:
        run_weekly(silver_store, gold_store, root, file_date, ENVIRONMENT)
    last = dates[-1]
    run_weekly(silver_store, gold_store, root, last, ENVIRONMENT, steps=STEPS[: len(STEPS) // 2])
    run_weekly(silver_store, gold_store, root, last, ENVIRONMENT)
    run_weekly(silver_store, gold_store, root, last, ENVIRONMENT)
    return table_counts(silver_store, gold_store, last)


def gold_movie_facts_cumulative(spark, root):
    """Facts of every delivery merged into one table with created and updated days.

    One run per delivery, in date order, merges that delivery's facts by
    (movie, country, company) without emptying the table.  Keys that a
    delivery holds with different values are merged once and listed in a
    table beside it.
    """
    from reelhouse.plans.batch import CUMULATIVE_FACTS, merge_facts

    store = _store(spark, "gold_movie_facts_cumulative")
    silver = Silver.derived(spark, root, ENVIRONMENT)
    for file_date in deliveries(spark, root):
        merge_facts(store, silver, file_date)
    return store.read(CUMULATIVE_FACTS).drop("part")


def report_history(spark, root):
    """Top-ten reports of every weekly run, with each entry's position the week before."""
    from reelhouse.plans.batch import REPORT_HISTORY, report_moves, save_report_history

    store = _store(spark, "report_history")
    silver = Silver.derived(spark, root, ENVIRONMENT)
    dates = deliveries(spark, root)
    for file_date in dates:
        save_report_history(store, silver, file_date)
    return report_moves(store.read(REPORT_HISTORY), dates)


# ---------------------------------------------------------------------------
# the whole catalogue


def movie_documents(spark, root):
    """One document per movie with the names of everything linked to it."""
    from reelhouse.plans import catalogue

    return catalogue.movie_documents(Silver.derived(spark, root, ENVIRONMENT), read_raw(spark, root, "movie_cast"))


def revenue_cube(spark, root):
    """Movies, budget and revenue by year, genre and country with all subtotals."""
    from reelhouse.plans import catalogue

    return catalogue.revenue_cube(Silver.derived(spark, root, ENVIRONMENT))


def company_master(spark, root):
    """One master id for companies delivered under several ids with the same name."""
    from reelhouse.plans import catalogue

    return catalogue.company_master(Silver.derived(spark, root, ENVIRONMENT))


def similar_movies(spark, root):
    """Pairs of movies related through shared performers, rare ones weighing more."""
    from reelhouse.plans import catalogue

    return catalogue.related_movies(Silver.derived(spark, root, ENVIRONMENT)["movie_cast"], PLACEHOLDER_PERFORMERS)


# Which companies earn most on their budgets; zero budgets and revenues are unknown ones.
COMPANY_RETURN_SQL = """
SELECT company_id, COUNT(DISTINCT movie_id) AS movie_count, SUM(budget) AS total_budget,
       SUM(revenue) AS total_revenue, SUM(revenue) / SUM(budget) AS return_ratio
FROM (SELECT DISTINCT company_id, movie_id, budget, revenue FROM gold_movie_facts
      WHERE budget > 0 AND revenue > 0)
GROUP BY company_id
ORDER BY return_ratio DESC, company_id
"""


def sql_over_catalogue(spark, root, statement: str = COMPANY_RETURN_SQL):
    """The answer to an SQL query over the silver and gold tables.

    Tables are known as ``silver_<name>`` and ``gold_<name>``, the names that the
    jobs of this module have.  Only the tables that the query reads are built.
    """
    from reelhouse.sources.sql import query

    silver = Silver.derived(spark, root, ENVIRONMENT)
    latest = deliveries(spark, root)[-1]
    tables = {ds.silver_name: silver[ds.silver_table] for ds in DATASETS.values()}
    tables |= {
        "gold_country_ranking": gold.yearly_ranking(silver, "country"),
        "gold_genre_ranking": latest_per_key(gold.yearly_ranking(silver, "genre"),
                                             ["year_release_date", "genre_name"], "create_date"),
        "gold_genre_sample": latest_per_key(gold.genre_sample(silver), ["year_release_date", "genre_name"],
                                            "create_date"),
        "gold_movie_genre_language": _gold_movie_genre_language_rows(spark, root),
        "gold_country_company": latest_per_key(gold.country_company(silver),
                                               ["movie_id", "country_id", "company_id"], "create_date"),
        "gold_movie_facts": gold.stamped_facts(gold.movie_facts(silver, latest), latest),
    }
    return query(spark, statement, **tables)


# ---------------------------------------------------------------------------
# graphs

PLACEHOLDER_PERFORMERS = (1,)  # the "Uncredited Performer" placeholder


def _credits(spark, root, excluded=PLACEHOLDER_PERFORMERS):
    from pyspark.sql import functions as F

    cast = Silver.derived(spark, root, ENVIRONMENT)["movie_cast"]
    return (cast.where(F.col("movie_id").isNotNull() & F.col("person_id").isNotNull()
                       & ~F.col("person_id").isin(list(excluded)))
            .select("movie_id", "person_id").distinct())


def costar_components(spark, root):
    """Connected groups of performers linked by shared movies."""
    from reelhouse.operators.graph import connected_components

    return connected_components(_credits(spark, root), "person_id", "movie_id")


def costar_counts(spark, root):
    """Movies and estimated distinct co-stars of every performer.

    The co-star count is a HyperLogLog estimate built from one sketch per
    movie, so performer pairs are never listed.
    """
    from reelhouse.operators.graph import approx_neighbour_counts

    counts = approx_neighbour_counts(_credits(spark, root), "person_id", "movie_id")
    return counts.select("person_id", counts["hubs"].alias("movie_count"),
                         counts["neighbours"].alias("costars"))


def costar_distance(spark, root, start=None):
    """Co-star steps from a start performer (default: the smallest id) to every reachable one."""
    from pyspark.sql import functions as F

    from reelhouse.operators.graph import hop_distances

    credits = _credits(spark, root)
    if start is None:
        start = credits.agg(F.min("person_id")).first()[0]
    return hop_distances(credits, "person_id", "movie_id", start)


def costar_rank(spark, root):
    """PageRank of every performer over the co-star graph, where a pair is linked once."""
    from reelhouse.operators.overlap import neighbour_rank

    return neighbour_rank(_credits(spark, root), "person_id", "movie_id")


def most_similar_casts(spark, root):
    """The five movies whose casts overlap each movie's most."""
    from reelhouse.operators.overlap import most_similar_sets

    return (most_similar_sets(_credits(spark, root), "movie_id", "person_id")
            .withColumnsRenamed({"item": "movie_id", "other": "other_movie_id"}))


def similar_casts(spark, root, least: float = 0.6):
    """Pairs of movies whose casts have a Jaccard similarity of ``least`` or more."""
    from reelhouse.operators.overlap import similar_sets

    return (similar_sets(_credits(spark, root), "movie_id", "person_id", least)
            .withColumnsRenamed({"a": "movie_a", "b": "movie_b"}))


def company_coproduction_components(spark, root):
    """Connected groups of companies linked by jointly produced movies."""
    from pyspark.sql import functions as F

    from reelhouse.operators.graph import connected_components

    links = Silver.derived(spark, root, ENVIRONMENT)["movie_company"] \
        .where(F.col("movie_id").isNotNull() & F.col("company_id").isNotNull())
    return connected_components(links, "company_id", "movie_id")


# ---------------------------------------------------------------------------
# models


def _revenue_model_inputs(spark, root):
    from pyspark.sql import functions as F

    from reelhouse.functions import as_number
    from reelhouse.operators.models import revenue_features
    from reelhouse.plans import analyses

    silver = Silver.derived(spark, root, ENVIRONMENT)
    current = analyses.movies_current(silver)
    durations = (silver["movies"].where(F.col("movie_id").isNotNull())
                 .groupBy("movie_id").agg(F.max(F.struct("file_date", "duration_time")).alias("d"))
                 .select("movie_id", as_number("d.duration_time").alias("duration")))
    movies = (current.select("movie_id", "budget", "year_release_date",
                             as_number("revenue").alias("revenue"))
              .where((F.col("budget") > 0) & (F.col("revenue") > 0))
              .join(durations, "movie_id", "left"))
    genres = (silver["movie_genre"].join(silver["genre"].select("genre_id", "genre_name").distinct(),
                                         "genre_id")
              .select("movie_id", F.col("genre_name").alias("name")).distinct())
    countries = (silver["production_country"]
                 .join(silver["country"].select("country_id", "country_name").distinct(), "country_id")
                 .select("movie_id", F.col("country_name").alias("name")).distinct())
    features = revenue_features(movies, genres, countries)
    held = F.col("movie_id") % 5 == 0
    return features.where(~held), features.where(held)


def revenue_model(spark, root):
    """Revenue predicted for held-out movies (ids divisible by 5) by a model trained on the rest.

    The held-out error and that of the median baseline are saved as the table
    ``revenue_model_error`` of the run.
    """
    from reelhouse.operators.loads import replace_table
    from reelhouse.operators.models import fit_revenue_model, held_out_score, predict_revenue

    train, held_out = _revenue_model_inputs(spark, root)
    store = _store(spark, "revenue_model")
    train = train.checkpoint()
    model = fit_revenue_model(train)
    predictions = predict_revenue(model, held_out)
    score = held_out_score(predictions, held_out, train)
    replace_table(store, "revenue_model_error", spark.createDataFrame([score]))
    return predictions


def movie_clusters(spark, root, k: int = 8):
    """Current movies grouped by budget, revenue, runtime, year and genres (k-means)."""
    from pyspark.sql import functions as F

    from reelhouse.functions import as_number
    from reelhouse.operators.models import cluster_movies
    from reelhouse.plans import analyses

    silver = Silver.derived(spark, root, ENVIRONMENT)
    current = analyses.movies_current(silver)
    runtime = (silver["movies"].where(F.col("movie_id").isNotNull())
               .groupBy("movie_id").agg(F.max(F.struct("file_date", "duration_time")).alias("d"))
               .select("movie_id", as_number("d.duration_time").alias("runtime")))
    genres = (silver["movie_genre"].join(silver["genre"].select("genre_id", "genre_name").distinct(),
                                         "genre_id")
              .groupBy("movie_id").agg(F.collect_set("genre_name").alias("genres")))
    def positive_log(c):
        return F.when(c > 0, F.log(c))

    features = (current.join(runtime, "movie_id", "left").join(genres, "movie_id", "left")
                .select("movie_id",
                        positive_log(F.col("budget").cast("double")).alias("log_budget"),
                        positive_log(as_number("revenue")).alias("log_revenue"),
                        "runtime", F.col("year_release_date").cast("double").alias("year"),
                        F.coalesce("genres", F.array().cast("array<string>")).alias("genres")))
    work_root(spark)
    return cluster_movies(features.checkpoint(), k)


def _genre_tagging_inputs(spark, root):
    from pyspark.sql import functions as F

    from reelhouse.functions.text import fold_text
    from reelhouse.operators.relational import latest_version

    silver = Silver.derived(spark, root, ENVIRONMENT)
    raw = read_raw(spark, root, "movie").select(F.col("movieId").alias("movie_id"), "file_date",
                                                "overview")
    docs = (latest_version(raw, "movie_id", "file_date", ["movie_id", "file_date", "overview"])
            .where(F.col("overview").isNotNull())
            .select("movie_id", fold_text("overview").alias("text")))
    labels = (silver["movie_genre"].join(silver["genre"].select("genre_id", "genre_name").distinct(),
                                         "genre_id")
              .where(F.col("movie_id").isNotNull() & F.col("genre_name").isNotNull())
              .select("movie_id", "genre_name").distinct())
    return docs, labels


def genre_from_overview(spark, root):
    """The three most likely genres of every current movie with an overview.

    A genre tagger is learned from the folded overview text of every movie
    with delivered genre links, then applied to every movie with an
    overview, so movies delivered without genres get tagged too.
    """
    from reelhouse.operators.models import fit_genre_tagger, tag_genres

    docs, labels = _genre_tagging_inputs(spark, root)
    work_root(spark)
    docs = docs.checkpoint()
    weights, priors = fit_genre_tagger(docs, labels)
    return tag_genres(weights, priors, docs)


# ---------------------------------------------------------------------------
# named tables, totals kept by changes, searches and careers

LINKED = {"movie_genre": ("genre_id", "genre_count"), "movie_language": ("language_id", "language_count"),
          "production_country": ("country_id", "country_count"), "movie_company": ("company_id", "company_count"),
          "movie_cast": ("person_id", "performer_count")}


def catalogue_tables(spark, root, database: str = "catalogue"):
    """Save movies and their links as named tables, and count from them what each movie is linked to.

    The tables are bucketed by movie, so the counts and the joins move no rows.
    """
    from pyspark.sql import functions as F

    from reelhouse.sources.catalog import Catalog

    silver, catalog = Silver.derived(spark, root, ENVIRONMENT), Catalog(spark, database)
    movies = catalog.save(silver["movies"], "silver_movies", bucket_by="movie_id")
    described = movies.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    for table, (key, name) in LINKED.items():
        links = catalog.save(silver[table], f"silver_{table}", bucket_by="movie_id")
        counts = links.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count_distinct(key).alias(name))
        described = described.join(counts, "movie_id", "left")
    return described.na.fill(0)


def country_total_changes(spark, root):
    """Yearly country totals after each delivery, and how new and corrected movies moved them."""
    from reelhouse.plans.totals import KEYS, SUMS, TABLE, update_country_totals

    silver, store, previous = Silver.derived(spark, root, ENVIRONMENT), _store(spark, "country_totals"), None
    for file_date in deliveries(spark, root):
        update_country_totals(store, silver["movies"], silver["production_country"], file_date, previous)
        previous = file_date
    return store.read(TABLE).select("file_date", *KEYS, *SUMS)


def overview_search(spark, root, queries):
    """The best movies for each query, a list of words or phrases, from a stored index of all overviews."""
    from reelhouse.plans.search import build_overview_index, search_overviews

    store = _store(spark, "overview_index")
    build_overview_index(store, read_raw(spark, root, "movie"))
    return search_overviews(store, queries)


def performer_careers(spark, root):
    """Every performer's movies and revenue by year, with running totals."""
    from reelhouse.plans import careers

    return careers.performer_careers(Silver.derived(spark, root, ENVIRONMENT)["movies"], _credits(spark, root))


def release_competition(spark, root):
    """Rivals of the same genre that opened within a week of each movie, and their budgets."""
    from reelhouse.plans import careers

    silver = Silver.derived(spark, root, ENVIRONMENT)
    return careers.release_competition(silver["movies"], silver["movie_genre"])
