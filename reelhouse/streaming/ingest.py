"""Streams of deliveries merged into stored tables, trigger by trigger.

A landing folder receives each delivery as new Parquet files (the delivered columns plus
``file_date``).  Every trigger merges its rows into tables that always hold the current state:
the silver movies, each person's current name, the credits joined to their movies, and the
yearly country totals.

Merging the same rows twice gives the same table.  So a trigger that is repeated after a
failure, and a delivery that lands again under new file names, change nothing.  Tables that are merged by key are
partitioned by a hash of the key, and a trigger rewrites only the partitions that its keys fall into.  Links, which
never change, are only added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelhouse.datasets import DATASETS, silver_table_schema
from reelhouse.functions import as_number
from reelhouse.operators.loads import append, recover, replace_table, staged_rewrite, write_into_partitions
from reelhouse.operators.relational import latest_version
from reelhouse.plans.analyses import CURRENT_COLUMNS
from reelhouse.plans.silver import silver_rows
from reelhouse.sources import fs
from reelhouse.sources.tables import TableStore

# The silver movies table itself, so the gold jobs of the store read the streamed rows.
SILVER_MOVIES = DATASETS["movie"].silver_table
LANDED_FILES = "landed_movie_files"
CURRENT_PERSONS = "current_persons"
CURRENT_MOVIES = "current_movies"
CREDITS = "credits"
CREDITED_MOVIES = "credited_movies"
MOVIE_COUNTRIES = "movie_countries"
COUNTRY_NAMES = "country_names"
PARTIAL_TOTALS = "country_totals_by_slice"
COUNTRY_TOTALS = "country_totals"

PERSON_COLUMNS = ["person_id", "name", "file_date"]
TOTAL_KEYS = ["year_release_date", "country_name"]
SLICES = 8


def delivery_stream(spark: SparkSession, landing: str, dataset: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered rows from the Parquet files landing below ``landing``.

    The landing folder is created if absent, so a query can be started
    before the first delivery arrives.
    """
    fs.make_folder(spark, landing)
    ds = DATASETS[dataset]
    schema = T.StructType(ds.raw_schema.fields + [T.StructField("file_date", T.StringType())])
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def merge_stream(store: TableStore, rows: DataFrame, checkpoint: str, available_now: bool,
                 merge: Callable[[TableStore, DataFrame, int], None]) -> StreamingQuery:
    """Run ``merge(store, rows, batch_id)`` for every trigger.

    With ``available_now`` the query processes what has landed and stops; otherwise it keeps running.
    """

    def trigger(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge(TableStore(batch.sparkSession, store.root), batch, batch_id)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(trigger).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def merge_keyed(store: TableStore, table: str, rows: DataFrame, key: str,
                merged: Callable[[DataFrame], DataFrame], slices: int = SLICES) -> set[int]:
    """Merge rows into a table partitioned by a hash of their key; returns the partitions touched.

    ``merged`` gives the new content from the old rows and the arriving ones together.
    """
    rows = rows.where(F.col(key).isNotNull())
    schema = T.StructType([*rows.schema.fields, T.StructField("slice", T.IntegerType())])
    rows = rows.withColumn("slice", F.pmod(F.xxhash64(key), F.lit(slices)).cast("int"))
    touched = {r[0] for r in rows.select("slice").distinct().collect()}
    if touched:
        store.declare(table, schema, ("slice",))
        recover(store, table)
        old = store.read(table).where(F.col("slice").isin(sorted(touched)))
        both = old.unionByName(rows).drop("slice")
        content = merged(both).withColumn("slice", F.pmod(F.xxhash64(key), F.lit(slices)).cast("int"))
        staged_rewrite(store, table, content.select(schema.fieldNames()), "slice", sorted(touched))
    return touched


def add_links(store: TableStore, table: str, rows: DataFrame) -> set[int]:
    """Append the distinct links of movies that a table does not hold yet; returns the partitions that ``rows`` fall into.

    A trigger repeated after it wrote some of its links adds the others.
    """
    rows = rows.where("movie_id IS NOT NULL").withColumn("slice", F.pmod(F.xxhash64("movie_id"), F.lit(SLICES)).cast("int"))
    touched = {r[0] for r in rows.select("slice").distinct().collect()}
    if touched:
        store.declare(table, rows.schema, ("slice",))
        append(store, table, rows.subtract(_part(store, table, touched).select(rows.columns)), ["slice"])
    return touched


def _derive(store: TableStore, table: str, content: DataFrame, touched: Iterable[int]) -> None:
    """Replace the partitions of a table that is worked out from others."""
    store.declare(table, content.schema, ("slice",))
    recover(store, table)
    staged_rewrite(store, table, content, "slice", sorted(touched))


def _part(store: TableStore, table: str, touched: Iterable[int]) -> DataFrame:
    return store.read(table).where(F.col("slice").isin(sorted(touched)))


def _streams(store: TableStore, landings: dict[str, str], files_per_trigger: int | None) -> DataFrame:
    """The silver rows of several datasets as one stream, each marked with its dataset."""
    # current_timestamp() is fixed per trigger: each one gets its own load time.
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        silver_rows(delivery_stream(store.spark, landing, name, files_per_trigger), name, "dev", F.current_timestamp())
        .withColumn("dataset", F.lit(name)) for name, landing in landings.items()])


# ---------------------------------------------------------------------------
# silver movies


def start_movie_ingest(store: TableStore, landing: str, checkpoint: str, environment: str = "dev",
                       files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Load arriving movie deliveries into the silver movies table, one row for each delivered row.

    A file is known by a checksum of its rows, so one that lands again under another name is left out.  (Two files
    of one delivery with exactly the same rows count as one.)  Each trigger owns its partitions, which a
    repeated trigger writes again.  A store whose movies are streamed leaves the movie step out of its weekly runs.
    """
    stream = delivery_stream(store.spark, landing, "movie", files_per_trigger).withColumn(
        "file", F.col("_metadata.file_path"))
    names = silver_table_schema(DATASETS["movie"]).fieldNames()
    rows = stream.select("file", "file_date", F.xxhash64(*DATASETS["movie"].raw_schema.fieldNames(), "file_date").alias("hash"),
                         F.struct(*DATASETS["movie"].raw_schema.fieldNames()).alias("row"))

    def merge(store: TableStore, batch: DataFrame, batch_id: int) -> None:
        files = (batch.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.bit_xor("hash").alias("mixed"),
                                           F.sum(F.col("hash").cast("decimal(38,0)")).alias("total"))
                 .groupBy("rows", "mixed", "total").agg(F.min("file").alias("file")))
        store.declare(LANDED_FILES, T.StructType([*files.schema.fields, T.StructField("trigger", T.LongType())]), ("trigger",))
        known = store.read(LANDED_FILES).where(F.col("trigger") != batch_id).drop("file", "trigger")
        fresh = files.join(known, ["rows", "mixed", "total"], "left_anti").checkpoint()
        loaded = silver_rows(batch.join(fresh.select("file"), "file", "left_semi").select("row.*", "file_date"),
                             "movie", environment, F.current_timestamp())
        store.declare(SILVER_MOVIES, loaded.schema, ("file_date",))
        (loaded.select(*names, F.lit(batch_id).alias("trigger")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("file_date", "trigger").parquet(store.path(SILVER_MOVIES)))
        fresh.write.mode("overwrite").parquet(f"{store.path(LANDED_FILES)}/trigger={batch_id}")

    return merge_stream(store, rows, checkpoint, available_now, merge)


# ---------------------------------------------------------------------------
# current persons


def start_current_persons(store: TableStore, landing: str, checkpoint: str,
                          files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep one row per non-NULL person: the name from the latest delivery that brought it."""

    def merge(store: TableStore, batch: DataFrame, batch_id: int) -> None:
        merge_keyed(store, CURRENT_PERSONS, batch.select(PERSON_COLUMNS), "person_id",
                    lambda rows: latest_version(rows, "person_id", "file_date", PERSON_COLUMNS))

    return merge_stream(store, _streams(store, {"person": landing}, files_per_trigger), checkpoint, available_now, merge)


# ---------------------------------------------------------------------------
# movies with their credits and countries


def _merge_movies(store: TableStore, batch: DataFrame) -> set[int]:
    return merge_keyed(store, CURRENT_MOVIES, batch.where("dataset = 'movie'").select(CURRENT_COLUMNS), "movie_id",
                       lambda rows: latest_version(rows, "movie_id", "file_date", CURRENT_COLUMNS))


def start_credited_movies(store: TableStore, landings: dict[str, str], checkpoint: str,
                          files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep every credit joined to the current version of its movie.

    ``landings`` names the folders of ``movie`` and ``movie_cast``.  Both are remembered, so a credit that arrives
    any number of deliveries before or after its movie joins as soon as both are there.
    """
    columns = ["movie_id", "person_id", "character_name"]

    def merge(store: TableStore, batch: DataFrame, batch_id: int) -> None:
        touched = _merge_movies(store, batch) | add_links(
            store, CREDITS, batch.where("dataset = 'movie_cast'").select(columns))
        if touched and store.is_declared(CREDITS) and store.is_declared(CURRENT_MOVIES):
            joined = _part(store, CREDITS, touched).join(
                _part(store, CURRENT_MOVIES, touched).select("movie_id", "title"), "movie_id")
            rows = joined.select(*columns, "title", "slice")
            store.declare(CREDITED_MOVIES, rows.schema, ("slice",))
            # No partition loses all its rows, because credits and movies stay.
            write_into_partitions(rows, store.path(CREDITED_MOVIES), "slice")

    return merge_stream(store, _streams(store, landings, files_per_trigger), checkpoint, available_now, merge)


def start_country_totals(store: TableStore, landings: dict[str, str], checkpoint: str, min_year: int = 2015,
                         files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep movies, budget and revenue per release year and country name.

    ``landings`` names the folders of ``movie``, ``production_country`` and ``country``.  Totals are kept for each
    partition of the movies and worked out again for those that a trigger touches, so a
    corrected movie takes its old values back.  A country counts under every name it was delivered with.
    """

    def merge(store: TableStore, batch: DataFrame, batch_id: int) -> None:
        touched = _merge_movies(store, batch) | add_links(
            store, MOVIE_COUNTRIES, batch.where("dataset = 'production_country' AND country_id IS NOT NULL")
            .select("movie_id", "country_id"))
        names = batch.where("dataset = 'country'").select("country_id", "country_name").distinct()
        known = store.read(COUNTRY_NAMES).drop("slice") if store.is_declared(COUNTRY_NAMES) else names.limit(0)
        if not names.exceptAll(known).isEmpty():
            merge_keyed(store, COUNTRY_NAMES, names, "country_id", DataFrame.distinct, slices=1)
            touched = set(range(SLICES))  # a new name can concern any movie
        if not touched or not all(map(store.is_declared, (CURRENT_MOVIES, MOVIE_COUNTRIES, COUNTRY_NAMES))):
            return
        pairs = (_part(store, MOVIE_COUNTRIES, touched).join(store.read(COUNTRY_NAMES).drop("slice"), "country_id")
                 .select("movie_id", "country_name").distinct())
        movies = _part(store, CURRENT_MOVIES, touched).where(F.col("year_release_date") >= min_year)
        _derive(store, PARTIAL_TOTALS, movies.join(pairs, "movie_id").groupBy("slice", *TOTAL_KEYS).agg(
            F.count(F.lit(1)).alias("movie_count"), F.sum("budget").alias("total_budget"),
            F.sum(as_number("revenue")).alias("total_revenue")), touched)
        replace_table(store, COUNTRY_TOTALS, store.read(PARTIAL_TOTALS).groupBy(*TOTAL_KEYS).agg(
            *[F.sum(c).alias(c) for c in ("movie_count", "total_budget", "total_revenue")]))

    return merge_stream(store, _streams(store, landings, files_per_trigger), checkpoint, available_now, merge)
