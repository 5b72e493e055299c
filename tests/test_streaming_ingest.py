"""Streams keep stored tables current, whatever lands twice or out of order.

All movies, persons and credits are made up for the tests.
"""

from collections import Counter

from pyspark.sql import types as T

from reelhouse.datasets import DATASETS
from reelhouse.sources.tables import TableStore
from reelhouse.streaming import ingest

WEEKS = ("2024-12-16", "2024-12-23", "2024-12-30")


def land(spark, landing, dataset, rows, file_date, folder=None):
    """Rows of the first delivered columns; the other columns are NULL."""
    fields = DATASETS[dataset].raw_schema.fields
    full = [tuple(r) + (None,) * (len(fields) - len(r)) + (file_date,) for r in rows]
    schema = T.StructType([*fields, T.StructField("file_date", T.StringType())])
    spark.createDataFrame(full, schema).repartition(2).write.parquet(f"{landing}/{folder or file_date}")


def movie(movie_id, title, budget="1", released="2020-01-01", revenue="10"):
    return movie_id, title, budget, None, None, None, None, released, revenue


def test_current_persons_survive_restarts_and_deliveries_that_land_again(spark, scratch):
    store, landing = TableStore(spark, f"{scratch}/tables"), f"{scratch}/landing"

    def run():
        ingest.start_current_persons(store, landing, f"{scratch}/checkpoint", files_per_trigger=1).awaitTermination()
        return {r.person_id: (r.name, r.file_date) for r in store.read(ingest.CURRENT_PERSONS).collect()}

    first = [(1, ("Ana", "Reyes")), (1, ("Ana", "Reyes")), (2, ("Bo", "Lind")), (3, None), (5, (" Zoë", "Ørn"))]
    land(spark, landing, "person", first, WEEKS[0])
    run()
    land(spark, landing, "person", [(2, ("Bo", "Lindqvist")), (4, ("Cy", None)), (None, ("No", "Id"))], WEEKS[1])
    expected = {1: ("AnaReyes", WEEKS[0]), 2: ("BoLindqvist", WEEKS[1]), 3: (None, WEEKS[0]), 4: (None, WEEKS[1]),
                5: (" ZoëØrn", WEEKS[0])}
    assert run() == expected
    land(spark, landing, "person", first, WEEKS[0], folder="again")
    assert run() == expected


def test_movies_that_land_again_are_not_doubled(spark, scratch):
    store, landing = TableStore(spark, f"{scratch}/tables"), f"{scratch}/landing"

    def run():
        ingest.start_movie_ingest(store, landing, f"{scratch}/checkpoint", files_per_trigger=1).awaitTermination()
        return Counter((r.movie_id, r.title, r.file_date) for r in store.read(ingest.SILVER_MOVIES).collect())

    first = [movie(i % 9, f"film {i % 9}") for i in range(12)] + [movie(None, "no id")]
    land(spark, landing, "movie", first, WEEKS[0])
    land(spark, landing, "movie", [movie(1, "film 1")], WEEKS[1])
    expected = Counter((m[0], m[1], WEEKS[0]) for m in first) + Counter([(1, "film 1", WEEKS[1])])
    assert run() == expected
    # The same files under new names, as a sender that repeats its upload leaves them.
    files = spark.read.parquet(f"{landing}/{WEEKS[0]}").inputFiles()
    for i, path in enumerate(files):
        spark.read.parquet(path).coalesce(1).write.parquet(f"{landing}/again{i}")
    assert run() == expected
    assert "trigger" not in store.read(ingest.SILVER_MOVIES).columns


def test_credits_join_late_and_early_movies(spark, scratch):
    store, landings = TableStore(spark, f"{scratch}/tables"), {n: f"{scratch}/{n}" for n in ("movie", "movie_cast")}

    def run():
        ingest.start_credited_movies(store, landings, f"{scratch}/checkpoint").awaitTermination()
        return sorted(tuple(r)[:4] for r in store.read(ingest.CREDITED_MOVIES).collect())

    land(spark, landings["movie"], "movie", [movie(1, "one"), movie(2, "two")], WEEKS[0])
    land(spark, landings["movie_cast"], "movie_cast", [(1, 7, "a"), (1, 7, "a"), (3, 8, "b")], WEEKS[0])
    assert run() == [(1, 7, "a", "one")]
    land(spark, landings["movie"], "movie", [movie(1, "ONE"), movie(3, "three")], WEEKS[1])
    land(spark, landings["movie_cast"], "movie_cast", [(2, 9, "c"), (4, 9, "c")], WEEKS[1])
    assert run() == [(1, 7, "a", "ONE"), (2, 9, "c", "two"), (3, 8, "b", "three")]


def test_corrected_movies_take_their_old_values_back(spark, scratch):
    names = ("movie", "production_country", "country")
    store, landings = TableStore(spark, f"{scratch}/tables"), {n: f"{scratch}/{n}" for n in names}

    def run():
        ingest.start_country_totals(store, landings, f"{scratch}/checkpoint").awaitTermination()
        return sorted(tuple(r) for r in store.read(ingest.COUNTRY_TOTALS).collect())

    land(spark, landings["movie"], "movie", [movie(1, "one", "5"), movie(2, "two", None, revenue="n/a")], WEEKS[0])
    land(spark, landings["production_country"], "production_country", [(1, 4), (2, 4), (2, 4)], WEEKS[0])
    land(spark, landings["country"], "country", [(4, "XX", "Xanadu")], WEEKS[0])
    assert run() == [(2020, "Xanadu", 2, 5, 10.0)]
    land(spark, landings["movie"], "movie", [movie(1, "one", "6", "2021-01-01", "30")], WEEKS[1])
    land(spark, landings["country"], "country", [(4, "XX", "New Xanadu")], WEEKS[1])
    assert run() == [(2020, "New Xanadu", 1, None, None), (2020, "Xanadu", 1, None, None),
                     (2021, "New Xanadu", 1, 6, 30.0), (2021, "Xanadu", 1, 6, 30.0)]
    land(spark, landings["movie"], "movie", [movie(1, "one", "6", "1999-01-01")], WEEKS[2])
    assert run() == [(2020, "New Xanadu", 1, None, None), (2020, "Xanadu", 1, None, None)]


def test_known_credits_are_not_written_again(spark, scratch):
    store, landings = TableStore(spark, f"{scratch}/tables"), {n: f"{scratch}/{n}" for n in ("movie", "movie_cast")}

    def run():
        ingest.start_credited_movies(store, landings, f"{scratch}/checkpoint").awaitTermination()
        return set(store.read(ingest.CREDITS).inputFiles())

    land(spark, landings["movie_cast"], "movie_cast", [(i, 7, None) for i in range(9)], WEEKS[0])
    first = run()
    land(spark, landings["movie_cast"], "movie_cast", [(i, 7, None) for i in range(9)] + [(1, 8, "b")], WEEKS[1])
    assert first < run()
    assert store.read(ingest.CREDITS).count() == 10
