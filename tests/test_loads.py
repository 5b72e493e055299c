"""Load semantics on small tables the tests build, including NULL and repeated keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import loads
from reelhouse.sources.tables import TableStore

SCHEMA = "k bigint, v string, file_date string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_is_idempotent_with_null_and_repeated_keys(spark, scratch):
    store = TableStore(spark, scratch)
    d1 = spark.createDataFrame([(1, "a", "d1"), (1, "a2", "d1"), (None, "n", "d1"), (2, "b", "d1")], SCHEMA)
    loads.upsert(store, "t", d1, ["k", "file_date"], "file_date", ["d1"])
    first = rows(store.read("t"))
    loads.upsert(store, "t", d1, ["k", "file_date"], "file_date", ["d1"])
    assert rows(store.read("t")) == first
    assert len(first) == 4


def test_upsert_replaces_keys_and_leaves_other_deliveries(spark, scratch):
    store = TableStore(spark, scratch)
    d1 = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d1")], SCHEMA)
    d2 = spark.createDataFrame([(1, "x", "d2")], SCHEMA)
    loads.upsert(store, "t", d1, ["k", "file_date"], "file_date")
    loads.upsert(store, "t", d2, ["k", "file_date"], "file_date")
    redo = spark.createDataFrame([(2, "b2", "d1")], SCHEMA)
    loads.upsert(store, "t", redo, ["k", "file_date"], "file_date")
    assert rows(store.read("t")) == sorted([(1, "a", "d1"), (2, "b2", "d1"), (1, "x", "d2")], key=repr)


def test_upsert_across_partitions_moves_rows_and_empties_old_partition(spark, scratch):
    store = TableStore(spark, scratch)
    schema = "k bigint, v string, create_date date"
    day1, day2 = dt.date(2024, 12, 16), dt.date(2024, 12, 23)
    b1 = spark.createDataFrame([(1, "a", day1), (2, "b", day1)], schema)
    b2 = spark.createDataFrame([(1, "a2", day2), (2, "b2", day2)], schema)
    loads.upsert(store, "g", b1, ["k"], "create_date")
    loads.upsert(store, "g", b2, ["k"], "create_date")
    assert rows(store.read("g")) == [(1, "a2", day2), (2, "b2", day2)]
    assert store.read("g").where(F.col("create_date") == day1).count() == 0


def test_replace_partition_with_empty_delivery_clears_it(spark, scratch):
    store = TableStore(spark, scratch)
    d1 = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d1")], SCHEMA)
    d2 = spark.createDataFrame([(3, "c", "d2")], SCHEMA)
    loads.replace_partitions(store, "p", d1, "file_date", ["d1"])
    loads.replace_partitions(store, "p", d2, "file_date", ["d2"])
    loads.replace_partitions(store, "p", d1.where("k = 1"), "file_date", ["d1"])
    assert rows(store.read("p")) == [(1, "a", "d1"), (3, "c", "d2")]
    loads.replace_partitions(store, "p", d1.where("k = 99"), "file_date", ["d1"])
    assert rows(store.read("p")) == [(3, "c", "d2")]


def test_interrupted_rewrite_is_finished_by_the_next_load(spark, scratch):
    store = TableStore(spark, scratch)
    d1 = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d1")], SCHEMA)
    loads.upsert(store, "t", d1, ["k", "file_date"], "file_date")
    fix = spark.createDataFrame([(2, "b2", "d1")], SCHEMA)
    merged = loads.merge_rows(store.read("t"), fix, ["k", "file_date"])
    # Stop after staging, as a run that died before overwriting the partition would.
    loads.staged_rewrite(store, "t", merged, "file_date", ["d1"], commit=False)
    assert loads.recover(store, "t")
    assert rows(store.read("t")) == [(1, "a", "d1"), (2, "b2", "d1")]
    loads.upsert(store, "t", fix, ["k", "file_date"], "file_date")
    assert rows(store.read("t")) == [(1, "a", "d1"), (2, "b2", "d1")]


def test_merge_columns_stamps_created_and_updated(spark, scratch):
    store = TableStore(spark, scratch)
    schema = "k bigint, v double"
    loads.merge_columns(store, "f", spark.createDataFrame([(1, 1.0), (2, 2.0)], schema), ["k"],
                        dt.date(2024, 12, 16))
    loads.merge_columns(store, "f", spark.createDataFrame([(2, 5.0), (3, 3.0), (3, 3.0)], schema),
                        ["k"], dt.date(2024, 12, 23))
    d16, d23 = dt.date(2024, 12, 16), dt.date(2024, 12, 23)
    assert rows(store.read("f")) == [(1, 1.0, d16, None), (2, 5.0, d16, d23), (3, 3.0, d23, None)]
    with pytest.raises(ValueError):
        loads.merge_columns(store, "f", spark.createDataFrame([(4, 1.0), (4, 2.0)], schema),
                            ["k"], d23)
    assert rows(store.read("f")) == [(1, 1.0, d16, None), (2, 5.0, d16, d23), (3, 3.0, d23, None)]


def test_dedup_keeps_copies_of_other_deliveries_and_partitioning(spark, scratch):
    store = TableStore(spark, scratch)
    data = spark.createDataFrame([(1, "a", "d1"), (1, "a", "d1"), (1, "a", "d2")], SCHEMA)
    loads.upsert(store, "t", data, ["k", "file_date"], "file_date")
    assert loads.dedup_table(store, "t") == (3, 2)
    assert rows(store.read("t")) == [(1, "a", "d1"), (1, "a", "d2")]
    assert store.partition_columns("t") == ("file_date",)


def test_create_if_absent_writes_once(spark, scratch):
    store = TableStore(spark, scratch)
    first = spark.createDataFrame([(1, "a", "d1")], SCHEMA)
    assert loads.create_if_absent(store, "c", first)
    assert not loads.create_if_absent(store, "c", spark.createDataFrame([(2, "b", "d1")], SCHEMA))
    assert rows(store.read("c")) == [(1, "a", "d1")]


def test_merge_stopped_while_replacing_the_table_loses_nothing(spark, scratch, monkeypatch):
    schema = "k bigint, v double"
    d16, d23 = dt.date(2024, 12, 16), dt.date(2024, 12, 23)
    loads.merge_columns(TableStore(spark, scratch), "f", spark.createDataFrame([(1, 1.0), (2, 2.0)], schema),
                        ["k"], d16)
    update = spark.createDataFrame([(2, 5.0), (3, 3.0)], schema)

    def stop_half_way(store, name, state, made_here):
        store.read(name).limit(0).write.mode("overwrite").parquet(store.path(name))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(loads, "_commit", stop_half_way)
        with pytest.raises(RuntimeError):
            loads.merge_columns(TableStore(spark, scratch), "f", update, ["k"], d23)
    restarted = TableStore(spark, scratch)
    loads.merge_columns(restarted, "f", update, ["k"], d23)
    assert rows(restarted.read("f")) == [(1, 1.0, d16, None), (2, 5.0, d16, d23), (3, 3.0, d23, None)]


def test_append_adds_rows_and_creates_the_table(spark, scratch):
    store = TableStore(spark, scratch)
    day = spark.createDataFrame([(1, "a", "d1")], SCHEMA)
    loads.append(store, "log", day, ["file_date"])
    loads.append(store, "log", day, ["file_date"])
    assert rows(store.read("log")) == [(1, "a", "d1")] * 2


def test_merge_columns_leaves_untouched_partitions_alone(spark, scratch):
    store, schema = TableStore(spark, scratch), "k long, part int, v double"
    d16, d23 = dt.date(2024, 12, 16), dt.date(2024, 12, 23)
    rows = spark.createDataFrame([(k, k % 4, 1.0) for k in range(20)], schema)
    loads.merge_columns(store, "f", rows, ["k", "part"], d16, partition_by="part")
    before = {f for f in store.read("f").inputFiles()}
    update = spark.createDataFrame([(4, 0, 5.0), (24, 0, 2.0)], schema)
    loads.merge_columns(store, "f", update, ["k", "part"], d23, partition_by="part")
    kept = {f for f in store.read("f").inputFiles()} & before
    assert kept == {f for f in before if "part=0" not in f}
    got = {r.k: (r.v, r.created_date, r.updated_date) for r in store.read("f").collect()}
    assert len(got) == 21 and got[4] == (5.0, d16, d23) and got[24] == (2.0, d23, None) and got[5] == (1.0, d16, None)


def test_an_upsert_computes_its_source_once(spark, scratch):
    store, computed = TableStore(spark, scratch), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    for week in ("2024-12-16", "2024-12-16", "2024-12-23"):
        rows = spark.range(6).selectExpr("id", f"'{week}' AS file_date")
        loads.upsert(store, "ids", rows.mapInPandas(counted, rows.schema), ["id", "file_date"],
                     partition_by="file_date", partitions=[week])
    assert computed.value == 18
    assert sorted(tuple(r) for r in store.read("ids").collect()) == [
        (i, week) for i in range(6) for week in ("2024-12-16", "2024-12-23")]
