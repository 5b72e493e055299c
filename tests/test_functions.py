"""Parsing and ranking edge cases on hand-written rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reelhouse.functions import as_int32, as_number, full_name, mean_2dp, strict_date
from reelhouse.operators.relational import rank_within


def test_text_parsing(spark):
    df = spark.createDataFrame(
        [("123", "2015-06-01"), ("n/a", "2015-02-30"), ("3000000000", "2015-1-5"),
         (" 12", " 2015-01-05"), ("-7", "unknown"), ("12.0", None), (None, "2016-02-29"),
         ("123\n", "2015-06-01\n")],
        "t string, d string")
    got = df.select(as_int32("t").alias("i"), as_number("t").alias("n"),
                    strict_date("d").alias("d")).collect()
    assert [r.i for r in got] == [123, None, None, None, -7, None, None, None]
    assert [r.n for r in got] == [123.0, None, 3e9, None, -7.0, 12.0, None, None]
    assert [r.d for r in got] == [dt.date(2015, 6, 1), None, None, None, None, None,
                                  dt.date(2016, 2, 29), None]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana", "Ruiz"), ("Ana", None)], "a string, b string")
    assert [r[0] for r in df.select(full_name("a", "b")).collect()] == ["AnaRuiz", None]


def test_dense_rank_shares_ties_and_puts_nulls_last(spark):
    df = spark.createDataFrame([(1, 20, 5.0), (1, 20, 5.0), (1, 20, 4.0), (1, None, 9.0)],
                               "y int, b bigint, r double")
    ranked = rank_within(df, ["y"], [F.desc_nulls_last("b"), F.desc_nulls_last("r")])
    got = sorted((r.b is None, r.rank) for r in ranked.collect())
    assert [rank for _, rank in got] == [1, 1, 2, 3]


def test_mean_rounds_half_up_from_exact_sum(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 2.0), (1, 2.0), (1, 2.0), (1, 2.0),
                                (1, 2.0), (1, 2.0), (2, None)], "g int, x double")
    got = dict(df.groupBy("g").agg(mean_2dp("x").alias("m")).collect())
    assert got[1] == Decimal("1.88")  # 15 / 8 = 1.875 rounds up
    assert got[2] is None


def test_mean_rounds_once_and_survives_huge_values(spark):
    df = spark.createDataFrame([(1, 0.006), (1, 0.006), (1, 0.0), (2, 1e40), (2, 1.0)], "g int, x double")
    got = dict(df.groupBy("g").agg(mean_2dp("x").alias("m")).collect())
    assert got == {1: Decimal("0.00"), 2: None}


def test_ranks_over_ranges_equal_ranks_in_one_window(spark):
    from pyspark.sql import functions as F

    from reelhouse.operators.relational import rank_within, rank_within_large

    # Ties, NULL values and a NULL group, spread over many ranges.
    rows = [(None if i % 7 == 0 else i % 3, None if i % 11 == 0 else float(i * 37 % 90)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, v double")
    order = [F.desc_nulls_last("v")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        large = rank_within_large(df, ["g"], order)
        assert sorted(map(str, large.collect())) == sorted(map(str, rank_within(df, ["g"], order).collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
