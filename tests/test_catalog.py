"""Named tables: how they are saved, and that bucketed ones are joined in place."""

from reelhouse import jobs
from reelhouse.sources.catalog import Catalog
from tests.conftest import data_dir


def test_save_replaces_appends_or_leaves_a_table(spark):
    catalog = Catalog(spark, "catalog_test", buckets=4)
    first, second = (spark.createDataFrame([(i, i % 3) for i in rows], "movie_id long, genre_id long")
                     for rows in (range(10), range(5)))
    assert catalog.save(first, "links", bucket_by="movie_id").count() == 10
    assert catalog.save(second, "links", bucket_by="movie_id", mode="ignore").count() == 10
    # Another session of the same catalog adds to the table where it lies.
    assert Catalog(spark, "catalog_test", buckets=4).save(second, "links", bucket_by="movie_id", mode="append").count() == 15
    assert spark.sql("SELECT COUNT(*) FROM catalog_test.links WHERE movie_id < 5").first()[0] == 10
    assert catalog.save(second, "links", bucket_by="movie_id").count() == 5


def test_bucketed_tables_are_joined_without_an_exchange(spark):
    joined = jobs.catalogue_tables(spark, data_dir("odd"), database="catalog_plan_test")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined.where("genre_count >= 0")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert plan.count("SortMergeJoin") == 5 and "Exchange" not in plan
