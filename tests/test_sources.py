"""Delivered tables written in the dated CSV/JSON file layout read back unchanged."""

import pytest

from reelhouse.datasets import DATASETS
from reelhouse.sources import read_delivery_files, read_raw, write_delivery_files
from reelhouse.sources.tables import read_path
from tests.compare import assert_same_bag, rows_of
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", sorted(DATASETS))
def test_file_layout_round_trip(spark, scratch, dataset):
    raw = read_raw(spark, data_dir("odd"), dataset)
    write_delivery_files(raw, scratch, dataset, null_value="\\N")
    back = read_delivery_files(spark, scratch, dataset, null_value="\\N")
    assert_same_bag(rows_of(back), rows_of(raw))
    one = read_delivery_files(spark, scratch, dataset, "2024-12-23", null_value="\\N")
    assert_same_bag(rows_of(one), rows_of(raw.where("file_date = '2024-12-23'")))


def test_stored_table_read_by_path_keeps_string_partition(spark, scratch):
    from reelhouse.jobs import load_all_deliveries
    from reelhouse.sources.tables import TableStore

    store = TableStore(spark, scratch)
    load_all_deliveries(spark, data_dir("sf0.001"), "genre", store)
    by_path = read_path(spark, store.path("genre"))
    assert dict(by_path.dtypes)["file_date"] == "string"
    assert_same_bag(rows_of(by_path), rows_of(store.read("genre")))


def test_inferred_positional_and_sql_scans(spark, scratch):
    from reelhouse.sources.files import read_csv, read_json, read_positional_csv
    from reelhouse.sources.sql import query, query_with_args

    raw = read_raw(spark, data_dir("sf0.001"), "production_company")
    write_delivery_files(raw, scratch, "production_company")
    folder = f"{scratch}/2024-12-16/production_company"
    typed = read_positional_csv(spark, folder, [("company_id", "int"), ("company_name", "string")])
    assert typed.count() == raw.where("file_date = '2024-12-16'").count()
    assert dict(typed.dtypes) == {"company_id": "int", "company_name": "string"}

    genres = read_raw(spark, data_dir("sf0.001"), "genre")
    write_delivery_files(genres, scratch, "genre")
    inferred = read_csv(spark, f"{scratch}/2024-12-16/genre.csv")
    assert dict(inferred.dtypes)["genreId"] in ("int", "bigint")
    countries = read_raw(spark, data_dir("sf0.001"), "country")
    write_delivery_files(countries, scratch, "country")
    js = read_json(spark, f"{scratch}/2024-12-16/country.json")
    assert js.count() == countries.where("file_date = '2024-12-16'").count()

    counted = query(spark, "SELECT COUNT(*) FROM g WHERE genreId IS NOT NULL", g=inferred).first()[0]
    assert counted == inferred.where("genreId IS NOT NULL").count()
    one = query_with_args(spark, "SELECT * FROM g WHERE genreId = :id", {"id": 1}, g=inferred)
    assert one.count() == inferred.where("genreId = 1").count()


def test_table_batch_read_and_views(spark, scratch):
    from reelhouse.jobs import load_all_deliveries
    from reelhouse.operators.loads import refresh_table
    from reelhouse.sources.tables import TableStore

    store = TableStore(spark, scratch)
    load_all_deliveries(spark, data_dir("sf0.001"), "language", store)
    batch = store.read_batch("languages", "2024-12-23")
    assert batch.count() == read_raw(spark, data_dir("sf0.001"), "language", "2024-12-23").count()
    assert "languages" in store.register_views()
    expected = batch.count()
    refresh_table(store, "languages", batch)
    assert store.read("languages").count() == expected
    store.register_views()
    assert spark.sql("SELECT COUNT(*) FROM languages").first()[0] == expected
