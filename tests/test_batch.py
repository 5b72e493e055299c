"""The weekly run: gold tables stay complete, and restarted or repeated runs change nothing."""

import datetime as dt
from functools import partial

from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.datasets import DATASETS
from reelhouse.operators.relational import latest_per_key
from reelhouse.plans import batch, gold
from reelhouse.plans.batch import (
    FACT_KEYS, GOLD_STEPS, REPORT_HISTORY, SILVER_STEPS, merge_facts, run_weekly, save_report_history)
from reelhouse.plans.silver import Silver
from reelhouse.sources import TableStore, read_delivery_files, read_raw, write_delivery_files
from tests.compare import assert_same_bag, duck, rows_of
from tests.conftest import data_dir

SF = data_dir("sf0.001")
ODD = data_dir("odd")


def test_weekly_counts_match_jobs_and_restart(spark):
    clean = rows_of(jobs.weekly_batch_run(spark, SF))
    restarted = rows_of(jobs.batch_restart(spark, SF))
    assert_same_bag(restarted, clean)
    counts = {(t, d): n for t, d, n in clean}
    raw = rows_of(jobs.audit_raw_counts(spark, SF))
    for dataset, file_date, n in raw:
        assert counts[(DATASETS[dataset].silver_name, file_date)] == n
    for name in ("gold_country_ranking", "gold_movie_genre_language", "gold_country_company",
                 "gold_genre_ranking"):
        table = getattr(jobs, name)(spark, SF).groupBy("create_date").count().collect()
        assert {(name, str(r[0])): r[1] for r in table} == {k: n for k, n in counts.items() if k[0] == name}
    facts = jobs.gold_movie_facts(spark, SF).count()
    assert counts[("gold_movie_facts", "2024-12-30")] == facts


def test_late_rows_correct_the_gold_rows_of_earlier_deliveries(spark, scratch):
    silver_store, gold_store = TableStore(spark, f"{scratch}/silver"), TableStore(spark, f"{scratch}/gold")
    for file_date in jobs.deliveries(spark, ODD):
        run_weekly(silver_store, gold_store, ODD, file_date, steps=SILVER_STEPS + GOLD_STEPS)
        silver = Silver.stored(silver_store)
        whole = {
            gold.COUNTRY_RANKING: gold.yearly_ranking(silver, "country"),
            gold.GENRE_RANKING: latest_per_key(gold.yearly_ranking(silver, "genre"),
                                               ["year_release_date", "genre_name"], "create_date"),
            gold.MOVIE_GENRE_LANGUAGE: latest_per_key(gold.movie_genre_language(silver),
                                                      ["movie_id", "language_id", "genre_id"], "create_date"),
            gold.COUNTRY_COMPANY: latest_per_key(gold.country_company(silver),
                                                 ["movie_id", "country_id", "company_id"], "create_date"),
        }
        for table, expected in whole.items():
            assert_same_bag(rows_of(gold_store.read(table).select(*expected.columns)), rows_of(expected))


def test_silver_loaded_twice_from_files_equals_the_delivered_rows(spark, scratch):
    for dataset in DATASETS:
        write_delivery_files(read_raw(spark, ODD, dataset), f"{scratch}/files", dataset, null_value="\\N")
    store = TableStore(spark, f"{scratch}/silver")
    read = partial(read_delivery_files, null_value="\\N")
    for file_date in jobs.deliveries(spark, ODD) * 2:
        run_weekly(store, store, f"{scratch}/files", file_date, steps=SILVER_STEPS, read=read)
    gaps = jobs.load_reconciliation(spark, ODD, store)
    assert gaps.count() == 36
    assert gaps.where("missing_rows <> 0 or unexpected_rows <> 0").count() == 0


def test_reconciliation_notices_lost_added_and_changed_rows(spark, scratch):
    store = TableStore(spark, scratch)
    for dataset in DATASETS:
        jobs.load_all_deliveries(spark, SF, dataset, store)
    genres = store.read("genre").checkpoint()
    first = genres.where("genre_id = 3 and file_date = '2024-12-16'").limit(1)
    others = genres.where("not (genre_id = 3 and file_date = '2024-12-16')")

    def gap(rows):
        rows.write.mode("overwrite").partitionBy("file_date").parquet(store.path("genre"))
        found = jobs.load_reconciliation(spark, SF, store)
        found = found.where("table_name = 'silver_genre' and file_date = '2024-12-16'").first()
        assert found.expected_rows - found.missing_rows == found.stored_rows - found.unexpected_rows
        return found.missing_rows, found.unexpected_rows

    assert gap(others) == (1, 0)
    assert gap(genres.unionByName(first)) == (0, 1)
    assert gap(others.unionByName(first.withColumn("genre_name", F.lit("no such genre")))) == (1, 1)
    assert gap(genres.where("file_date <> '2024-12-16'")) == (first.sparkSession.read.parquet(
        f"{SF}/raw_genre.parquet").where("file_date = '2024-12-16'").count(), 0)


def test_cumulative_facts_keep_every_delivery_and_list_conflicts(spark, scratch):
    for folder in ("odd", "sf0.001"):
        root = data_dir(folder)
        store = TableStore(spark, f"{scratch}/{folder}")
        silver = Silver.derived(spark, root, "dev")
        seen, offered, conflicts = {}, {}, set()
        for file_date in jobs.deliveries(spark, root):
            merge_facts(store, silver, file_date)
            day = dt.date.fromisoformat(file_date)
            rows = duck(root).execute(f"""
                SELECT DISTINCT m.movieId, c.countryId, p.companyId, year(TRY_CAST(m.releaseDate AS DATE)),
                       m.budget, m.revenue
                FROM raw_movie m JOIN raw_production_country c USING (movieId)
                JOIN raw_movie_company p USING (movieId)
                WHERE m.file_date = '{file_date}' AND c.countryId IN (SELECT countryId FROM raw_country)
                  AND p.companyId IN (SELECT companyId FROM raw_production_company)""").fetchall()
            delivered = {row[:3] for row in rows}
            offered.update({key: set() for key in delivered})
            for row in rows:
                offered[row[:3]].add(row[4])
            for key in delivered:
                seen[key] = (seen[key][0], day) if key in seen else (day, None)
        table = store.read("results_movie_cumulative").collect()
        assert len(table) == len(seen)
        assert {tuple(r[k] for k in FACT_KEYS): (r.created_date, r.updated_date) for r in table} == seen
        for r in table:
            budgets = offered[tuple(r[k] for k in FACT_KEYS)]
            assert r.budget is None or r.budget in {float(b) for b in budgets if b and b.strip().lstrip("+-").isdigit()}
        conflicts = store.read("results_movie_conflicts")
        assert conflicts.where("versions < 2").count() == 0
        if folder == "odd":
            assert conflicts.count() > 0, "the odd tables hold a delivery with differing values of one movie"


def test_report_history_keeps_one_copy_of_each_run_and_shows_moves(spark, scratch):
    store, silver = TableStore(spark, scratch), Silver.derived(spark, SF, "dev")
    dates = jobs.deliveries(spark, SF)
    for file_date in dates[:2] + dates[:2]:
        save_report_history(store, silver, file_date)
    stored = rows_of(store.read(REPORT_HISTORY))
    assert len(stored) == len(set(stored))
    moves = jobs.report_history(spark, SF).collect()
    assert {r.file_date for r in moves} == set(dates)
    placed = {(r.report, r.file_date, r.name): r.position for r in moves}
    before = dict(zip(dates[1:], dates))
    for r in moves:
        assert r.previous_position == placed.get((r.report, before.get(r.file_date), r.name))
    latest = sorted((r for r in moves if r.report == "countries" and r.file_date == dates[-1]),
                    key=lambda r: r.position)
    top = jobs.report_top_countries(spark, SF).collect()
    assert [(r.name, r.total_revenue) for r in latest] == [(r.country_name, r.total_revenue) for r in top]


def test_withdrawn_delivery_leaves_no_trace(spark, scratch):
    """Tables after a withdrawal equal those of runs that never saw the delivery."""
    root, faulty, steps = data_dir("odd"), "2024-12-23", batch.SILVER_STEPS + batch.GOLD_STEPS

    def without(spark, root, dataset, file_date=None):
        return read_raw(spark, root, dataset, file_date).where(f"file_date <> '{faulty}'")

    def run(name, dates, read):
        stores = [TableStore(spark, f"{scratch}/{name}/{layer}") for layer in ("silver", "gold")]
        for file_date in dates:
            batch.run_weekly(*stores, root, file_date, steps=steps, read=read)
        return stores

    clean = run("clean", ["2024-12-16", "2024-12-30"], without)
    stores = run("all", ["2024-12-16", faulty, "2024-12-30"], read_raw)
    for _ in range(2):
        assert batch.withdraw_delivery(*stores, faulty) == ["2024-12-16", "2024-12-30"]
    tables = [(0, ds.silver_table) for ds in DATASETS.values()] + [(1, t) for t in (*batch.GOLD_TABLES, gold.MOVIE_FACTS)]
    for layer, table in tables:
        left, right = clean[layer].read(table), stores[layer].read(table)
        assert left.count() and left.exceptAll(right.select(left.columns)).isEmpty(), table
        assert left.count() == right.count(), table
