"""Physical plans of the core jobs: filters reach the scan, no Cartesian
products, no Python evaluation, and results that do not depend on how the
input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.plans import gold, reports
from reelhouse.plans.silver import Silver
from reelhouse.sources.tables import TableStore
from reelhouse.jobs import load_all_deliveries
from tests.compare import assert_same_bag, rows_of
from tests.conftest import data_dir

SF = data_dir("sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivery_filter_is_pushed_to_the_scan(spark):
    rows = gold.yearly_ranking(Silver.derived(spark, SF), "country", ["2024-12-30"])
    plan = plan_of(rows)
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2024-12-30)" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_stored_silver_is_pruned_by_partition(spark, scratch):
    store = TableStore(spark, scratch)
    load_all_deliveries(spark, SF, "movie", store)
    load_all_deliveries(spark, SF, "production_country", store)
    load_all_deliveries(spark, SF, "country", store)
    silver = Silver.stored(store)
    plan = plan_of(gold.yearly_ranking(silver, "country", ["2024-12-30"]))
    assert "PartitionFilters: [isnotnull(file_date" in plan
    assert "file_date#" in plan and "= 2024-12-30" in plan


def test_reports_use_bounded_top_k(spark):
    facts = gold.movie_facts(Silver.derived(spark, SF), "2024-12-30")
    plan = plan_of(reports.top_countries(facts))
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=7))
def test_ranking_does_not_depend_on_partitioning(spark, parts):
    silver = Silver.derived(spark, SF)
    shuffled = Silver({name: silver[name].repartition(parts) for name in silver})
    assert_same_bag(rows_of(gold.yearly_ranking(shuffled, "country", None)),
                    rows_of(gold.yearly_ranking(silver, "country", None)))
