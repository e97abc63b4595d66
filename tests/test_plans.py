"""Check physical plan properties that only affect performance at data volumes too large to test."""

import re

import pytest

from tallyhouse.queries import all_queries


@pytest.fixture
def plan(spark, data_dir):
    return (
        lambda name: all_queries()[name](spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("ingest_sales", 0),
        ("route_by_threshold", 0),
        ("semi_join", 0),
        ("group_sum", 1),
        ("ascii_fold", 1),
        ("count_per_window", 1),
        ("log_product_score", 1),
        ("unused_imports", 1),
        ("price_elasticity", 1),
        ("rolling_product_units", 2),
        ("product_price_periods", 2),
        ("package_reach_by_repo", 2),
        ("winery_column_profile", 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    plan, name, shuffles
):
    physical_plan = plan(name)
    assert physical_plan.count("FileScan") == 1
    assert len(re.findall(r"\bExchange ", physical_plan)) == shuffles
    assert "Python" not in physical_plan


def test_top_k_avoids_global_sort(plan):
    physical_plan = plan("top_k_by_value")
    assert (
        "TakeOrderedAndProject" in physical_plan
        and "rangepartitioning" not in physical_plan
    )


def test_line_is_split_once_for_all_validations(plan):
    assert plan("conform_to_table").count("split(") == 1
    assert plan("route_by_threshold").count("split(") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    physical_plan = plan("rolling_product_units")
    assert "PushedFilters: [IsNotNull(product_name)]" in physical_plan
    assert "retail_price" not in physical_plan
