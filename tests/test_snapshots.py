"""Test diffs and version history of the nightly wine snapshots: shuffle counts, hot keys and edge cases."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators.joins import partition_by_key
from tallyhouse.plans.wines.snapshots import diff_snapshots, version_history
from tallyhouse.sources.tables import SCHEMAS
from tests.comparison import collect_sorted_rows
from tests.shuffles import get_shuffled_columns

SNAPSHOTS_SCHEMA = SCHEMAS["winery_snapshots"]
RUN_DATES = FIRST, SECOND, THIRD = [date(2024, 1, day) for day in (1, 2, 4)]
NULL_VALUES = (None,) * 6


def wine(wine_id: int | None, price: int = 10) -> tuple:
    return wine_id, "Alto", None, "Maule", "Chile", 90, Decimal(price)


UNCHANGED_ROWS = [
    (*wine(n), run_date) for n in range(100, 3100) for run_date in RUN_DATES
]
EDGE_CASE_ROWS = [
    *[(*wine(1, price), run_date) for price in range(2000) for run_date in RUN_DATES],
    (*wine(1, 2000), SECOND),
    *[(*wine(None), FIRST), (*wine(None, 11), FIRST), (*wine(None, 11), THIRD)],
    *[(2, *NULL_VALUES, FIRST), (2, *NULL_VALUES, SECOND), (2, *NULL_VALUES, SECOND)],
    (*wine(3), None),
]


def test_diff_uses_one_shuffle(frame):
    assert (
        len(
            get_shuffled_columns(
                diff_snapshots(frame(SNAPSHOTS_SCHEMA, UNCHANGED_ROWS))
            )
        )
        == 1
    )


def test_diff_handles_hot_key_nulls_and_duplicates(frame):
    assert collect_sorted_rows(
        diff_snapshots(frame(SNAPSHOTS_SCHEMA, UNCHANGED_ROWS + EDGE_CASE_ROWS))
    ) == [
        *[(SECOND, None, "removed", None), (SECOND, 1, "changed", "price")],
        *[
            (THIRD, None, "added", None),
            (THIRD, 1, "changed", "price"),
            (THIRD, 2, "removed", None),
        ],
    ]


def test_diff_is_empty_for_empty_input(frame):
    assert collect_sorted_rows(diff_snapshots(frame(SNAPSHOTS_SCHEMA, []))) == []


def test_version_history_uses_one_shuffle_and_one_sort(frame):
    history_df = version_history(frame(SNAPSHOTS_SCHEMA, UNCHANGED_ROWS))
    assert len(get_shuffled_columns(history_df)) == 1
    physical_plan = history_df._jdf.queryExecution().executedPlan().toString()
    assert physical_plan.count("Sort [") == 1 and "HashAggregate" not in physical_plan


def test_version_history_handles_hot_key_nulls_and_duplicates(frame):
    assert collect_sorted_rows(
        version_history(frame(SNAPSHOTS_SCHEMA, UNCHANGED_ROWS + EDGE_CASE_ROWS))
    ) == [
        *[(*wine(None, 11), FIRST, SECOND), (*wine(None, 11), THIRD, None)],
        *[
            (*wine(1, 1999), FIRST, SECOND),
            (*wine(1, 1999), THIRD, None),
            (*wine(1, 2000), SECOND, THIRD),
        ],
        (2, *NULL_VALUES, FIRST, THIRD),
        *[(*wine(n), FIRST, None) for n in range(100, 3100)],
    ]


def test_version_history_is_empty_for_empty_input(frame):
    assert collect_sorted_rows(version_history(frame(SNAPSHOTS_SCHEMA, []))) == []


@pytest.mark.parametrize("hot_id", [-1, None])
def test_hot_key_is_preaggregated_before_repartitioning(frame, as_if_large, hot_id):
    skewed_df = frame(
        "id long, price long", [(n if n % 5 else hot_id, n) for n in range(20_000)]
    )
    partitioned_df = partition_by_key(
        skewed_df,
        "id",
        lambda hot_df: hot_df.groupBy("id").agg(F.max("price").alias("price")),
    )
    assert collect_sorted_rows(partitioned_df) == [
        (hot_id, 19_995),
        *[(n, n) for n in range(20_000) if n % 5],
    ]
    partition_sizes = [
        size
        for _, size in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.5 * min(partition_sizes)
