"""Tests that sketch- and sample-based estimates stay within their documented error bounds."""

import math
from bisect import bisect_left

from tallyhouse.duckdb_sql import get_query_sql
from tallyhouse.plans.code import popularity
from tallyhouse.plans.code.queries import approx_heavy_packages
from tallyhouse.plans.demand import queries
from tallyhouse.plans.steps.code import count_per_key


def assert_heavy_hitter_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert exact_counts[name] >= 0.001 * total
        assert abs(estimate - exact_counts[name]) <= 0.0005 * total


def test_corpus_heavy_hitter_estimates_are_within_error_bounds(spark, data_dir, tables):
    exact_counts = dict(tables.sql(get_query_sql(count_per_key)).fetchall())
    assert_heavy_hitter_estimates(
        dict(approx_heavy_packages(spark, data_dir).collect()), exact_counts
    )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    files_df = spark.range(300_000).selectExpr(
        "concat('import p', if(id % 7 = 0, id % 70, id + 70), ';') AS content"
    )
    exact_counts = dict(popularity.count_prefix_uses(files_df).collect())
    assert_heavy_hitter_estimates(
        dict(popularity.find_heavy_hitter_prefixes(files_df).collect()), exact_counts
    )
