"""Tests for exact top-k search against a brute-force ranking of all dot products."""

import math
import random

import pytest

from tallyhouse.duckdb_sql import get_query_sql
from tallyhouse.llm.queries import nearest_embeddings
from tallyhouse.llm.search import top_k
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.made_up import with_conflicting_columns

INTEGERS = "vec_id bigint, embedding array<bigint>"
DOUBLES = "vec_id bigint, embedding array<double>"


def brute_force_top_k(queries: list, candidates: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries):
        scored = sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def test_nearest_embeddings_match_sql(spark, data_dir, corpus):
    assert assert_matches_sql(
        nearest_embeddings(spark, data_dir), corpus, get_query_sql(nearest_embeddings)
    )


def test_matches_brute_force_with_ties_across_blocks_shards_and_merges(frame):
    rng = random.Random(2)
    vectors = [
        (n - 150, [rng.randint(-2, 2) for _ in range(3)] if n % 3 else [2, 2, 2])
        for n in range(300)
    ]
    neighbors_df = top_k(
        frame(INTEGERS, vectors[::5]),
        frame(INTEGERS, vectors),
        k=4,
        block_values=100,
        fan_in=3,
    )
    assert collect_sorted_rows(neighbors_df) == brute_force_top_k(
        vectors[::5], vectors, 4
    )


def test_integer_scores_are_exact_beyond_double_precision_and_clamped_to_int64(frame):
    vectors = [
        (1, [2**30, 1]),
        (2, [2**30, 0]),
        (3, [2**30, 1]),
        (4, [2**62, 0]),
        (5, [-(2**62), 0]),
    ]
    neighbors_df = top_k(
        frame(INTEGERS, vectors[:1]), frame(INTEGERS, vectors), k=9
    ).select("rank", "vec_id", "score")
    assert collect_sorted_rows(neighbors_df) == [
        (1, 4, 2**63 - 1),
        (2, 3, 2**60 + 1),
        (3, 2, 2**60),
        (4, 5, -(2**63)),
    ]


def test_handles_edge_case_rows(frame):
    invalid_rows = [
        (None, [9.0]),
        (7, None),
        (8, [9.0, None]),
        (9, [math.nan]),
        (10, [math.inf]),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (2, [-3.0]),
        (3, []),
        (4, [1.0] * 50_000),
    ]
    vectors_df = with_conflicting_columns(
        frame(DOUBLES, invalid_rows + valid_rows), "score", "shard"
    )
    neighbors_df = top_k(
        vectors_df.filter("vec_id IS NULL OR vec_id = 1 OR vec_id > 6"), vectors_df, k=5
    )
    assert collect_sorted_rows(neighbors_df) == [
        (1, 1, 4, 3.0),
        (1, 2, 2, 0.5),
        (1, 3, 3, 0.0),
    ]


@pytest.mark.parametrize(
    ("queries", "candidates"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_empty_input_or_self_match_returns_no_rows(frame, queries, candidates):
    assert (
        collect_sorted_rows(
            top_k(frame(INTEGERS, queries), frame(INTEGERS, candidates), k=3)
        )
        == []
    )
