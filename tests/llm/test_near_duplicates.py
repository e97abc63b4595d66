"""Tests for near-duplicate grouping and connected components against a brute-force all-pairs reference."""

import itertools
import random

import numpy as np
import pytest

from tallyhouse.duckdb_sql import get_query_sql
from tallyhouse.llm import near_duplicates, workspace
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.lsh_forest import Forest, find_candidate_pairs
from tallyhouse.llm.near_duplicates import find_near_duplicates, deduplicate_by_group
from tallyhouse.llm.queries import near_duplicate_groups
from tallyhouse.llm.shingles import ShingleSimilarity
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.made_up import (
    DOCS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.shuffles import get_shuffled_columns


@pytest.fixture
def shuffles(monkeypatch, as_if_large) -> list[set[str]]:
    """Record the columns of each shuffle that feeds an intermediate table."""
    shuffled_columns = []
    original_store_in = workspace.store_in

    def record_and_store(directory, df):
        shuffled_columns.extend(get_shuffled_columns(df))
        return original_store_in(directory, df)

    monkeypatch.setattr(workspace, "store_in", record_and_store)
    return shuffled_columns


def reference_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_clusters(texts: list[str], min_percent: int) -> dict[int, int]:
    token_lists = [text.split() for text in texts]
    shingles = [
        {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}
        for tokens in token_lists
    ]
    pairs = itertools.combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= min_percent * len(shingles[a] | shingles[b])
    ]
    return reference_connected_components(range(len(shingles)), edges)


def replace_random_words(tokens: list[str], num_edits: int, rng: random.Random) -> str:
    positions = rng.sample(range(len(tokens)), num_edits)
    return " ".join(
        str(rng.random()) if position in positions else word
        for position, word in enumerate(tokens)
    )


def test_near_duplicate_groups_match_sql(spark, data_dir, corpus):
    assert assert_matches_sql(
        near_duplicate_groups(spark, data_dir),
        corpus,
        get_query_sql(near_duplicate_groups),
    )


def test_borderline_clusters_templates_and_chains_match_brute_force(frame):
    rng, chain_words = random.Random(3), words(400, 3)
    texts = [
        replace_random_words(words(100, 1), rng.randint(1, 3), rng) for _ in range(400)
    ]
    texts += [
        f"{generate_text(80, 2)} {generate_text(rng.randint(5, 15), 100 + n)}"
        for n in range(100)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += texts[:30]
    rng.shuffle(texts)
    groups_df = find_near_duplicates(
        frame(DOCS_SCHEMA, list(enumerate(texts))), min_percent=85
    )
    expected = brute_force_clusters(texts, 85)
    assert 50 < len(set(expected.values())) < 450
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected


def test_edge_case_rows(frame):
    long_text = generate_text(120_000, 1)
    base_words = words(24, 2)
    docs = [
        *[(1, None), (2, ""), (3, " \t\n"), (None, "a b")],
        *[
            (4, "A\x0bb"),
            (5, "a  B"),
            (5, "a  B"),
            (4, "A\x0bb"),
            (6, "a\xa0b"),
            (7, "É"),
            (8, "é"),
        ],
        *[(9, long_text), (-9, long_text + " more")],
        *[
            (10, " ".join(base_words)),
            (11, " ".join(base_words[:21])),
            (12, " ".join(base_words[4:])),
        ],
    ]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, docs), "kept", "row", "partner"
    )
    groups_df = find_near_duplicates(docs_df, min_percent=85)
    assert collect_sorted_rows(
        groups_df.select("doc_id", "component_id", "n_rows")
    ) == [
        *[
            (-9, -9, 1),
            (1, 1, 1),
            (2, 2, 1),
            (3, 3, 1),
            (4, 4, 2),
            (5, 4, 2),
            (6, 6, 1),
            (7, 7, 1),
            (8, 8, 1),
        ],
        *[(9, -9, 1), (10, 10, 1), (11, 10, 1), (12, 12, 1)],
    ]
    shingle_counts = dict(groups_df.select("doc_id", "n_shingles").collect())
    assert [shingle_counts[doc_id] for doc_id in (1, 2, 3, 4, 10, 11, 12)] == [
        0,
        0,
        0,
        1,
        20,
        17,
        16,
    ]
    deduplicated_df = deduplicate_by_group(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        -9,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        12,
    ]


def test_groups_duplicate_texts_and_ids_without_shuffling_full_sketches(
    frame, shuffles
):
    first_text = generate_text(100, 1)
    second_text = generate_text(100, 2)
    docs = [(n, first_text) for n in range(10, 200)] + [
        (5, f"{first_text} more"),
        (300, first_text),
        (300, second_text),
    ]
    docs += [
        (301, f"{second_text} more"),
        (301, None),
        (400, generate_text(100, 3)),
        (400, generate_text(100, 3)),
        (None, first_text),
    ]
    groups_df = find_near_duplicates(frame(DOCS_SCHEMA, docs), min_percent=85)
    expected = [(n, 5) for n in (5, *range(10, 200), 300, 301)] + [(400, 400)]
    assert collect_sorted_rows(groups_df.select("doc_id", "component_id")) == expected
    assert [columns for columns in shuffles if columns & {"path", "paths"}] == [
        {"region", "path", "content", "doc_id"}
    ]


def test_shuffles_texts_only_for_candidate_verification(frame, shuffles, monkeypatch):
    calls = []
    original_confirmed = near_duplicates._confirmed

    def record_and_confirm(pairs_df, texts_df, similarity):
        edges_df = original_confirmed(pairs_df, texts_df, similarity)
        edges_df.collect()
        calls.append(
            (texts_df.count(), edges_df._jdf.queryExecution().executedPlan().toString())
        )
        return edges_df

    monkeypatch.setattr(near_duplicates, "_confirmed", record_and_confirm)
    rng = random.Random(5)
    cluster_texts = [
        replace_random_words(words(100, 1), rng.randint(1, 3), rng) for _ in range(100)
    ]
    paired_texts = [
        f"{generate_text(100, seed)} {suffix}"
        for seed in range(100, 200)
        for suffix in "ab"
    ]
    groups_df = find_near_duplicates(
        frame(DOCS_SCHEMA, list(enumerate(cluster_texts + paired_texts))),
        min_percent=85,
    )
    assert dict(
        groups_df.select("doc_id", "component_id").collect()
    ) == brute_force_clusters(cluster_texts + paired_texts, 85)
    (first_count, first_plan), *later_calls = calls
    assert later_calls and all(2 * count < first_count for count, _ in later_calls)
    assert "ReusedExchange" in first_plan
    assert {"doc_id", "text"} not in shuffles


def test_deduplicates_candidate_texts(frame):
    docs_df = frame(
        DOCS_SCHEMA, [(1, "a")] * 50 + [(1, "b"), (1, None), (2, "a"), (3, "a")]
    )
    texts_df = near_duplicates._get_candidate_texts(
        docs_df, frame("doc_id long, partner long", [(2, 1)]), lambda df: df
    )
    assert collect_sorted_rows(texts_df) == [(1, None), (1, "a"), (1, "b"), (2, "a")]


def test_empty_input(frame):
    assert collect_sorted_rows(find_near_duplicates(frame(DOCS_SCHEMA, []))) == []


def test_lsh_collision_rate_matches_expected_probability():
    forest = Forest.for_threshold(0.85, 1e-6)
    similarity = ShingleSimilarity()
    assert (1 - 0.85**forest.depth) ** forest.trees <= 1e-6
    texts = [
        " ".join(words(104, seed)[:length])
        for seed in range(300)
        for length in (104, 89)
    ]
    buckets, _ = forest.labels([similarity.hashes(text.encode()) for text in texts])
    assert np.mean(buckets[::2] == buckets[1::2]) == pytest.approx(
        0.85**forest.depth, abs=0.02
    )


def test_skewed_bucket_yields_bounded_candidates_per_document(frame):
    sketches_df = frame(
        "doc_id long, regions array<long>, paths array<long>",
        [(n, [7], [7]) for n in range(2000)],
    )
    candidates = find_candidate_pairs(sketches_df, Forest(trees=1, depth=5)).collect()
    assert (
        sum(row.partner is None for row in candidates)
        == 2000
        < len(candidates)
        <= 4 * 2000
    )


def test_exact_duplicates_are_not_paired_and_do_not_inflate_bucket(frame):
    rows = [(n, "copy", [7], [7]) for n in range(10, 60, 2)] + [(21, "near", [7], [7])]
    rows += [(1, "before", [6], [7]), (2, "after", [8], [7])]
    sketches_df = frame(
        "doc_id long, digest string, regions array<long>, paths array<long>", rows
    )
    candidates_df = find_candidate_pairs(
        sketches_df, Forest(trees=1, depth=5), content="digest"
    )
    assert collect_sorted_rows(candidates_df.filter("doc_id >= 10")) == [(21, 10)]


def test_connected_components_on_chain_star_and_random_graphs(frame):
    rng = random.Random(4)
    edges = (
        [(n, n + 1) for n in range(-300, 300)]
        + [(5000, n) for n in range(4000, 4900)]
        + [(9999, 9999)]
    )
    edges += [(rng.randint(1000, 2000), rng.randint(1000, 2000)) for _ in range(550)]
    components_df = find_connected_components(
        frame("a long, b long", edges).repartition(5)
    )
    assert collect_sorted_rows(components_df) == sorted(
        reference_connected_components(itertools.chain(*edges), edges).items()
    )
