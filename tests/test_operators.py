"""Test operators against brute-force references, on random data skewed by one hot key."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.joins import RepeatedLookupJoin, lookup
from tallyhouse.operators.near_matches import find_single_edit_edges
from tallyhouse.operators.ranking import exact_median, rank_per_group, top_per_group
from tallyhouse.operators.reach import count_distinct_users
from tallyhouse.operators.running import running_sum
from tallyhouse.operators.temporal import as_of_join, merge_sessions
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.test_graphs import find_components_by_reachability


@pytest.fixture
def generator():
    return random.Random(7)


def generate_skewed_key(generator):
    return generator.choice(["hot", "hot", None, f"key {generator.randrange(20)}"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_matches_plain_join(
    frame, generator, as_if_large, how
):
    facts_df = frame(
        "key string, n int",
        [(generate_skewed_key(generator), n % 5) for n in range(3000)],
    )
    lookup_df = frame(
        "key string, value int",
        [("hot", 1), ("hot", 2), (None, 3), ("key 1", 4), ("unused", 5)],
    )
    assert collect_sorted_rows(
        lookup(facts_df, lookup_df, "key", how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_lookup_distributes_hot_key_across_partitions(spark, as_if_large):
    facts_df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    joined_df = lookup(facts_df, spark.range(90_000), "id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 90_000 / 4


def test_lookup_distributes_hot_key_from_single_input_partition(spark, as_if_large):
    facts_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id < 30000, 0, id) AS id", "id AS n"
    )
    partition_sizes_df = (
        lookup(facts_df, spark.range(90_000), "id")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 90_000 / 4


def test_repeated_lookup_does_not_reshuffle_fact_table(spark, as_if_large):
    facts_df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    with RepeatedLookupJoin(facts_df, ["id"]) as repeated_lookup:
        for key_count, expected_count in [(1, 1000), (3, 1002)]:
            joined_df = repeated_lookup.join(spark.range(key_count), table_bytes=100)
            plan_above_cache = (
                joined_df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .split("InMemoryTableScan")[0]
            )
            assert "Exchange" not in plan_above_cache
            assert joined_df.count() == expected_count


def test_aqe_does_not_convert_shuffled_repeated_lookup_to_broadcast(spark):
    with RepeatedLookupJoin(spark.range(1000), ["id"]) as repeated_lookup:
        joined_df = repeated_lookup.join(spark.range(500), table_bytes=2**40)
        assert collect_sorted_rows(joined_df) == [(n,) for n in range(500)]
        final_plan = (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .finalPhysicalPlan()
            .toString()
        )
    assert "SortMergeJoin" in final_plan


def test_running_sum_accumulates_across_partitions(frame, generator, as_if_large):
    rows = [
        (generate_skewed_key(generator), n, generator.randint(-5, 9))
        for n in range(800)
    ]
    totals, expected = Counter(), []
    for key, n, value in reversed(rows):
        totals[key] += value
        expected.append((key, n, value, totals[key]))
    result_df = running_sum(
        frame("key string, n int, value int", rows),
        {"sum": col("value")},
        [desc("n")],
        ["key"],
    )
    assert_same_rows(result_df.collect(), expected)


def test_global_ranking_assigns_consecutive_ranks_to_ties(
    frame, generator, as_if_large
):
    values = [generator.randrange(30) for _ in range(600)]
    ranked_df = rank_per_group(frame("value int", values), ["value"]).select(
        "place", "value"
    )
    assert collect_sorted_rows(ranked_df) == list(enumerate(sorted(values), 1))


def test_global_ranking_distributes_large_tie_across_partitions(spark, as_if_large):
    ranked_df = rank_per_group(
        spark.range(8000, numPartitions=16).select(lit(0).alias("value")), ["value"]
    )
    ranks, partition_ids = zip(
        *collect_sorted_rows(ranked_df.select("place", spark_partition_id())),
        strict=True,
    )
    assert ranks == tuple(range(1, 8001))
    assert len(set(partition_ids)) > 2


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("key", col("id") % 2), 2, [desc("id")], ["key"]
    )
    assert collect_sorted_rows(top_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert "2, Partial" in top_df._jdf.queryExecution().executedPlan().toString()


def test_medians_are_exact(frame, generator, as_if_large):
    rows = [
        (generate_skewed_key(generator), generator.choice([None, *range(12)]))
        for _ in range(400)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(
        exact_median(frame("key string, value int", rows), "value", ["key"]).collect(),
        expected,
    )


def test_as_of_join_selects_latest_record_and_breaks_ties_by_max_value(
    frame, generator, as_if_large
):
    events = [
        (generate_skewed_key(generator), generator.randrange(60), n % 3)
        for n in range(400)
    ]
    history = [
        (
            generate_skewed_key(generator),
            generator.randrange(5, 60),
            generator.randrange(100),
        )
        for _ in range(100)
    ]
    expected = [
        (
            key,
            time,
            n,
            max(
                ((t, value) for k, t, value in history if k == key and t <= time),
                default=(0, None),
            )[1],
        )
        for key, time, n in events
    ]
    input_dfs = frame("key string, time int, n int", events), frame(
        "key string, time int, value int", history
    )
    assert_same_rows(
        as_of_join(*input_dfs, ["key"], "time", "value").collect(), expected
    )


def test_sessions_merge_intervals_within_max_gap(frame, generator):
    starts = generator.choices(range(-9000, 9000, 10), k=200)
    intervals = sorted(
        (start, start + generator.choice([0, 0, 10, 200])) for start in starts
    )
    sessions = []
    for start, end in intervals:
        if sessions and start <= sessions[-1][1] + 30:
            sessions[-1] = (
                sessions[-1][0],
                max(sessions[-1][1], end),
                sessions[-1][2] + 1,
            )
        else:
            sessions.append((start, end, 1))

    def make_row(start, end, count=1):
        return (
            "key",
            *(
                datetime(1970, 1, 1) + timedelta(minutes=minute)
                for minute in (start, end)
            ),
            count,
        )

    intervals_df = frame(
        "key string, start timestamp_ntz, end timestamp_ntz, n bigint",
        [make_row(*interval) for interval in intervals],
    )
    assert collect_sorted_rows(
        merge_sessions(intervals_df, ["key"], "start", "end", ["n"], 30)
    ) == [make_row(*s) for s in sessions]


def test_single_edit_components_match_pairwise_comparison(frame, generator):
    words = sorted(
        {
            "".join(generator.choices("abcd", k=generator.randint(1, 6)))
            for _ in range(150)
        }
    )

    def is_single_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))

    texts_df = frame(
        "node string, block string, text string",
        [*((w, None, w) for w in words), ("elsewhere", "x", "a")],
    )
    edges = collect_sorted_rows(find_single_edit_edges(texts_df))
    expected_edges = [
        (a, b) for a, b in itertools.permutations(words, 2) if is_single_edit(a, b)
    ]
    assert find_components_by_reachability(
        edges, directed=False
    ) == find_components_by_reachability(expected_edges, directed=False)


def test_single_edit_is_detected_at_every_position_in_long_text(frame, generator):
    word = "".join(generator.choices("aé😀", k=130))
    rows = []
    for position in range(len(word)):
        variants = [
            word[:position] + replacement + word[position + 1 :]
            for replacement in ("", "x", "yy")
        ]
        rows += [
            (4 * position + index, position, text)
            for index, text in enumerate([word, *variants])
        ]
    edges = collect_sorted_rows(
        find_single_edit_edges(frame("node int, block int, text string", rows))
    )
    assert find_components_by_reachability(edges, directed=False) == {
        frozenset(range(n, n + 3)) for n in range(0, len(rows), 4)
    }


def test_frequent_itemsets_match_brute_force_counts(frame, generator):
    baskets = [
        generator.sample("abcdefghij", generator.randint(1, 5)) for _ in range(80)
    ] + [list("uvwxyz")] * 20
    subsets = (
        itertools.combinations(sorted(basket), size)
        for basket in baskets
        for size in (1, 2, 3)
    )
    counts = Counter(itertools.chain(*subsets))
    expected = [
        (
            list(items),
            count,
            count
            / 100
            / statistics.geometric_mean(counts[(i,)] / 100 for i in items)
            ** len(items),
        )
        for items, count in counts.items()
        if count >= 7
    ]
    itemsets_df = find_frequent_itemsets(
        frame("items array<string>", [*baskets, [], None]),
        min_share=0.07,
        min_baskets=2,
        max_size=3,
    )
    assert_same_rows(itemsets_df.collect(), expected)


def test_distinct_user_counts_are_exact_when_items_have_many_owners(frame, generator):
    def sample_items():
        return {
            generator.choice(["common", "frequent", f"item {generator.randrange(150)}"])
            for _ in range(2)
        }

    owner_items = [(f"owner {n}", item) for n in range(100) for item in sample_items()]
    user_items = [
        (user, item) for user in [*range(200), 2**40] for item in sample_items()
    ]
    owner_user_pairs = {
        (owner, user)
        for owner, item in owner_items
        for user, used_item in user_items
        if item == used_item
    }
    counts_df = count_distinct_users(
        frame("owner string, item string", owner_items),
        frame("user bigint, item string", user_items),
    )
    assert dict(counts_df.collect()) == Counter(owner for owner, _ in owner_user_pairs)
