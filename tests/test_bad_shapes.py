"""Tests for jobs on pathological inputs that would take quadratic time with a naive plan."""

import itertools
import random
from datetime import date, timedelta

from pyspark.sql.functions import length

from tallyhouse.operators.graphs import shortest_distances_to
from tallyhouse.operators.reach import count_distinct_users, build_item_families
from tallyhouse.plans.code.popularity import unused_import_counts
from tallyhouse.plans.retail.shop import resolve_offers
from tallyhouse.plans.wines.names import cluster_winery_names
from tallyhouse.sources.tables import SCHEMAS
from tests.comparison import collect_sorted_rows


def test_counts_unused_imports_in_very_large_file(frame):
    content = (
        "".join(f"import p{n % 3}.C{n};\n" for n in range(60_000))
        + "import q.C0;\nimport q.C1;\nC0 C3 C5"
    )
    counts_df = unused_import_counts(frame("content string", [content]))
    assert collect_sorted_rows(counts_df) == [
        ("p0", 20_000, 19_998),
        ("p1", 20_000, 20_000),
        ("p2", 20_000, 19_999),
        ("q", 2, 1),
    ]


def test_clusters_very_long_winery_names(frame):
    name = "".join(random.Random(1).choices("abcdefgh", k=10_000))
    spellings = [name, name, name[:5000] + name[5001:], f"xx{name}"]
    clusters_df = cluster_winery_names(
        frame(
            "province string, winery string",
            [(None, spelling) for spelling in spellings],
        )
    )
    sizes_df = clusters_df.select(
        length("winery"), length("canonical_winery"), "cluster_size"
    )
    assert collect_sorted_rows(sizes_df) == [
        (9_999, 10_000, 2),
        (10_000, 10_000, 2),
        (10_002, 10_002, 1),
    ]


def test_shortest_distances_with_high_fan_in_and_long_chain(frame):
    edges = (
        [(-n, 0) for n in range(1, 5000)] + [(n + 1, n) for n in range(20)] + [(0, 20)]
    )
    distances_df = shortest_distances_to(
        frame("goal int", [0]), frame("source int, target int", edges)
    )
    assert collect_sorted_rows(distances_df) == [
        (0, n, max(n, 1)) for n in range(-4999, 21) if n
    ]


def test_combinations_of_popular_items_share_one_family_for_most_used_item(frame):
    item_sets = [
        ("core", *item_set) for item_set in itertools.combinations("abcdefghijkl", 4)
    ]
    users_by_item = {"core": range(20_000)} | {
        item: range(19_990 + n, 20_000 + 2 * n) for n, item in enumerate("abcdefghijkl")
    }
    ownership_df = frame(
        "owner int, item string",
        [
            (owner, item)
            for owner, item_set in enumerate(item_sets)
            for item in item_set
        ],
    )
    usage_df = frame(
        "user bigint, item string",
        [(user, item) for item in users_by_item for user in users_by_item[item]],
    )
    assert collect_sorted_rows(count_distinct_users(ownership_df, usage_df)) == [
        (n, users_by_item[item_set[-1]].stop) for n, item_set in enumerate(item_sets)
    ]
    _, family_items_df = build_item_families(ownership_df, usage_df)
    assert family_items_df.filter("item = 'core'").count() == 1


def test_resolves_thousands_of_overlapping_offers_for_one_product(frame):
    rng, epoch = random.Random(2), date(1970, 1, 1)
    start_dates = [epoch + timedelta(rng.randint(-2000, 2000)) for _ in range(3000)]
    offers = [
        (
            1,
            rng.choice("ab"),
            rng.randint(0, 3),
            start,
            start + timedelta(rng.randint(-2, 9)),
        )
        for start in start_dates
    ]
    best_offer_by_day = {}
    for _, name, discount, start, end in offers:
        for day in range(start.toordinal(), end.toordinal() + 1):
            best_offer_by_day[day] = min(
                best_offer_by_day.get(day, (1, "")), (-discount, name)
            )
    expected = []
    for offer, days in itertools.groupby(
        range(min(best_offer_by_day), max(best_offer_by_day) + 1), best_offer_by_day.get
    ):
        days = list(map(date.fromordinal, days))
        expected += [(1, days[0], days[-1], offer[1], -offer[0])] if offer else []
    assert (
        collect_sorted_rows(resolve_offers(frame(SCHEMAS["shop_offers"], offers)))
        == expected
    )
