"""Test reports against hand-computed results, covering ties, nulls, gaps and boundary values."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.queries import all_queries
from tests.awkward_tables import SALES_HEADER, WINERY_HEADER, line_table, write_tables
from tests.comparison import assert_same_rows

# Three run dates, with one nightly run missing before the last. The first is a Monday.
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 4))
SALE_LINE = "2024-1-2 3:4:5.0,Mug,2,4.5"


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[tuple]
    ) -> None:
        assert_same_rows(
            all_queries()[query_name](spark, write_tables(tmp_path, tables)).collect(),
            expected,
        )

    return assert_query_result


def day(offset: int) -> date:
    return FIRST + timedelta(offset)


def make_decimal_amount(amount: int) -> Decimal:
    return Decimal(f"{amount}.0000")


def wine(wine_id, winery="Alto", variety=None, points=90, price=10) -> tuple:
    return (
        wine_id,
        winery,
        variety,
        None,
        "",
        points,
        None if price is None else make_decimal_amount(price),
    )


def make_archive_row(product_name, day_offset, units=1, price=1) -> tuple:
    return (
        datetime(2024, 1, 1, 23, 59, 59) + timedelta(day_offset),
        product_name,
        units,
        make_decimal_amount(price),
        day(day_offset + 1),
    )


def shards(**files: tuple[date, list[str]]) -> list[tuple]:
    return [
        (*row, files[row[0]][0])
        for row in line_table({name: lines for name, (_, lines) in files.items()})
    ]


SNAPSHOT_ROWS = [
    *[(*wine(1), run_date) for run_date in (FIRST, SECOND, THIRD)],
    *[(*wine(2), run_date) for run_date in (FIRST, THIRD, THIRD)],
    *[(*wine(3), FIRST), (*wine(3), SECOND), (*wine(3, winery=None, price=11), SECOND)],
]


def test_snapshot_diff(check):
    expected = [(SECOND, 2, "removed", None), (SECOND, 3, "changed", "winery,price")]
    expected += [(THIRD, 2, "added", None), (THIRD, 3, "removed", None)]
    check("winery_snapshot_diff", expected, winery_snapshots=SNAPSHOT_ROWS)


def test_version_history(check):
    expected = [
        (*wine(1), FIRST, None),
        (*wine(2), FIRST, SECOND),
        (*wine(2), THIRD, None),
    ]
    expected += [
        (*wine(3), FIRST, SECOND),
        (*wine(3, winery=None, price=11), SECOND, THIRD),
    ]
    check("winery_version_history", expected, winery_snapshots=SNAPSHOT_ROWS)


def test_primary_key_violations(check):
    check(
        "check_primary_key",
        [(SECOND, 3, 2, 2), (THIRD, 2, 2, 1)],
        winery_snapshots=SNAPSHOT_ROWS,
    )


def test_column_profile(check):
    wines = [
        wine(10, "b", "x", 100, 0),
        wine(9, "a", "x", 99, 0),
        wine(11, "", None, 100, 5),
    ]
    profiles = [
        ("id", 0, 3, "9", 1),
        ("winery", 1, 2, "a", 1),
        ("variety", 1, 1, "x", 2),
        ("province", 3, 0, None, 0),
    ]
    profiles += [
        ("country", 3, 0, None, 0),
        ("points", 0, 2, "100", 2),
        ("price", 2, 1, "5.0000", 1),
    ]
    expected = [(FIRST, column, 3, *stats) for column, *stats in profiles]
    check(
        "winery_column_profile",
        expected,
        winery_snapshots=[(*row, FIRST) for row in wines],
    )


def test_best_value(check):
    points_and_prices = [
        (90, 10),
        (90, 10),
        (90, 11),
        (89, 10),
        (95, 30),
        (80, 5),
        (99, 0),
        (99, None),
        (None, 1),
    ]
    wines = [
        wine(n, "Alto", "Syrah", *pair) for n, pair in enumerate(points_and_prices)
    ] + [wine(20, price=1)]
    expected = [
        (
            n,
            "Syrah",
            "Alto",
            points_and_prices[n][0],
            make_decimal_amount(points_and_prices[n][1]),
        )
        for n in (0, 1, 4, 5)
    ]
    check("best_value_wines", expected, winery_stored=wines)


def test_shard_audit(check):
    check(
        "shard_load_audit",
        [
            ("winery", "w", True, 0, 0, 0, 0, None),
            ("sales", "s", False, 4, 1, 3, 1, 0.75),
        ],
        winery_csv=line_table({"w": ["\ufeff" + WINERY_HEADER]}),
        sales_csv=shards(s=(FIRST, [SALE_LINE, SALE_LINE, "", " ", SALES_HEADER])),
    )


RESENT_SHARDS = shards(
    z=(FIRST, [SALES_HEADER, SALE_LINE, "", SALE_LINE]),
    a=(SECOND, ["other header", "", SALE_LINE, SALE_LINE]),
    shorter=(SECOND, [SALES_HEADER, SALE_LINE, ""]),
    bare=(FIRST, [SALES_HEADER]),
    also_bare=(FIRST, [SALES_HEADER]),
)


def test_resent_shards(check):
    check("resent_shards", [("a", "z", 3)], sales_csv=RESENT_SHARDS)


def test_sales_without_resent_shards(check):
    check(
        "sales_without_resent_shards",
        [(datetime(2024, 1, 2, 3, 4, 5), "Mug", 2, 4.5)] * 3,
        sales_csv=RESENT_SHARDS,
    )


def test_reconciliation(check):
    export_lines = [
        SALES_HEADER,
        SALE_LINE,
        *(f"2024-1-2 3:4:5.0,{fields},1" for fields in ("Pen,3", "Pen,-1", ",0")),
    ]
    till_lines = [
        f"1\t2024-01-02 23:59:59.999999\t{fields}"
        for fields in ("Mug\t2", "Pen\t2", "Cap\t7")
    ] + ["1\tx\tMug\t5"]
    check(
        "sales_feed_reconciliation",
        [
            (SECOND, "Pen", 2, 1, 2, 2),
            (SECOND, "", 1, 0, 0, 0),
            (SECOND, "Cap", 0, 1, 0, 7),
        ],
        sales_csv=shards(s=(THIRD, export_lines)),
        sales_tsv=line_table({"till": till_lines}),
    )


TILL_LOG_LINES = line_table(
    {
        "till": [
            *(f"1\tx\tMug\t{quantity}" for quantity in (90, 89, 5, 4, "x")),
            "2\tx\tPen\t95",
        ]
    }
)
OFFER_LINES = line_table(
    {"offers": ["1\tSpring", "1\tSpring\t5", "02\tSpring", " 2\tSummer", "1\t", "3"]}
)


def test_offer_performance(check):
    expected = [
        ("Spring", 2, 1, 4, 188, 1, 1),
        ("Summer", 1, 1, 0, 0, 0, 0),
        ("", 1, 0, 4, 188, 1, 1),
    ]
    check(
        "offer_performance", expected, sales_tsv=TILL_LOG_LINES, offers_tsv=OFFER_LINES
    )


def test_offers_missed_by_id_format(check):
    check(
        "offers_missed_by_id_format",
        [("2", " 2", 1, 95, 1)],
        sales_tsv=TILL_LOG_LINES,
        offers_tsv=OFFER_LINES,
    )


def test_offer_calendar(check):
    offers = [("b", 10, 0, 9), ("c", 30, 3, 4), ("a", 10, 8, 11), ("a", 10, 12, 12)]
    offers += [("z", 0, 14, None), ("x", 60, 2, 1)]
    expected_intervals = [
        (0, 2, "b", 10),
        (3, 4, "c", 30),
        (5, 7, "b", 10),
        (8, 12, "a", 10),
        (14, None, "z", 0),
    ]
    check(
        "offer_calendar",
        [
            (1, day(start), end and day(end), *offer)
            for start, end, *offer in expected_intervals
        ],
        shop_offers=[
            (1, *offer, day(start), end and day(end)) for *offer, start, end in offers
        ],
    )


def test_delivery_delays(check):
    sent_at = datetime(2024, 1, 1)
    deliveries = [
        (1, sent_at, sent_at + timedelta(seconds=delay), None)
        for delay in (-5, 1, 1.000001, 4, 4.5)
    ]
    check(
        "delivery_delay_profile",
        [(1, 2, 0.6), (2, 1, 0.4), (4, 1, 0.2), (8, 1, 0.0)],
        sales_messages=deliveries,
    )


def test_weekly_revenue(check):
    sales = [
        make_archive_row("a", 6, 2, 5),
        make_archive_row("a", 7, 3, 5),
        make_archive_row("a", 21),
        make_archive_row("b", 0, -1),
        make_archive_row("b", 13),
        make_archive_row(None, 0),
    ]
    expected = [(day(0), "a", 2, 10.0, None, None), (day(7), "a", 3, 15.0, 10.0, 0.5)]
    expected += [(day(21), "a", 1, 1.0, None, None)]
    expected += [(day(0), "b", -1, -1.0, None, None), (day(7), "b", 1, 1.0, -1.0, None)]
    check("weekly_product_revenue", expected, sales_archive=sales)


def test_weekly_top_products(check):
    sales = [
        *(make_archive_row(name, 0) for name in "abcdefghijk"),
        make_archive_row("k", 7, 2),
        make_archive_row("new", 7),
        make_archive_row("k", 21),
    ]
    expected = [
        (day(0), rank, name, 1.0, None) for rank, name in enumerate("abcdefghij", 1)
    ]
    expected += [
        (day(7), 1, "k", 2.0, 11),
        (day(7), 2, "new", 1.0, None),
        (day(21), 1, "k", 1.0, None),
    ]
    check("weekly_top_products", expected, sales_archive=sales)


def test_revenue_classes_change_exactly_at_80_and_95_percent(check):
    revenues = {"b": 40, "a": 40, "c": 15, "d": 5, "free": 0, "returned": -9, None: 50}
    expected = [
        ("a", 1, 40.0, 0.4, "A"),
        ("b", 2, 40.0, 0.8, "A"),
        ("c", 3, 15.0, 0.95, "B"),
        ("d", 4, 5.0, 1.0, "C"),
    ]
    check(
        "revenue_pareto",
        expected,
        sales_archive=[
            make_archive_row(name, 0, units) for name, units in revenues.items()
        ],
    )


def test_daily_sales_spikes(check):
    line_counts = {
        "quiet": {0: 1, 29: 5},
        "few": {0: 1, 29: 4},
        "young": {0: 1, 27: 50},
    }
    baseline_counts = dict.fromkeys(range(0, 28, 2), 4)
    line_counts |= {
        "on the bound": baseline_counts | {28: 8},
        "above": baseline_counts | {28: 9},
    }
    sales = [
        make_archive_row(name, day_offset)
        for name, daily_counts in line_counts.items()
        for day_offset, count in daily_counts.items()
        for _ in range(count)
    ]
    check(
        "daily_sales_spikes",
        [("quiet", day(29), 5, 0.0, 0.0), ("above", day(28), 9, 2.0, 2.0)],
        sales_archive=sales,
    )


def test_elasticity(check):
    sales = [
        make_archive_row("a", 0, 16, 1),
        make_archive_row("a", 0, 4, 2),
        make_archive_row("a", 0, 1, 4),
        make_archive_row("a", 0, 0, 3),
        make_archive_row("a", 0, 5, 0),
    ] * 10
    sales += [make_archive_row("one price", 0, n + 1) for n in range(40)] + [
        make_archive_row("few", 0, 1, n + 1) for n in range(29)
    ]
    check("price_elasticity", [("a", 30, -2.0, math.log(16))], sales_archive=sales)


def source_files(*contents: str | None) -> list[tuple]:
    return [
        (file_id, None, "A.java", content) for file_id, content in enumerate(contents)
    ]


def test_help_worklist(check):
    files = source_files(
        "package a;\r\n\r\n\t// TODO FIXME \r\nimport a.Own;\ntodo\nTODO",
        "package b;\nimport a.X;\nimport a.Y;\nimport static c.Z.z;\nTODO",
        "import a.*;",
        "package c;\nFIXME",
        None,
    )
    expected = [
        (0, 3, "a", "FIXME", "// TODO FIXME", 2),
        (0, 6, "a", "TODO", "TODO", 2),
    ]
    check("help_worklist", expected, source_files=files)


def test_unused_imports(check):
    files = source_files(
        "import a.List;\nimport a.List;\nimport b.List;\nimport a.Map;\nimport a.*;\nArrayList list; // Map",
        "import b.List;\nimport static c.D.e;\npackage Set;\nimport b.Set;\nList<$Set>",
    )
    check("unused_imports", [("a", 3, 2), ("b", 3, 2)], source_files=files)
