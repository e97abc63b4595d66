"""Test the nightly loads on real files, and the downstream tables maintained from their output."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, day

from tallyhouse.plans.loads import archive, quarantine, queries
from tallyhouse.sinks.files import write_runs
from tallyhouse.sources.csv_feeds import WINERY
from tallyhouse.sources.tables import SCHEMAS
from tests.awkward_tables import SALES_HEADER, WINERY_HEADER, line_table
from tests.comparison import collect_sorted_rows
from tests.files import read_output_lines, parts, write_file

TONIGHT = datetime(2024, 1, 15, 2, 0, 59)
TOMORROW = datetime(2024, 1, 16, 2)


@pytest.fixture
def base(tmp_path):
    winery_dir = tmp_path / "datasets/winery_list"
    sales_dir = tmp_path / "datasets/sales_weekly"
    write_file(
        winery_dir / "shard_1.csv",
        WINERY_HEADER,
        '1,"Alto, Bajo",Syrah,Maule,Chile,90,',
        "",
        "2,short",
    )
    write_file(winery_dir / "shard_2.csv", WINERY_HEADER)
    write_file(winery_dir / "notes.txt", "not a shard", "at all")
    write_file(
        sales_dir / "shard_1.csv",
        SALES_HEADER,
        "2024-1-2 3:4:5.0, Mug ,2,4.5",
        "2024-01-02 03:04:05,Mug,2,4.5",
    )
    return tmp_path


def test_splits_data_lines_into_quarantine_and_clean_output(spark, frame, tmp_path):
    lines = [WINERY_HEADER, '1,"A, B",,Maule,Chile,90,', "", "2,a,b,c,d,9.5,1"]
    rejects_df = quarantine.run_split(
        WINERY,
        frame(SCHEMAS["winery_csv"], line_table({"a.csv": lines})),
        str(tmp_path),
    )
    assert collect_sorted_rows(rejects_df) == [
        ("winery", "a.csv", 3, "", "id"),
        ("winery", "a.csv", 4, lines[3], "points"),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/winery/clean")) == [
        (1, "A, B", "", "Maule", "Chile", 90, 0.0)
    ]


def test_reject_replay_is_idempotent(spark, frame, tmp_path):
    lines = [
        SALES_HEADER,
        *["2024-01-02 03:04:05,Mug,2,4.5"] * 2,
        "2024-01-02 03:04:05,Mug,2,",
    ]
    lines_df = frame(SCHEMAS["winery_csv"], line_table({"a.csv": lines}))
    table = quarantine.recovered_sales_table(spark, str(tmp_path / "recovered"))
    for attempt in ("first", "second"):
        quarantine.run_reject_replay(lines_df, table, str(tmp_path / attempt))
        assert collect_sorted_rows(table.read().select("line_no")) == [(2,), (3,)]
        assert read_output_lines(tmp_path / attempt) == ["2024-01-02 03:04:05,Mug,2,"]


def make_archive_row(sale_day, run_day):
    return datetime(2024, 1, sale_day), "Mug", 2, Decimal("1.5"), date(2024, 1, run_day)


def test_overlapping_batches_merge_each_run_once(spark, frame, tmp_path):
    sales_df = frame(
        SCHEMAS["sales_archive"],
        [
            make_archive_row(1, 2),
            make_archive_row(2, 3),
            make_archive_row(1, 4),
            make_archive_row(3, 4),
        ],
    )
    table = archive.daily_revenue_table(spark, str(tmp_path))
    earlier_runs_df = sales_df.filter(col("run_date") < date(2024, 1, 4))
    for batch_df in (earlier_runs_df, earlier_runs_df, sales_df, earlier_runs_df):
        archive.merge_daily_revenue(table, batch_df)
    daily_revenue_df = table.read().select(
        day("sale_date"), "revenue", day("last_run_date")
    )
    assert collect_sorted_rows(daily_revenue_df) == [(1, 6, 4), (2, 3, 3), (3, 3, 4)]
    assert table.latest().changed_partitions() == {"2024-01-01", "2024-01-03"}


def test_backfilled_run_is_merged(spark, frame, tmp_path):
    table = archive.daily_revenue_table(spark, str(tmp_path))
    for batch in (
        [make_archive_row(1, 4)],
        [make_archive_row(1, 2), make_archive_row(1, 4)],
        [make_archive_row(1, 2)],
    ):
        archive.merge_daily_revenue(table, frame(SCHEMAS["sales_archive"], batch))
    assert collect_sorted_rows(
        table.read().select("line_count", day("last_run_date"))
    ) == [(2, 4)]


def test_compaction_partitions_by_week_and_can_be_rerun(frame, tmp_path):
    sales_df = frame(
        SCHEMAS["sales_archive"],
        [make_archive_row(7, 8), make_archive_row(7, 9), make_archive_row(8, 9)],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            archive.run_compaction(sales_df, str(tmp_path)).select("copies")
        ) == [(1,), (2,)]
    for table_dir in ("compacted-1", "compacted-2"):
        partitions = sorted(path.name for path in tmp_path.glob(f"{table_dir}/week*"))
        assert partitions == ["week_start=2024-01-01", "week_start=2024-01-08"]


def test_overwriting_run_leaves_other_partitions_unchanged(frame, tmp_path):
    schema = "id int, run_stamp string"
    write_runs(
        frame(schema, [(1, "20240101_0200"), (2, "20240102_0200")]), str(tmp_path)
    )
    first_run_files = sorted((tmp_path / "run_stamp=20240101_0200").iterdir())
    write_runs(frame(schema, [(3, "20240102_0200")]), str(tmp_path))
    assert sorted((tmp_path / "run_stamp=20240101_0200").iterdir()) == first_run_files
    assert parts(tmp_path / "run_stamp=20240102_0200") == [["id", "3"]]
