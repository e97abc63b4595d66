"""Tests for streaming jobs: crash recovery, micro-batch boundary cases and late data."""

import json
import os
from datetime import UTC, datetime, timedelta

import pytest
from tallyhouse.sinks.catalog import new_namespace
from tallyhouse.sources.bus import RECORD_SCHEMA, stream_records
from tallyhouse.sources.lines import stream_arrivals, stream_lines, stream_shards
from tallyhouse.sources.messages import DELIVERY_SCHEMA, stream_deliveries
from tallyhouse.streaming import queries
from tallyhouse.streaming.alerts import TopSellerAlerts
from tallyhouse.streaming.confirmations import UnconfirmedSales
from tallyhouse.streaming.deliveries import BusLanding, OnTimeWindows, SalesToTable
from tallyhouse.streaming.messages import DailyLeaders, ProductTotals, SalesBursts
from tallyhouse.streaming.shards import IncrementalSalesLoad
from tallyhouse.streaming.till import ClosedWindows, HourlyCounts
from tests.awkward_tables import SALES_HEADER, line_table, write_tables
from tests.comparison import collect_sorted_rows
from tests.files import write_file

MIDNIGHT = datetime(2024, 3, 10)


def at(minute):
    return MIDNIGHT + timedelta(minutes=minute)


def make_sale_message(
    message_id, published_minute, received_minute, units, product_name="Mug"
):
    return (
        message_id,
        at(published_minute),
        at(received_minute),
        json.dumps({"product_name": product_name, "units_sold": units}),
    )


def till_line(minute, quantity=1):
    return f"1\t{at(minute)}.000000\tMug\t{quantity}"


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Provide a helper that appends a batch of deliveries to the source folder and returns a stream over it."""

    def append_deliveries(*deliveries):
        frame(DELIVERY_SCHEMA, deliveries).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "bus")
        )
        return stream_deliveries(spark, str(tmp_path / "bus"))

    return append_deliveries


@pytest.fixture
def log(spark, tmp_path):
    """Provide a helper that adds a file of till lines to the source folder and returns a stream over that folder."""

    def append_lines(*lines, read=stream_lines):
        write_file(tmp_path / f"till/{len(list(tmp_path.glob('till/*')))}.txt", *lines)
        return read(spark, str(tmp_path / "till"))

    return append_lines


def test_alert_stays_pending_until_received_time_advances_then_is_final(
    spark, tmp_path, deliver
):
    job = TopSellerAlerts(spark, str(tmp_path / "job"))
    job.catch_up(
        deliver(make_sale_message(1, 0, 5, 95), make_sale_message(2, 0, 5, 90, "Pen"))
    )
    assert job.pending().count() == 2 and job.result().count() == 0
    job.catch_up(
        deliver(
            make_sale_message(3, 0, 5, -10), make_sale_message(4, 2000, 2000, 1, "Cap")
        )
    )
    job.catch_up(
        deliver(
            make_sale_message(5, 0, 2001, 5),
            make_sale_message(6, 0, 2002, -50),
            make_sale_message(7, 0, 2003, 90, "Pen"),
        )
    )
    expected = [
        ("Mug", MIDNIGHT.date(), at(2001), 90),
        ("Pen", MIDNIGHT.date(), at(5), 90),
    ]
    assert (
        collect_sorted_rows(job.alerts.read())
        == collect_sorted_rows(job.result())
        == expected
    )


def test_finish_flushes_pending_alerts_exactly_once(spark, tmp_path, deliver):
    job = TopSellerAlerts(spark, str(tmp_path / "job"))
    job.catch_up(deliver(make_sale_message(1, 0, 5, 95)))
    job.finish()
    job.finish()
    assert (
        collect_sorted_rows(job.alerts.read()) == [("Mug", MIDNIGHT.date(), at(5), 95)]
        and job.pending().isEmpty()
    )
    job.catch_up(deliver(make_sale_message(2, 0, 6, 1), make_sale_message(3, 0, 7, 1)))
    job.finish()
    assert job.alerts.read().count() == 1


def test_late_sale_merges_two_bursts_across_midnight(spark, tmp_path, deliver):
    job = SalesBursts(spark, str(tmp_path / "job"))
    job.catch_up(
        deliver(
            make_sale_message(1, -3000, 0, 1),
            make_sale_message(2, -20, 0, 2),
            make_sale_message(3, 40, 40, 3),
        )
    )
    job.catch_up(
        deliver(make_sale_message(4, 10, 900, 4), make_sale_message(2, -20, 901, 2))
    )
    assert collect_sorted_rows(job.result()) == [
        ("Mug", at(-3000), at(-3000), 1, 1),
        ("Mug", at(-20), at(40), 3, 9),
    ]
    assert rows_last_written(job.bursts) == 1


def rows_last_written(summaries):
    latest = summaries.parts.latest()
    return latest.read(latest.changed_partitions()).count()


def test_small_batch_avoids_full_table_rewrite(spark, tmp_path, deliver, log):
    totals, bursts, unconfirmed = (
        job_class(spark, str(tmp_path / job_class.__name__))
        for job_class in (ProductTotals, SalesBursts, UnconfirmedSales)
    )
    for message_ids in (range(2000), range(2000, 2020)):
        deliveries = deliver(
            *(
                make_sale_message(n, n % 100, 100, 1, f"product {n % 1000}")
                for n in message_ids
            )
        )
        totals.catch_up(deliveries)
        bursts.catch_up(deliveries)
        unconfirmed.catch_up(
            log(*(till_line(n % 1000) for n in message_ids)), deliveries
        )
    assert [job.result().count() for job in (totals, bursts, unconfirmed)] == [
        1000,
        1000,
        2020,
    ]
    assert list(
        map(rows_last_written, (totals.totals, bursts.bursts, unconfirmed.matches))
    ) == [20, 20, 60]


def test_deduplication_state_expires_after_retention_period(spark, tmp_path, deliver):
    job = ProductTotals(spark, str(tmp_path / "job"), partitions=2).forget_after(
        "1 day"
    )
    job.catch_up(
        deliver(
            make_sale_message(1, 0, 0, 1, "Old"),
            make_sale_message(2, 3000, 3000, 1, "Recent"),
        )
    )
    job.catch_up(
        deliver(
            make_sale_message(1, 0, 3001, 1, "Old"),
            make_sale_message(2, 3000, 3001, 1, "Recent"),
        )
    )
    assert collect_sorted_rows(job.result().select("product_name", "records")) == [
        ("Old", 2),
        ("Recent", 1),
    ]


def test_sales_return_promotes_another_product_to_leaderboard(spark, tmp_path, deliver):
    job = DailyLeaders(spark, str(tmp_path / "job"), places=1)
    job.catch_up(
        deliver(
            make_sale_message(1, 0, 0, 9),
            make_sale_message(2, 0, 0, 5, "Pen"),
            make_sale_message(3, -1, 0, 1),
        )
    )
    job.catch_up(deliver(make_sale_message(4, 0, 5000, -8)))
    assert collect_sorted_rows(job.result().drop("sale_date")) == [
        (1, "Mug", 1),
        (1, "Pen", 5),
    ]


def test_sale_is_confirmed_regardless_of_arrival_order(spark, tmp_path, deliver, log):
    job = UnconfirmedSales(spark, str(tmp_path / "job"))
    job.catch_up(
        log(till_line(-2), till_line(-3)), deliver(make_sale_message(1, 100, 100, 1))
    )
    assert job.result().count() == 2
    job.catch_up(
        log(till_line(100), till_line(101), till_line(100, quantity=2)),
        deliver(make_sale_message(2, 3, 9000, 1)),
    )
    assert collect_sorted_rows(job.result().select("event_time", "quantity")) == [
        (at(-3), 1),
        (at(100), 2),
        (at(101), 1),
    ]


def test_closed_window_is_emitted_once_and_ignores_late_lines(spark, tmp_path, log):
    job = ClosedWindows(spark, str(tmp_path / "job"), lateness="1 hour")
    invalid_lines = ["2999-01-01 00:00:00.000000", "no time"]
    job.catch_up(
        log(
            till_line(130),
            till_line(160),
            till_line(215),
            *invalid_lines,
            read=stream_arrivals,
        )
    )
    assert collect_sorted_rows(job.result()) == [(at(90), at(150), 1)]
    job.catch_up(log(till_line(140), till_line(245), read=stream_arrivals))
    assert collect_sorted_rows(job.result()) == [
        (at(90), at(150), 1),
        (at(120), at(180), 3),
    ]
    assert collect_sorted_rows(job.set_aside.read()) == list(
        zip(invalid_lines, ["ahead_of_arrival", "no_time"], strict=True)
    )


@pytest.mark.parametrize(
    "query", [queries.stream_closed_windows, queries.stream_closed_feed_windows]
)
def test_far_future_timestamp_does_not_close_windows(spark, tmp_path, query):
    minutes_by_file = {
        "first": [10, 40, 365 * 24 * 60, 100],
        "second": [20, 130, 140, 300],
    }
    lines = line_table(
        {
            name: list(map(till_line, minutes))
            for name, minutes in minutes_by_file.items()
        }
    )
    feed_rows = [(*line, at(minutes_by_file[line[0]][-1])) for line in lines]
    closed_windows = query(
        spark, write_tables(tmp_path, {"sales_tsv": lines, "till_feed": feed_rows})
    )
    # The event at minute 20 arrives too late for the window ending at minute 30, but counts in the next one.
    expected_counts = {-30: 1, 0: 3, 30: 1, 60: 1, 90: 3, 120: 2}
    assert collect_sorted_rows(closed_windows) == [
        (at(start), at(start + 60), count) for start, count in expected_counts.items()
    ]


def test_running_query_counts_late_lines_and_quarantines_lines_without_timestamps(
    spark, tmp_path, log
):
    job = HourlyCounts(spark, str(tmp_path / "job"))
    query = job.start(log(till_line(0), till_line(9000)), every="0 seconds")
    try:
        query.processAllAvailable()
        write_file(tmp_path / "late.txt", till_line(1), "no time")
        (tmp_path / "till/late.txt").hardlink_to(tmp_path / "late.txt")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result())[:2] == [
        (at(-30), at(30), 2),
        (at(0), at(60), 2),
    ]
    assert collect_sorted_rows(job.untimed.read()) == [("no time",)]


def test_late_deliveries_are_routed_to_separate_table(spark, tmp_path, deliver):
    job = OnTimeWindows(spark, str(tmp_path / "job"))
    job.catch_up(
        deliver(make_sale_message(1, 0, 60, 1), make_sale_message(2, 0, 61, 2))
    )
    assert collect_sorted_rows(job.result().select("units")) == [(1,), (1,)]
    assert collect_sorted_rows(job.late.read()) == [make_sale_message(2, 0, 61, 2)]


def test_sales_and_rejects_are_written_to_catalog_tables_exactly_once_after_crash(
    spark, tmp_path, deliver
):
    table = f"{new_namespace(spark)}.product_sales"
    mixed_payload = '[7, {"product_name": "Mug", "units_sold": 1}]'
    job = SalesToTable(spark, str(tmp_path / "job"), table)
    job.catch_up(deliver((1, at(0), at(0), mixed_payload), (2, at(0), at(0), "{")))
    # Delete the checkpoint's commit files to simulate a crash between writing the batch and committing it.
    commit_files = list(tmp_path.glob("job/_checkpoints/*/commits/*"))
    for file in commit_files:
        file.unlink()
    job.catch_up(deliver(make_sale_message(3, 0, 0, 2)))
    assert commit_files and collect_sorted_rows(spark.table(table)) == [
        ("Mug", 1),
        ("Mug", 2),
    ]
    rejected = spark.sql(f"SELECT reason, payload FROM {table}_rejected")
    assert collect_sorted_rows(rejected) == [
        ("bad_record", mixed_payload),
        ("not_json", "{"),
    ]
    with pytest.raises(ValueError, match="did not write"):
        SalesToTable(spark, str(tmp_path / "other job"), table).catch_up(
            deliver(make_sale_message(4, 0, 0, 3))
        )


def test_bus_records_are_ingested_as_deliveries_and_feed_sales_job(
    spark, frame, tmp_path
):
    payload = make_sale_message(1, 0, 0, 2, "Café")[3]
    published_at = at(130) + timedelta(microseconds=1)
    headers = [
        ("received_time", b"never"),
        ("other", None),
        ("received_time", b"2024-03-10T02:11:00"),
    ]
    records = [
        (b"7", payload.encode(), published_at.replace(tzinfo=UTC), headers),
        (b"x", b"", None, []),
        (None,) * 4,
    ]
    frame(RECORD_SCHEMA, records).write.parquet(str(tmp_path / "bus"))
    namespace = new_namespace(spark)
    landing = BusLanding(
        spark, str(tmp_path / "landing"), f"{namespace}.sales_deliveries"
    )
    landing.catch_up(stream_records(spark, str(tmp_path / "bus")))
    expected = [
        (None,) * 5,
        (None, None, None, "", 0),
        (7, published_at, at(131), payload, len(payload)),
    ]
    assert collect_sorted_rows(landing.result()) == expected
    sales = SalesToTable(spark, str(tmp_path / "sales"), f"{namespace}.product_sales")
    sales.catch_up(spark.readStream.table(landing.table))
    assert collect_sorted_rows(sales.result()) == [("Café", 2)]


def test_restart_loads_only_unprocessed_shards_regardless_of_mtime(spark, tmp_path):
    job = IncrementalSalesLoad(spark, str(tmp_path / "job"))
    for name, mtime in [("a.csv", 1_700_000_000), ("b.csv", 1_600_000_000)]:
        shard = write_file(
            tmp_path / "inbox" / name, SALES_HEADER, "2024-1-2 3:4:5.0,Mug,2,4.5", "bad"
        )
        os.utime(shard, (mtime, mtime))
        job.catch_up(stream_shards(spark, str(tmp_path / "inbox")))
    assert collect_sorted_rows(job.result().select("file_name")) == [
        ("a.csv",),
        ("b.csv",),
    ]
    assert collect_sorted_rows(job.rejected.read()) == [("bad",), ("bad",)]
