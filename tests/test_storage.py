"""Tests for scratch folders, checkpoints, line numbering and incrementally updated tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tallyhouse import storage
from tallyhouse.frames import checkpoint
from tallyhouse.session import bytes_setting, temporary_settings
from tallyhouse.sinks.batches import AppendOnlyTable
from tallyhouse.sinks.files import write_lines
from tallyhouse.sinks.summaries import SummaryTable
from tallyhouse.sinks.versioned import VersionedTable
from tallyhouse.sources import replay
from tallyhouse.sources.lines import (
    data_lines,
    numbered,
    read_shards,
    read_verbatim,
    drop_headers,
)
from tests.comparison import collect_sorted_rows
from tests.files import write_file

LINES_SCHEMA = "file_name string, line_no bigint, raw_line string"
TOTALS_SCHEMA = "day int, name string, total bigint"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), TOTALS_SCHEMA, col("day"))


def test_scratch_folder_is_created_in_shared_folder_and_cleaned_up(spark, tmp_path):
    storage.shared_folder(spark)
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {storage.SHARED_FOLDER_SETTING: str(tmp_path)}):
            with storage.scratch_folder(spark, "test") as folder:
                local_path = Path(folder.removeprefix("file:"))
                assert local_path.is_dir() and local_path.is_relative_to(tmp_path)
    assert not local_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("10MB", 10 * 2**20), ("512", 512), ("2g", 2**31)]
)
def test_size_settings_are_read_in_bytes(spark, text, size):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold") == size


def test_size_estimates_stay_bounded_across_repeated_self_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = checkpoint(df.join(df.toDF("id"), "id").join(df.toDF("id"), "id"))
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**300


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    files = {
        "big 1%.csv": [f"line {n}" if n % 7 else "" for n in range(500)],
        "small.csv": ["a", "b\rc"],
    }
    for name, lines in files.items():
        write_file(tmp_path / name, *lines, end="\r\n")
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
    }
    with temporary_settings(spark, small_split_settings), numbered(
        read_shards(spark, f"{tmp_path}/*.csv")
    ) as lines:
        assert lines.rdd.getNumPartitions() > 4
        assert collect_sorted_rows(lines) == [
            (name, n, line) for name in files for n, line in enumerate(files[name], 1)
        ]


def test_headers_are_dropped_without_shuffle_join_or_cache(
    spark, tmp_path, as_if_large
):
    files = {
        f"{n} 1%.csv": ["header", *(f"line {n}" if n % 7 else "" for n in range(300))]
        for n in range(2)
    }
    files |= {
        "blank first.csv": ["", "a"],
        "only header.csv": ["header"],
        "empty.csv": [],
        "twice.csv": ["b", "b"],
    }
    for name, lines in files.items():
        write_file(tmp_path / name, *lines)
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
    }
    with temporary_settings(
        spark,
        small_split_settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"},
    ):
        df = drop_headers(read_shards(spark, str(tmp_path)))
        expected = sorted(
            (name, line) for name, lines in files.items() for line in lines[1:]
        )
        assert (
            collect_sorted_rows(df)
            == collect_sorted_rows(df.filter("raw_line != 'header'"))
            == expected
        )
        assert df.rdd.getNumPartitions() > 4
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan
        and "Join" not in plan
        and "InMemoryTableScan" not in plan
    )


@pytest.mark.parametrize("first", ["\ufeffmarked", "\ufeff", "plain"])
def test_written_lines_are_read_back_verbatim(spark, frame, tmp_path, first):
    lines = frame(
        "raw_line string", [first, "bad\r", "", "\ufeff\ufeff", "\r"]
    ).coalesce(1)
    write_lines(lines, str(tmp_path / "lines"))
    assert collect_sorted_rows(
        read_verbatim(spark, str(tmp_path / "lines"))
    ) == collect_sorted_rows(lines)


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and remove cached blocks to simulate losing an executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_checkpoint_survives_executor_loss(spark):
    random_ids = checkpoint(
        spark.range(50)
        .selectExpr("java_method('java.util.UUID', 'randomUUID')")
        .distinct()
    )
    expected = collect_sorted_rows(random_ids)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(random_ids) == expected


def test_line_numbers_survive_executor_loss_and_split_size_change(spark, tmp_path):
    write_file(tmp_path / "a.csv", *map(str, range(1, 300)))
    with numbered(read_shards(spark, str(tmp_path))) as lines:
        simulate_executor_loss(spark)
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
            assert collect_sorted_rows(lines) == [
                ("a.csv", n, str(n)) for n in range(1, 300)
            ]


def test_multipart_shard_replay_preserves_file_name_and_data_lines(
    spark, frame, tmp_path
):
    captured = frame(LINES_SCHEMA, [("a/b.csv", n, str(n)) for n in range(1, 12)])
    replay.write_shards(captured, str(tmp_path), min_lines_per_part=4)
    with numbered(read_shards(spark, str(tmp_path))) as lines:
        assert (
            collect_sorted_rows(lines.filter("line_no = 1"))
            == [("a/b.csv", 1, "1")] * 3
        )
        assert collect_sorted_rows(
            data_lines(lines).drop("line_no")
        ) == collect_sorted_rows(data_lines(captured).drop("line_no"))


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(table, frame):
    initial = table.commit(0, frame(TOTALS_SCHEMA, [(1, "a", 1), (2, None, 2)]))
    for _ in range(2):
        merged = table.merge(
            1,
            frame(TOTALS_SCHEMA, [(2, None, 5), (3, "a", 7)]),
            ["day", "name"],
            total=F.sum("total"),
        )
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (2, None, 7), (3, "a", 7)]
    assert merged.changed_partitions() == {"2", "3"}
    assert merged.folders["1"] == initial.folders["1"]
    assert collect_sorted_rows(table.before(1).read()) == [(1, "a", 1), (2, None, 2)]


def test_failed_write_leaves_table_unchanged(table, frame):
    table.commit(0, frame(TOTALS_SCHEMA, [(1, "a", 1)]))
    failing_df = table.read().withColumn(
        "name", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        table.commit(1, failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "a", 1)]
    assert collect_sorted_rows(table.commit(1, frame(TOTALS_SCHEMA, [])).read()) == []


def test_commit_rejects_overwrite_of_partition_not_marked_for_replacement(table, frame):
    table.commit(0, frame(TOTALS_SCHEMA, [(1, "a", 1)]))
    with pytest.raises(ValueError, match="not being replaced"):
        table.commit(1, frame(TOTALS_SCHEMA, [(1, "b", 1)]), replacing=["2"])


def test_unused_folders_exclude_those_referenced_by_last_two_versions(table, frame):
    versions = [
        table.upsert(n, frame(TOTALS_SCHEMA, [(day, "a", n)]), ["day"])
        for n, day in enumerate([1, 2, 2, 2])
    ]
    assert table.unused_folders() == [f"{table.path}/{versions[1].folders['2']}"]


def test_versions_expire_only_in_the_run_that_wrote_them(spark, table, frame):
    prior_run_snapshot = VersionedTable(
        spark, table.path, TOTALS_SCHEMA, col("day")
    ).commit(0, frame(TOTALS_SCHEMA, [(1, "a", 0)]))
    for version in range(1, 5):
        table.commit(version, frame(TOTALS_SCHEMA, [(1, "a", version)]))
        table.expire()
    assert sorted(
        folder.name.split("-")[1] for folder in Path(table.path).glob("version-*")
    ) == ["0", "3", "4"]
    assert table.unused_folders() == [f"{table.path}/{prior_run_snapshot.folders['1']}"]
    assert collect_sorted_rows(table.before(4).read()) == [(1, "a", 3)]
    table.commit(5, frame(TOTALS_SCHEMA, []))
    table.expire()
    assert (table.latest().version, collect_sorted_rows(table.read())) == (5, [])


def test_summary_table_compacts_incrementally_and_expires_old_parts(
    spark, frame, tmp_path
):
    def sum_by_name(df):
        return df.groupBy("name").agg(F.sum("total").alias("total"))

    totals = SummaryTable(
        spark, str(tmp_path), "name string, total bigint", sum_by_name
    )
    for batch_id in (*range(8), 7, 8):
        totals.add(
            batch_id, frame("name string, total bigint", [("a", 1), (None, batch_id)])
        )
    assert collect_sorted_rows(totals.read()) == [(None, 36), ("a", 9)]
    assert (
        totals.parts.read().count() == 4 and len(list(tmp_path.glob("version-*"))) == 2
    )


def test_batch_append_is_idempotent(spark, frame, tmp_path):
    sink = AppendOnlyTable(spark, str(tmp_path / "log"), "n int")
    assert collect_sorted_rows(sink.read()) == []
    for batch_id in (0, 1, 1):
        sink.append(batch_id, frame("n int", [batch_id]))
    assert collect_sorted_rows(sink.read()) == [(0,), (1,)]
