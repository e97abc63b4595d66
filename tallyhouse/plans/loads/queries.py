"""Entry points that run the load jobs and data quality checks on a directory of captured tables.

A load writes to the caller's ``database`` and stores its files under ``output``. These default to an embedded
database whose wine table is seeded with the captured list, and a new subdirectory of the shared directory.
"""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, replace

from tallyhouse.frames import create_report_df
from tallyhouse.plans.loads import archive, audit, quarantine
from tallyhouse.schemas import WINERY_LIST
from tallyhouse.sinks.files import read_runs, write_runs
from tallyhouse.sources import replay
from tallyhouse.sources.csv_feeds import SALES, WINERY, CsvFeed
from tallyhouse.sources.lines import data_lines
from tallyhouse.sources.tables import CAPTURE_TIME, read_table
from tallyhouse.storage import new_folder, scratch_folder

_LOAD_REPORT_SCHEMA = (
    "dataset string, run_stamp string, files bigint, data_lines bigint, clean_rows bigint, "
    "rejected_rows bigint, loaded boolean, table_rows bigint"
)
_KNOWN_PRICES_QUERY = """
SELECT "winery", "variety", "province", "country", "points", NULLIF("price", 0) AS "known_price" FROM {wines}
"""


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected lines from both CSV feeds, with their source location and invalid field."""
    output = new_folder(spark, "quarantine")
    wines, sales = (
        quarantine.run_split(feed, _read_feed_lines(spark, data_dir, feed), output)
        for feed in (WINERY, SALES)
    )
    return wines.union(sales)


def sales_reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sales rejected only for missing fractional seconds and return them as typed records."""
    output = new_folder(spark, "reject-replay")
    table = quarantine.recovered_sales_table(spark, f"{output}/recovered")
    quarantine.run_reject_replay(
        _read_feed_lines(spark, data_dir, SALES), table, f"{output}/still_rejected"
    )
    return table.read()


def shard_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and line counts for every shard of both CSV feeds."""
    wines, sales = (
        audit.audit_shards(feed, _read_feed_lines(spark, data_dir, feed))
        for feed in (WINERY, SALES)
    )
    return wines.union(sales)


def resent_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales shards that were redelivered under a different file name."""
    return audit.find_resent_shards(_read_feed_lines(spark, data_dir, SALES))


def sales_without_resent_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales after deduplicating redelivered shards."""
    return SALES.records(
        data_lines(audit.drop_resent_shards(_read_feed_lines(spark, data_dir, SALES)))
    )


def delivery_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of message bus deliveries that exceed each lateness threshold."""
    return audit.profile_delays(read_table(spark, data_dir, "sales_messages"))


def sales_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the CSV export and the till log, by day and product."""
    return audit.reconcile_feeds(
        _read_feed_lines(spark, data_dir, SALES),
        read_table(spark, data_dir, "sales_tsv"),
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate wine IDs within a nightly run, which would cause its load to fail."""
    return audit.find_duplicate_keys(
        read_table(spark, data_dir, "winery_snapshots"), ["run_date", *WINERY_LIST.key]
    )


def sink_run_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each nightly wine snapshot as CSV under its run stamp, rerun the latest, and read all runs back."""
    snapshots = read_table(spark, data_dir, "winery_snapshots")
    output = new_folder(spark, "runs")
    date_digits = replace(col("run_date").cast("string"), lit("-"))
    runs = snapshots.withColumn(
        "run_stamp", concat(date_digits, lit(f"_{CAPTURE_TIME:%H%M}"))
    )
    latest_run_date = snapshots.agg(F.max("run_date")).first()[0]
    write_runs(runs.drop("run_date"), output)
    write_runs(runs.filter(col("run_date") == latest_run_date).drop("run_date"), output)
    return read_runs(spark, output, WINERY_LIST.schema)


def daily_revenue_merge(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Merge the archived runs into a new daily revenue table in batches and return the result."""
    table = archive.daily_revenue_table(spark, new_folder(spark, "daily-revenue"))
    for batch in replay.split_by_date_range(
        read_table(spark, data_dir, "sales_archive"), "run_date", batches
    ):
        archive.merge_daily_revenue(table, batch)
    return table.read().withColumn("revenue", col("revenue").cast("double"))


def sales_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales archive and rewrite it partitioned by sale week."""
    return archive.run_compaction(
        read_table(spark, data_dir, "sales_archive"), new_folder(spark, "compacted")
    )


def _read_feed_lines(spark: SparkSession, data_dir: str, feed: CsvFeed) -> DataFrame:
    return read_table(spark, data_dir, f"{feed.name}_csv")
