"""Tables derived from the archive of nightly sales loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count

from tallyhouse.frames import checkpoint_with_metrics
from tallyhouse.functions.times import day_of, week_start
from tallyhouse.sinks.editions import Editions
from tallyhouse.sinks.versioned import VersionedTable
from tallyhouse.sources.archive import sale_revenue

_DAILY_REVENUE_SCHEMA = "sale_date date, product_name string, line_count bigint, units bigint, revenue decimal(38,4), last_run_date date"


def daily_revenue_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of daily revenue per product, partitioned by sale date."""
    return VersionedTable(spark, path, _DAILY_REVENUE_SCHEMA, col("sale_date"))


def merge_daily_revenue(table: VersionedTable, runs: DataFrame) -> None:
    """Merge complete nightly runs into the daily revenue table, in any order.

    Late-arriving sales update their original sale date, and only affected partitions are
    rewritten. The merge is idempotent: the table tracks merged runs and skips them if they
    reappear in any batch.
    """
    snapshot = table.latest()
    new_runs = runs.filter(
        ~col("run_date").isin(*map(date.fromisoformat, snapshot.sources))
    )
    keys = (
        day_of("time_stamp").alias("sale_date"),
        "product_name",
        col("run_date").alias("last_run_date"),
    )
    aggs = (
        count("*").alias("line_count"),
        F.sum("units_sold").alias("units"),
        F.sum(sale_revenue()).alias("revenue"),
    )
    changes, metrics = checkpoint_with_metrics(
        new_runs.groupBy(*keys).agg(*aggs),
        runs=collect_set(col("last_run_date").cast("string")),
    )
    if not metrics["runs"]:
        return
    table.merge(
        snapshot.version + 1,
        changes,
        ["sale_date", "product_name"],
        sorted(metrics["runs"]),
        line_count=F.sum("line_count"),
        units=F.sum("units"),
        revenue=F.sum("revenue"),
        last_run_date=F.max("last_run_date"),
    )


def run_compaction(archive: DataFrame, output: str) -> DataFrame:
    """Deduplicate the archive, write it partitioned by sale week, and read it back.

    Files are sorted by timestamp so that queries over a few days can skip most of a week's row groups.
    Each run writes a new table ``<output>/compacted-<n>``, so a failed run leaves earlier tables intact.
    """
    dedup_keys = ["time_stamp", "product_name", "units_sold", "retail_price"]
    compacted = (
        archive.groupBy(*dedup_keys)
        .agg(F.min("run_date").alias("first_run_date"), count("*").alias("copies"))
        .select(
            *dedup_keys,
            week_start("time_stamp").alias("week_start"),
            "first_run_date",
            "copies"
        )
    )
    sorted_df = compacted.hint("rebalance", "week_start").sortWithinPartitions(
        "week_start", "time_stamp"
    )
    with Editions(archive.sparkSession, output, "compacted").new() as path:
        sorted_df.write.parquet(path, partitionBy="week_start")
    return (
        archive.sparkSession.read.schema(compacted.schema)
        .parquet(path)
        .select(*compacted.columns)
    )
