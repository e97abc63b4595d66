"""Quarantine rejected lines with their source location and invalid field, and replay recoverable ones."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, trunc

from tallyhouse.frames import cached, checkpoint
from tallyhouse.functions.casts import to_sale_time
from tallyhouse.sinks.files import write_lines
from tallyhouse.sinks.versioned import VersionedTable
from tallyhouse.sources.csv_feeds import SALES, CsvFeed, clean, rejected
from tallyhouse.sources.lines import data_lines

_LINE_KEY = ["file_name", "line_no"]
_RECOVERED_SCHEMA = (
    "file_name string, line_no bigint, time_stamp timestamp_ntz, product_name string, "
    "units_sold bigint, retail_price double"
)


def run_split(feed: CsvFeed, numbered_lines: DataFrame, output: str) -> DataFrame:
    """Write valid records to ``<output>/<feed>/clean`` and rejected lines to ``<output>/<feed>/rejected``.

    Returns the rejected lines with their file name, line number and invalid field.
    """
    feed_dir = f"{output}/{feed.name}"
    with cached(
        feed.parse(data_lines(numbered_lines).select(*_LINE_KEY, "raw_line"))
    ) as parsed:
        quarantine = rejected(parsed).select(
            lit(feed.name).alias("feed"), *_LINE_KEY, "raw_line", "bad_field"
        )
        clean(parsed).select(*feed.fields).write.parquet(f"{feed_dir}/clean")
        quarantine.write.parquet(f"{feed_dir}/rejected")
    return numbered_lines.sparkSession.read.schema(quarantine.schema).parquet(
        f"{feed_dir}/rejected"
    )


def recovered_sales_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for `run_reject_replay`, partitioned by sale month."""
    return VersionedTable(spark, path, _RECOVERED_SCHEMA, trunc("time_stamp", "month"))


def run_reject_replay(
    numbered_lines: DataFrame, table: VersionedTable, rejected_path: str
) -> None:
    """Recover sales lines rejected only because their timestamp lacks fractional seconds.

    Exports omit the fraction when it is zero. Lines already in the table, matched on file name and
    line number, are skipped. Lines with any other error are written to ``rejected_path``.
    """
    rejects = rejected(SALES.parse(data_lines(numbered_lines))).select(
        *_LINE_KEY, "raw_line"
    )
    lenient_feed = replace(
        SALES, fields=SALES.fields | {"time_stamp": _parse_whole_second_timestamp}
    )
    retried = checkpoint(lenient_feed.parse(rejects))
    recovered, months = table.locate(
        clean(retried)
        .select(*_LINE_KEY, *SALES.fields)
        .replace("", None, "product_name")
    )

    snapshot = table.latest()
    existing = snapshot.read(months)
    table.commit(
        snapshot.version + 1,
        existing.unionByName(recovered.join(existing, _LINE_KEY, "left_anti")),
        months,
    )
    write_lines(rejected(retried).select("raw_line"), rejected_path)


def _parse_whole_second_timestamp(text: Column) -> Column:
    return to_sale_time(concat(text, lit(".0")))
