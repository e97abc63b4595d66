"""Steps that read files, parse lines into typed records, and round-trip data through the sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from tallyhouse.functions.casts import to_integer, to_number_or_zero, to_sale_time
from tallyhouse.functions.delimited import split_csv_line, to_csv_line, unquote
from tallyhouse.schemas import SALES_WEEKLY
from tallyhouse.sinks.catalog import append_to_table, new_namespace
from tallyhouse.sinks.files import read_csv, write_csv, write_lines
from tallyhouse.sources import replay
from tallyhouse.sources.csv_feeds import SALES, WINERY, rejected
from tallyhouse.sources.lines import (
    data_lines,
    read_lines,
    read_shards,
    read_verbatim,
    drop_headers,
)
from tallyhouse.sources.sales_lines import parse_till_log, filter_valid_rows
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import new_folder


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines of the winery files, including headers."""
    log_dir = new_folder(spark, "log")
    replay.write_log(read_table(spark, data_dir, "winery_csv"), log_dir)
    return read_lines(spark, log_dir)


def scan_skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the winery shards, skipping each shard's header line."""
    return _read_shard_data_lines(spark, data_dir, "winery_csv").select("raw_line")


def union_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the data lines of all sales shards, keeping each line's source file name."""
    return _read_shard_data_lines(spark, data_dir, "sales_csv")


def ingest_wineries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid winery lines into typed records."""
    return WINERY.records(_read_data_lines(spark, data_dir, "winery_csv"))


def ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid sales lines into typed records."""
    return SALES.records(_read_data_lines(spark, data_dir, "sales_csv"))


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line's raw first field and its parsed timestamp, if valid."""
    fields = _extract_raw_fields(
        _read_data_lines(spark, data_dir, "sales_csv"), time_text=0
    )
    return fields.withColumn("time_stamp", to_sale_time(col("time_text")))


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each winery line's raw points and price fields and their parsed numeric values, if any."""
    fields = _extract_raw_fields(
        _read_data_lines(spark, data_dir, "winery_csv"), points_text=5, price_text=6
    )
    return fields.withColumns(
        {
            "points": to_integer(fields.points_text),
            "price": to_number_or_zero(fields.price_text),
        }
    )


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep valid sales that fit the database table's schema and cast them to its column types."""
    return SALES_WEEKLY.conform(
        ingest_sales(spark, data_dir).filter(SALES_WEEKLY.fits())
    )


def format_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid winery record as a CSV line in the load job's output format."""
    return ingest_wineries(spark, data_dir).select(
        to_csv_line(*WINERY.fields).alias("line")
    )


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product names of valid till lines as text and read them back."""
    return _round_trip_text(
        filter_valid_rows(
            parse_till_log(read_table(spark, data_dir, "sales_tsv"))
        ).select("product_name")
    )


def sink_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected sales lines verbatim and read them back."""
    return _round_trip_text(
        rejected(SALES.parse(_read_data_lines(spark, data_dir, "sales_csv"))).select(
            "raw_line"
        )
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid sales as CSV shards with headers and read them back."""
    records = ingest_sales(spark, data_dir)
    output_dir = f"{new_folder(spark, 'csv')}/sales"
    write_csv(records, output_dir)
    return read_csv(spark, output_dir, records.schema)


def sink_table_append(
    spark: SparkSession, data_dir: str, arrivals: int = 2
) -> DataFrame:
    """Append valid sales in ``arrivals`` batches to a catalog table created on first write, and return it."""
    table = f"{new_namespace(spark)}.sales"
    for batch in replay.split_by_date_range(
        _read_data_lines(spark, data_dir, "sales_csv"), "arrived_on", arrivals
    ):
        records = SALES.records(batch)
        append_to_table(records, table, records.schema.toDDL())
    return spark.table(table)


def _read_data_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return data_lines(read_table(spark, data_dir, name))


def _read_shard_data_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    shard_dir = new_folder(spark, "shards")
    replay.write_shards(read_table(spark, data_dir, name), shard_dir)
    return drop_headers(read_shards(spark, shard_dir))


def _extract_raw_fields(lines: DataFrame, **positions: int) -> DataFrame:
    raw_fields = (
        unquote(get("cells", position)).alias(name)
        for name, position in positions.items()
    )
    return lines.withColumn("cells", split_csv_line(col("raw_line"))).select(
        "file_name", "line_no", *raw_fields
    )


def _round_trip_text(lines: DataFrame) -> DataFrame:
    output_dir = f"{new_folder(lines.sparkSession, 'text')}/lines"
    write_lines(lines, output_dir)
    return read_verbatim(lines.sparkSession, output_dir).toDF(*lines.columns)
