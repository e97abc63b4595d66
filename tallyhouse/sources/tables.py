"""Schemas and reader for captured data: a directory with one ``<name>.parquet`` per feed or stored table.

Text feeds are captured as line tables, with ``file_name``, ``line_no`` and ``raw_line`` columns.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.messages import DELIVERY_SCHEMA

# Default run time for replays.
CAPTURE_TIME = datetime(2024, 1, 15, 2, 0)

_LINES_SCHEMA = "file_name string, line_no bigint, raw_line string"
_WINE_SCHEMA = "id bigint, winery string, variety string, province string, country string, points int, price decimal(18,4)"

SCHEMAS = {
    "winery_csv": _LINES_SCHEMA,
    "winery_stored": _WINE_SCHEMA,
    "winery_snapshots": f"{_WINE_SCHEMA}, run_date date",
    "sales_csv": f"{_LINES_SCHEMA}, arrived_on date",
    "sales_plain": _LINES_SCHEMA,
    "sales_tsv": _LINES_SCHEMA,
    "offers_tsv": _LINES_SCHEMA,
    "sales_messages": DELIVERY_SCHEMA,
    "sales_archive": (
        "time_stamp timestamp_ntz, product_name string, units_sold bigint, retail_price decimal(18,4), run_date date"
    ),
    "source_files": "file_id bigint, repo_name string, file_path string, content string",
    "till_feed": f"{_LINES_SCHEMA}, arrived_at timestamp_ntz",
    "shop_products": "product_id bigint, aisle string",
    "shop_offers": "product_id bigint, offer_name string, discount int, start_date date, end_date date",
    "shop_sales": "product_id bigint, sale_date date, units_sold bigint",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a captured table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
