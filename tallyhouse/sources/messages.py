"""Read message bus deliveries and parse sales records from their JSON payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, posexplode, when

from tallyhouse.frames import with_computed_columns
from tallyhouse.functions.json_values import (
    has_json_type,
    get_field,
    parse_with_sentinel,
    unwrap_json_values,
)
from tallyhouse.sources.lines import STREAM_OPTIONS

DELIVERY_SCHEMA = "message_id bigint, publish_time timestamp_ntz, received_time timestamp_ntz, payload string"

# Required fields of a JSON sale record and their SQL types.
_SALE_MEMBERS = {"product_name": "string", "units_sold": "bigint"}


def stream_deliveries(
    spark: SparkSession, folder: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Stream deliveries from files arriving in a directory. Options are passed to Spark's file source.

    The message jobs accept any streaming DataFrame with these columns, such as the output of `bus.to_deliveries`.
    """
    return spark.readStream.load(
        folder, file_format, DELIVERY_SCHEMA, **STREAM_OPTIONS | options
    )


def parse_payloads(deliveries_df: DataFrame) -> DataFrame:
    """Parse each payload into a ``values`` array. Non-array payloads yield one element; invalid JSON yields null."""
    payload = col("payload")
    parsed_df = deliveries_df.withColumn("_parsed", parse_with_sentinel(payload))
    return with_computed_columns(
        parsed_df, values=unwrap_json_values(col("_parsed"), payload)
    ).drop("_parsed")


def extract_sale_records(parsed_df: DataFrame) -> DataFrame:
    """Explode deliveries into one row per valid sale. ``record_no`` is its 1-based position in ``values``."""
    exploded_df = parsed_df.select("*", posexplode("values").alias("position", "value"))
    return exploded_df.filter(_is_valid_sale(col("value"))).select(
        "message_id",
        (col("position") + 1).alias("record_no"),
        "publish_time",
        "received_time",
        *(
            get_field(col("value"), name).try_cast(sql_type).alias(name)
            for name, sql_type in _SALE_MEMBERS.items()
        ),
    )


def find_invalid_deliveries(parsed_df: DataFrame) -> DataFrame:
    """Return invalid deliveries with a reason (``not_json`` or ``bad_record``) and their invalid record count."""
    # Higher-order array functions are interpreted, so first filter out the common case of a single valid sale.
    is_single_valid_sale = array_size("values").eqNullSafe(1) & _is_valid_sale(
        get("values", 0)
    )
    invalid_count = array_size(F.filter("values", lambda value: ~_is_valid_sale(value)))
    reason = when(col("bad_values").isNull(), "not_json").when(
        col("bad_values") > 0, "bad_record"
    )
    return (
        with_computed_columns(
            parsed_df.filter(~is_single_valid_sale), bad_values=invalid_count
        )
        .select(
            "message_id",
            "received_time",
            "payload",
            reason.alias("reason"),
            "bad_values",
        )
        .dropna(subset="reason")
    )


def _is_valid_sale(value: Column) -> Column:
    has_name, has_units = (
        has_json_type(get_field(value, name), sql_type)
        for name, sql_type in _SALE_MEMBERS.items()
    )
    return has_name & has_units
