"""Raw message bus records, using the columns of Spark's Kafka source with ``includeHeaders`` enabled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, try_element_at

from tallyhouse.functions.times import from_instant
from tallyhouse.sources.lines import STREAM_OPTIONS

RECORD_SCHEMA = "key binary, value binary, timestamp timestamp_ltz, headers array<struct<key: string, value: binary>>"
RECEIVED_HEADER = "received_time"


def stream_records(
    spark: SparkSession, folder: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Stream bus records from a connector's output directory. Options are passed to Spark's file source."""
    return spark.readStream.load(
        folder, file_format, RECORD_SCHEMA, **STREAM_OPTIONS | options
    )


def to_deliveries(records_df: DataFrame) -> DataFrame:
    """Convert each bus record to a delivery, adding the size of its value as ``payload_bytes``.

    The key is the message ID as a decimal string, the value is the payload, and the timestamp is the
    publish time. The last ``received_time`` header holds the receive time as an ISO string in UTC.
    Missing or unparseable fields become null, so a malformed record cannot fail the stream.
    """
    received_header = try_element_at(
        F.filter("headers", lambda header: header.key == RECEIVED_HEADER), lit(-1)
    )
    return records_df.select(
        col("key").cast("string").try_cast("bigint").alias("message_id"),
        from_instant(col("timestamp")).alias("publish_time"),
        received_header.value.cast("string")
        .try_cast("timestamp_ntz")
        .alias("received_time"),
        col("value").cast("string").alias("payload"),
        octet_length("value").alias("payload_bytes"),
    )
