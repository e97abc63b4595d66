"""Streaming jobs that process every message bus delivery without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallyhouse.frames import cached
from tallyhouse.functions.times import minutes, sliding_window, window_bounds
from tallyhouse.sources.bus import to_deliveries
from tallyhouse.sources.messages import (
    DELIVERY_SCHEMA,
    find_invalid_deliveries,
    parse_payloads,
    extract_sale_records,
)
from tallyhouse.streaming.job import WINDOW_STATE_PARTITIONS, CatalogJob, StreamJob

SALES_TABLE = "product_sales"
DELIVERY_TABLE = "sales_deliveries"

_DEAD_LETTER_SCHEMA = "message_id bigint, received_time timestamp_ntz, payload string, reason string, bad_values int"
_WINDOW_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, records bigint, units bigint"
)


class BusLanding(CatalogJob):
    """Append raw message bus records to a landing table as deliveries, without parsing their payloads.

    The other message jobs can consume or replay this table with ``spark.readStream.table``.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str = DELIVERY_TABLE):
        super().__init__(spark, folder, table)

    def outputs(self, stream: DataFrame) -> dict[str, DataFrame]:
        return {self.table: to_deliveries(stream)}


class SalesToTable(CatalogJob):
    """Append valid sales to a table and invalid deliveries to ``<table>_rejected``.

    An array payload with an invalid element goes to both, since its valid elements still count as sales.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str = SALES_TABLE):
        super().__init__(spark, folder, table)

    def outputs(self, stream: DataFrame) -> dict[str, DataFrame]:
        parsed = parse_payloads(stream)
        return {
            self.table: extract_sale_records(parsed).select(
                "product_name", "units_sold"
            ),
            f"{self.table}_rejected": find_invalid_deliveries(parsed),
        }


class DeadLetters(StreamJob):
    """Append invalid deliveries to ``dead_letters`` with their rejection reason."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.dead_letters = self.append_only_table("dead_letters", _DEAD_LETTER_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return find_invalid_deliveries(parse_payloads(stream))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.dead_letters.append(batch_id, batch)

    def result(self) -> DataFrame:
        return self.dead_letters.read()


class OnTimeWindows(StreamJob):
    """Aggregate sales in one-hour sliding windows by publish time, routing late deliveries to ``late``.

    Lateness is measured per delivery, from publish time to received time. A watermark would measure
    it against other messages, which depends on batch boundaries, and would silently drop late data.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, lateness_minutes: int = 60):
        super().__init__(spark, folder, WINDOW_STATE_PARTITIONS)
        self.lateness_minutes = lateness_minutes
        self.windows = self.versioned_table("windows", _WINDOW_SCHEMA)
        self.late = self.append_only_table("late", DELIVERY_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        is_late = col("received_time") > col("publish_time") + minutes(
            self.lateness_minutes
        )
        delivery = struct("message_id", "publish_time", "received_time", "payload")
        late_deliveries = stream.filter(is_late).select(delivery.alias("late"))
        totals = (
            extract_sale_records(parse_payloads(stream.filter(~is_late)))
            .groupBy(sliding_window("publish_time"))
            .agg(count("*").alias("records"), F.sum("units_sold").alias("units"))
            .select(*window_bounds(), "records", "units")
        )
        return totals.unionByName(late_deliveries, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.late.append(batch_id, batch.dropna(subset="late").select("late.*"))
            self.windows.upsert(batch_id, batch.drop("late").dropna(), ["window_start"])

    def result(self) -> DataFrame:
        return self.windows.read()
