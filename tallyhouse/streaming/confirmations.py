"""Reconcile the till log against the message bus to find sales with no confirming message."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, sequence, when

from tallyhouse.functions.times import minutes, time_slot
from tallyhouse.sinks.summaries import SummaryTable
from tallyhouse.sources.messages import parse_payloads, extract_sale_records
from tallyhouse.sources.sales_lines import timed_till_sales
from tallyhouse.streaming.job import StreamJob

_MATCH_KEY = ["product_name", "quantity", "slot"]
# Rows with an event time count identical unconfirmed lines. The others hold a time bucket's confirmation bounds.
_SCHEMA = (
    "product_name string, quantity bigint, slot bigint, until timestamp_ntz, since timestamp_ntz, "
    "product_id string, event_time timestamp_ntz, lines bigint"
)


class UnconfirmedSales(StreamJob):
    """Track till sales with no message of the same product name and quantity published within the allowed delay.

    Consumes two streams: till lines and deliveries. Either can be arbitrarily late, so a
    sale is removed from the result once its matching message arrives.

    A range join would pair every line of a high-volume product with every nearby message. Instead,
    time is split into buckets (``slot``) as wide as the allowed delay. A message confirms its own
    bucket up to its publish time, and the previous bucket from its publish time minus the delay,
    so two bounds per bucket summarize all its messages. Identical lines are aggregated into a count,
    limiting even the busiest bucket to one row per product ID and second. Each batch writes only
    its own confirmation bounds and unconfirmed lines.
    """

    def __init__(self, spark: SparkSession, folder: str, delay_minutes: int = 5):
        super().__init__(spark, folder)
        self.delay_minutes = delay_minutes
        self.matches = SummaryTable(
            spark, f"{folder}/unconfirmed", _SCHEMA, _drop_confirmed
        )

    def transform(self, till_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
        sales = timed_till_sales(till_lines).withColumn(
            "slot", time_slot(col("event_time"), self.delay_minutes)
        )
        publish_time = col("publish_time")
        slot_offset = col("slots_back")
        confirmation_bounds = (
            extract_sale_records(parse_payloads(deliveries))
            .withColumn("slots_back", explode(array(lit(0), lit(1))))
            .select(
                "product_name",
                col("units_sold").alias("quantity"),
                (time_slot(publish_time, self.delay_minutes) - slot_offset).alias(
                    "slot"
                ),
                when(slot_offset == 0, publish_time).alias("until"),
                when(
                    slot_offset == 1, publish_time - minutes(self.delay_minutes)
                ).alias("since"),
            )
        )
        return sales.withColumn("lines", lit(1)).unionByName(
            confirmation_bounds, allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.matches.add(batch_id, batch)

    def result(self) -> DataFrame:
        lines = self.matches.read().withColumn(
            "line", explode(sequence(lit(1), "lines"))
        )
        return lines.select("product_id", "product_name", "quantity", "event_time")


def _drop_confirmed(rows: DataFrame) -> DataFrame:
    event_time = col("event_time")
    slot_window = Window.partitionBy(*_MATCH_KEY)
    is_confirmed = (event_time <= F.max("until").over(slot_window)) | (
        event_time >= F.min("since").over(slot_window)
    )
    return (
        rows.groupBy(*_MATCH_KEY, "product_id", event_time)
        .agg(
            F.max("until").alias("until"),
            F.min("since").alias("since"),
            F.sum("lines").alias("lines"),
        )
        .withColumn("is_confirmed", coalesce(is_confirmed, lit(False)))
        .filter(~col("is_confirmed"))
        .drop("is_confirmed")
    )
