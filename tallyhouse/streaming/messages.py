"""Streaming jobs that deduplicate message bus deliveries by message ID."""

from abc import abstractmethod
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, min_by, struct, zeroifnull

from tallyhouse.functions.times import day_of, to_instant
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.temporal import merge_sessions
from tallyhouse.plans.retail.revenue import TOP_PRODUCTS
from tallyhouse.sinks.summaries import SummaryTable
from tallyhouse.sources.messages import parse_payloads, extract_sale_records
from tallyhouse.streaming.job import StreamJob

_SALES_SCHEMA = "message_id bigint, record_no int, publish_time timestamp_ntz, product_name string, units_sold bigint"
_TOTALS_SCHEMA = "product_name string, records bigint, units bigint, first_published timestamp_ntz, last_published timestamp_ntz"
_DAILY_UNITS_SCHEMA = "sale_date date, product_name string, units bigint"
_LEADERBOARD_SCHEMA = "sale_date date, place int, product_name string, units bigint"
_BURSTS_SCHEMA = "product_name string, burst_start timestamp_ntz, burst_end timestamp_ntz, records bigint, units bigint"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class DeduplicatedSalesJob(StreamJob):
    """Base class for jobs that process sales from only the earliest delivery of each message.

    Deliveries must arrive in ``received_time`` order. Redeliveries can be arbitrarily late, so
    unless `forget_after` is called, the RocksDB state store retains every message ID
    indefinitely. Payloads are not stored.

    ``dropDuplicates`` would keep an arbitrary delivery within a batch and shuffle all copies of a
    message to one task. Instead, the state tracks a delivery count per ID, and a message is
    new if all its deliveries are in the current batch.
    """

    output_mode = "update"
    settings = StreamJob.settings | _ROCKSDB_STATE_SETTINGS
    _horizon: str | None = None

    def forget_after(self, retention: str) -> Self:
        """Limit deduplication state to a retention period such as ``7 days``. Call before the job's first run.

        Retention is measured back from the latest publish time. Deliveries of older messages always count as new.
        """
        self._horizon = retention
        return self

    def transform(self, stream: DataFrame) -> DataFrame:
        ids = stream.select("message_id")
        if self._horizon:
            ids = stream.select(
                "message_id", to_instant(col("publish_time")).alias("published")
            )
            ids = ids.withWatermark("published", self._horizon)
        counts = (
            ids.groupBy(*ids.columns)
            .agg(count("*").alias("deliveries_ever"))
            .drop("published")
        )
        return stream.unionByName(counts, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        earliest = min_by(
            struct("publish_time", "received_time", "payload"), "received_time"
        )
        is_new = count("received_time") >= zeroifnull(F.sum("deliveries_ever"))
        messages = batch.groupBy("message_id").agg(
            earliest.alias("earliest"), is_new.alias("is_new")
        )
        first_deliveries = messages.filter("is_new").select("message_id", "earliest.*")
        self.write_sales(
            extract_sale_records(parse_payloads(first_deliveries)), batch_id
        )

    @abstractmethod
    def write_sales(self, sales: DataFrame, batch_id: int) -> None:
        """Write the sales from one micro-batch's new messages to the job's tables."""


class UniqueSales(DeduplicatedSalesJob):
    """Append sales from deduplicated messages, with each sale's position in its payload."""

    def __init__(self, spark: SparkSession, folder: str, partitions: int | None = None):
        super().__init__(spark, folder, partitions)
        self.sales = self.append_only_table("sales", _SALES_SCHEMA)

    def write_sales(self, sales: DataFrame, batch_id: int) -> None:
        self.sales.append(batch_id, sales.drop("received_time"))

    def result(self) -> DataFrame:
        return self.sales.read()


class ProductTotals(DeduplicatedSalesJob):
    """Maintain the sale count, total units, and first and last publish times per product.

    Each batch writes one row per affected product only.
    """

    def __init__(self, spark: SparkSession, folder: str, partitions: int | None = None):
        super().__init__(spark, folder, partitions)
        self.totals = SummaryTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, self._combine
        )

    def write_sales(self, sales: DataFrame, batch_id: int) -> None:
        self.totals.add(
            batch_id, _to_initial_aggregates(sales, "first_published", "last_published")
        )

    @staticmethod
    def _combine(totals: DataFrame) -> DataFrame:
        return totals.groupBy("product_name").agg(
            F.sum("records").alias("records"),
            F.sum("units").alias("units"),
            F.min("first_published").alias("first_published"),
            F.max("last_published").alias("last_published"),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class DailyLeaders(DeduplicatedSalesJob):
    """Maintain each day's top products by units sold. Late messages update the day they were published.

    Returns can move any product into the top N, so ``daily_units`` stores totals for all products.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitions: int | None = None,
        places: int = TOP_PRODUCTS,
    ):
        super().__init__(spark, folder, partitions)
        self.places = places
        self.units = self.versioned_table(
            "daily_units", _DAILY_UNITS_SCHEMA, col("sale_date")
        )
        self.leaders = self.versioned_table("leaders", _LEADERBOARD_SCHEMA)

    def write_sales(self, sales: DataFrame, batch_id: int) -> None:
        sale_date = day_of("publish_time").alias("sale_date")
        changes = sales.groupBy(sale_date, "product_name").agg(
            F.sum("units_sold").alias("units")
        )
        merged = self.units.merge(
            batch_id, changes, ["sale_date", "product_name"], units=F.sum("units")
        )
        changed_days = merged.read(merged.changed_partitions())
        top_products = top_per_group(
            changed_days, self.places, [desc("units"), "product_name"], ["sale_date"]
        )
        self.leaders.upsert(batch_id, top_products, ["sale_date", "place"])

    def result(self) -> DataFrame:
        return self.leaders.read()


class SalesBursts(DeduplicatedSalesJob):
    """Sessionize each product's sales into bursts separated by more than ``gap_minutes`` of inactivity.

    Bursts are never final, since a late sale can extend one or merge it with the next. Spark's
    session windows require a watermark for that reason, so this job uses the table as its state.
    Each batch writes bursts for its own sales only, which are merged with adjacent stored bursts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitions: int | None = None,
        gap_minutes: int = 30,
    ):
        super().__init__(spark, folder, partitions)
        merge_bursts = partial(
            merge_sessions,
            keys=["product_name"],
            start="burst_start",
            end="burst_end",
            totals=["records", "units"],
            gap_minutes=gap_minutes,
        )
        self.bursts = SummaryTable(
            spark, f"{folder}/bursts", _BURSTS_SCHEMA, merge_bursts
        )

    def write_sales(self, sales: DataFrame, batch_id: int) -> None:
        self.bursts.add(
            batch_id, _to_initial_aggregates(sales, "burst_start", "burst_end")
        )

    def result(self) -> DataFrame:
        return self.bursts.read()


def _to_initial_aggregates(sales: DataFrame, start: str, end: str) -> DataFrame:
    """Convert each sale to a single-record partial aggregate."""
    time_columns = (col("publish_time").alias(name) for name in (start, end))
    return sales.select(
        "product_name",
        *time_columns,
        lit(1).alias("records"),
        col("units_sold").alias("units"),
    )
