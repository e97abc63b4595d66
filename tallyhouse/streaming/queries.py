"""Run the streaming jobs against a directory of captured tables.

Each feed is replayed into an input directory in ``arrivals`` batches. After each batch, the job
resumes from its checkpoint, processes the new input and stops, simulating a scheduled run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import epoch_seconds
from tallyhouse.session import shuffle_partitions
from tallyhouse.sinks.catalog import new_namespace
from tallyhouse.sources import replay
from tallyhouse.sources.lines import stream_lines, stream_shards
from tallyhouse.sources.messages import stream_deliveries
from tallyhouse.sources.sales_lines import parse_offers
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import new_folder, scratch_folder
from tallyhouse.streaming.alerts import TopSellerAlerts
from tallyhouse.streaming.confirmations import UnconfirmedSales
from tallyhouse.streaming.deliveries import (
    SALES_TABLE,
    DeadLetters,
    OnTimeWindows,
    SalesToTable,
)
from tallyhouse.streaming.job import CatalogJob, StreamJob
from tallyhouse.streaming.messages import (
    DailyLeaders,
    ProductTotals,
    SalesBursts,
    UniqueSales,
)
from tallyhouse.streaming.shards import IncrementalSalesLoad
from tallyhouse.streaming.till import ClosedWindows, HourlyCounts, TopSellersOnOffer

ARRIVALS = 2

_DELIVERIES_PER_PARTITION = 100_000


def stream_sales_to_table(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Replay all deliveries into the typed sales table and return its contents."""
    return _replay_messages(_new_sales_table_job(spark), data_dir, arrivals)


def stream_json_source(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Build the typed sales table from deliveries in JSON Lines files, as written by a bus connector."""
    return _replay_messages(_new_sales_table_job(spark), data_dir, arrivals, "json")


def stream_dead_letters(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Return invalid deliveries with their rejection reason."""
    return _replay_messages(
        DeadLetters(spark, new_folder(spark, "dead-letters")), data_dir, arrivals
    )


def stream_on_time_windows(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Return sales totals per one-hour sliding window, excluding deliveries delayed by more than an hour."""
    return _replay_messages(
        OnTimeWindows(spark, new_folder(spark, "on-time")), data_dir, arrivals
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Return sales after deduplicating deliveries by message ID."""
    job = UniqueSales(
        spark, new_folder(spark, "unique-sales"), _state_partitions(spark, data_dir)
    )
    return _replay_messages(job, data_dir, arrivals)


def stream_product_totals(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Return the current total units sold per product."""
    job = ProductTotals(
        spark, new_folder(spark, "totals"), _state_partitions(spark, data_dir)
    )
    return _replay_messages(job, data_dir, arrivals)


def stream_daily_top_products(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Return each day's top ten products by units sold."""
    job = DailyLeaders(
        spark, new_folder(spark, "leaders"), _state_partitions(spark, data_dir)
    )
    return _replay_messages(job, data_dir, arrivals)


def stream_sales_bursts(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Return each product's sales bursts, separated by more than 30 minutes of inactivity."""
    job = SalesBursts(
        spark, new_folder(spark, "bursts"), _state_partitions(spark, data_dir)
    )
    return _replay_messages(job, data_dir, arrivals)


def stream_top_seller_alerts(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Return one alert for each product and day whose cumulative units reached the top-seller threshold."""
    job = TopSellerAlerts(
        spark, new_folder(spark, "alerts"), _state_partitions(spark, data_dir)
    )
    _replay_messages(job, data_dir, arrivals)
    job.finish()
    return job.result()


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Replay the full till log and return the line count per one-hour sliding window."""
    return _replay_lines(
        HourlyCounts(spark, new_folder(spark, "hourly")),
        _till_log_batches(spark, data_dir, arrivals),
    )


def stream_closed_windows(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Replay till files in chronological order and return the hourly counts for closed windows."""
    return _run_closed_windows(
        replay.with_arrival_times(read_table(spark, data_dir, "sales_tsv")), arrivals
    )


def stream_closed_feed_windows(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Return closed-window counts for the collector feed, which has recorded arrival times and till clock skew."""
    return _run_closed_windows(read_table(spark, data_dir, "till_feed"), arrivals)


def stream_top_sellers_on_offer(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Return the top-seller till lines for products on offer, emitted as they arrived."""
    offers = parse_offers(read_table(spark, data_dir, "offers_tsv"))
    job = TopSellersOnOffer(spark, new_folder(spark, "on-offer"), offers)
    return _replay_lines(job, _till_log_batches(spark, data_dir, arrivals))


def stream_unconfirmed_sales(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Return till sales with no confirming message within five minutes."""
    job = UnconfirmedSales(spark, new_folder(spark, "unconfirmed"))
    batches = zip(
        _till_log_batches(spark, data_dir, arrivals),
        _delivery_batches(spark, data_dir, arrivals),
        strict=True,
    )
    with scratch_folder(spark, "till-inbox") as till_input_dir, scratch_folder(
        spark, "bus-inbox"
    ) as bus_input_dir:
        for lines, deliveries in batches:
            replay.write_log(lines, till_input_dir)
            deliveries.write.mode("append").parquet(bus_input_dir)
            job.catch_up(
                stream_lines(spark, till_input_dir),
                stream_deliveries(spark, bus_input_dir),
            )
    return job.result()


def sales_incremental_load(
    spark: SparkSession, data_dir: str, arrivals: int = ARRIVALS
) -> DataFrame:
    """Incrementally load all CSV shards and return the sales table."""
    job = IncrementalSalesLoad(spark, new_folder(spark, "incremental"))
    with scratch_folder(spark, "inbox") as input_dir:
        for shards in replay.split_by_date_range(
            read_table(spark, data_dir, "sales_csv"), "arrived_on", arrivals
        ):
            replay.write_shards(shards, input_dir)
            job.catch_up(stream_shards(spark, input_dir))
    return job.result()


def _new_sales_table_job(spark: SparkSession) -> SalesToTable:
    return SalesToTable(
        spark, new_folder(spark, "sales"), f"{new_namespace(spark)}.{SALES_TABLE}"
    )


def _run_closed_windows(till_log: DataFrame, arrivals: int) -> DataFrame:
    spark = till_log.sparkSession
    till_log = till_log.select("raw_line", "arrived_at")
    job = ClosedWindows(spark, new_folder(spark, "closed-windows"))
    with scratch_folder(spark, "inbox") as input_dir:
        for lines in replay.split_into_batches(
            till_log, epoch_seconds(col("arrived_at")), arrivals
        ):
            lines.write.parquet(input_dir, mode="append")
            job.catch_up(spark.readStream.schema(till_log.schema).parquet(input_dir))
    return job.result()


def _delivery_batches(
    spark: SparkSession, data_dir: str, arrivals: int
) -> list[DataFrame]:
    deliveries = read_table(spark, data_dir, "sales_messages")
    return replay.split_into_batches(
        deliveries, epoch_seconds(col("received_time")), arrivals
    )


def _till_log_batches(
    spark: SparkSession, data_dir: str, arrivals: int
) -> list[DataFrame]:
    """Split the till log into batches, each containing the next range of lines from every till."""
    return replay.split_into_batches(
        read_table(spark, data_dir, "sales_tsv"), col("line_no"), arrivals
    )


def _state_partitions(spark: SparkSession, data_dir: str) -> int:
    """Choose a state partition count from the replay's input size, since Spark does not adapt it for streams."""
    target_partitions = (
        read_table(spark, data_dir, "sales_messages").count()
        // _DELIVERIES_PER_PARTITION
    )
    return min(
        shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, target_partitions),
    )


def _replay_messages(
    job: StreamJob | CatalogJob,
    data_dir: str,
    arrivals: int,
    file_format: str = "parquet",
) -> DataFrame:
    with scratch_folder(job.spark, "inbox") as input_dir:
        for deliveries in _delivery_batches(job.spark, data_dir, arrivals):
            deliveries.write.save(input_dir, file_format, mode="append")
            job.catch_up(stream_deliveries(job.spark, input_dir, file_format))
    return job.result()


def _replay_lines(job: StreamJob, arrivals: list[DataFrame]) -> DataFrame:
    with scratch_folder(job.spark, "inbox") as input_dir:
        for lines in arrivals:
            replay.write_log(lines, input_dir)
            job.catch_up(stream_lines(job.spark, input_dir))
    return job.result()
