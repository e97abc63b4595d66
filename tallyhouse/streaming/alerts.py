"""Streaming alerts for products whose daily units reach the top-seller threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, lit, struct, when

from tallyhouse.frames import checkpoint, checkpoint_with_metrics
from tallyhouse.functions.times import day_of, time_slot
from tallyhouse.operators.running import running_sum
from tallyhouse.plans.retail.sellers import TOP_QUANTITY
from tallyhouse.streaming.messages import DeduplicatedSalesJob

_KEY = ["product_name", "sale_date"]
_ALERT_COLUMNS = [*_KEY, "alert_time", "units_at_alert"]
_PENDING = "pending"


class TopSellerAlerts(DeduplicatedSalesJob):
    """Append one alert per product and day when its running total first reaches the threshold.

    Sales with the same ``received_time`` are summed together, and the next batch may contain more
    rows for this batch's latest timestamp, including returns. An alert at that timestamp therefore
    stays `pending` until a later timestamp arrives or `finish` is called.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitions: int | None = None,
        threshold: int = TOP_QUANTITY,
    ):
        super().__init__(spark, folder, partitions)
        self.threshold = threshold
        is_pending = (col("units") >= threshold) & ~col("alerted")
        self.sums = self.versioned_table(
            "running_sums",
            "product_name string, sale_date date, received_time timestamp_ntz, units bigint, alerted boolean",
            when(is_pending, _PENDING).otherwise(col("sale_date").cast("string")),
        )
        self.alerts = self.append_only_table(
            "alerts",
            "product_name string, sale_date date, alert_time timestamp_ntz, units_at_alert bigint",
        )

    def write_sales(self, sales: DataFrame, batch_id: int) -> None:
        previous = self.sums.before(batch_id)
        new_increments = sales.select(
            "product_name",
            day_of("publish_time").alias("sale_date"),
            "received_time",
            col("units_sold").alias("units"),
            lit(False).alias("alerted"),
        )
        pending_flushed = self.alerts.has(_after(previous.version))
        increments, metrics = checkpoint_with_metrics(
            new_increments.unionByName(
                previous.read([_PENDING]).withColumn("alerted", lit(pending_flushed))
            ),
            days=collect_set(col("sale_date").cast("string")),
            last_moment=F.max("received_time").cast("string"),
        )
        # Treat each stored total as one more increment, timestamped at its latest sale.
        updates = checkpoint(
            self._follow_sums(
                previous.read(metrics["days"]).unionByName(increments),
                metrics["last_moment"],
            )
        )
        has_reached = col("reached").isNotNull()
        self.alerts.append(
            2 * batch_id,
            updates.filter(has_reached & ~col("alerted")).select(*_KEY, "reached.*"),
        )
        sums = updates.withColumn("alerted", col("alerted") | has_reached).drop(
            "reached"
        )
        self.sums.commit(batch_id, sums, [*metrics["days"], _PENDING])

    def pending(self) -> DataFrame:
        """Return provisional alerts at the latest timestamp. More rows with that timestamp could cancel them."""
        latest = self.sums.latest()
        return (
            latest.read([] if self.alerts.has(_after(latest.version)) else [_PENDING])
            .drop("alerted")
            .toDF(*_ALERT_COLUMNS)
        )

    def finish(self) -> None:
        """Treat the latest timestamp as complete and flush pending alerts. The job can still process more batches."""
        if not self.alerts.has(flush_id := _after(self.sums.latest().version)):
            self.alerts.append(flush_id, self.pending())

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _follow_sums(
        self, increments: DataFrame, max_received_time: str | None
    ) -> DataFrame:
        """Return the updated total and first confirmed threshold crossing (``reached``) per product and day."""
        received_time = col("received_time")
        running_total = col("so_far")
        agg_exprs = F.sum("units").alias("units"), bool_or("alerted").alias("alerted")
        units_by_time = increments.groupBy(*_KEY, received_time).agg(*agg_exprs)
        cumulative = running_sum(
            units_by_time,
            {"so_far": col("units")},
            [received_time],
            _KEY,
            slice_by=time_slot(received_time, 1),
        )
        has_reached = (running_total >= self.threshold) & (
            received_time < lit(max_received_time).cast("timestamp_ntz")
        )
        alert = when(
            has_reached,
            struct(
                received_time.alias("alert_time"), running_total.alias("units_at_alert")
            ),
        )
        return cumulative.groupBy(*_KEY).agg(
            F.max(received_time).alias("received_time"),
            *agg_exprs,
            F.min(alert).alias("reached"),
        )


def _after(batch_id: int) -> int:
    """Return the odd ID that `finish` uses to flush alerts after a batch. Regular batches use even IDs."""
    return 2 * batch_id + 1
