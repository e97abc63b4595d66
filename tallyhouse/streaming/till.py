"""Streaming jobs that process till log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.frames import cached
from tallyhouse.functions.times import from_instant, minutes, to_instant
from tallyhouse.operators.joins import checkpoint_with_size, lookup
from tallyhouse.plans.retail.hourly import count_lines_per_window
from tallyhouse.plans.retail.sellers import TOP_QUANTITY, is_top_seller
from tallyhouse.sources.sales_lines import (
    parse_till_log,
    filter_valid_rows,
    with_event_time,
)
from tallyhouse.streaming.job import WINDOW_STATE_PARTITIONS, StreamJob

_COUNTS_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, line_count bigint"
)


class HourlyCounts(StreamJob):
    """Maintain the line count per one-hour sliding window, accepting arbitrarily late data.

    Lines without an event time go to ``untimed``. The state holds one count per window.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, WINDOW_STATE_PARTITIONS)
        self.counts = self.versioned_table("counts", _COUNTS_SCHEMA)
        self.untimed = self.append_only_table("untimed", "raw_line string", "text")

    def transform(self, stream: DataFrame) -> DataFrame:
        lines = with_event_time(stream)
        untimed = lines.filter(col("event_time").isNull()).select("raw_line")
        return count_lines_per_window(lines).unionByName(
            untimed, allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.untimed.append(batch_id, batch.select("raw_line").dropna())
            self.counts.upsert(
                batch_id, batch.drop("raw_line").dropna(), ["window_start"]
            )

    def result(self) -> DataFrame:
        return self.counts.read()


class ClosedWindows(StreamJob):
    """Emit the final line count for each one-hour sliding window once, when the window closes.

    A window closes when the watermark (latest event time minus ``lateness``) reaches its end.
    Its state is then evicted and any further lines for it are dropped. The most recent windows
    stay open until newer lines advance the watermark.

    Input must include ``arrived_at``, as provided by `stream_arrivals`. An event time more than
    ``lead_minutes`` after arrival indicates clock skew and would close windows prematurely. These
    lines, and those without an event time, are quarantined in ``set_aside`` with a reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: str = "1 hour",
        lead_minutes: int = 5,
    ):
        super().__init__(spark, folder, WINDOW_STATE_PARTITIONS)
        self.lateness = lateness
        self.lead_minutes = lead_minutes
        self.counts = self.append_only_table("counts", _COUNTS_SCHEMA)
        self.set_aside = self.append_only_table(
            "set_aside", "raw_line string, reason string"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        event_time = col("event_time")
        max_allowed_time = col("arrived_at") + minutes(self.lead_minutes)
        reason = when(event_time.isNull(), "no_time").when(
            event_time > max_allowed_time, "ahead_of_arrival"
        )
        lines = with_event_time(stream).withColumn("reason", reason)
        valid_events = lines.filter(col("reason").isNull()).select(
            to_instant(event_time).alias("event_time")
        )
        counts = count_lines_per_window(
            valid_events.withWatermark("event_time", self.lateness)
        )
        return counts.unionByName(
            lines.select("raw_line", "reason").dropna(), allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        bounds = {
            name: from_instant(col(name)) for name in ("window_start", "window_end")
        }
        with cached(batch):
            self.set_aside.append(batch_id, batch.select("raw_line", "reason").dropna())
            self.counts.append(
                batch_id, batch.drop("raw_line", "reason").dropna().withColumns(bounds)
            )

    def result(self) -> DataFrame:
        return self.counts.read()


class TopSellersOnOffer(StreamJob):
    """Append top-seller till lines whose product is in the static ``offers`` DataFrame."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        offers: DataFrame,
        top_from: int = TOP_QUANTITY,
    ):
        super().__init__(spark, folder)
        self._offered, self._offered_bytes = checkpoint_with_size(
            offers.select("product_id").distinct()
        )
        self.top_from = top_from
        self.matches = self.append_only_table(
            "matches", "product_id string, product_name string, quantity bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        top_lines = filter_valid_rows(parse_till_log(stream)).filter(
            is_top_seller(self.top_from)
        )
        return top_lines.select("product_id", "product_name", "quantity")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.matches.append(
            batch_id,
            lookup(
                batch, self._offered, "product_id", "left_semi", self._offered_bytes
            ),
        )

    def result(self) -> DataFrame:
        return self.matches.read()
