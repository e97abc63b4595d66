"""Incrementally aggregated tables whose write cost scales with batch size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.sinks.versioned import VersionedTable

FAN_IN = 8


class SummaryTable:
    """A table of partial aggregates, such as totals or sessions, with tiered compaction.

    ``combine`` must produce the same result regardless of how rows are split into partial aggregates.
    Each batch stores only its own aggregate. Every 8th batch compacts the last 8, every 64th the last
    64, and so on. Both write amplification and the number of parts merged on read are thus logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.parts = VersionedTable(
            spark, path, f"{schema}, first_batch bigint", col("first_batch")
        )
        self._combine = combine

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Merge a batch into the table. This is idempotent for a given batch ID."""
        if self.parts.has(batch_id):
            # A replayed micro-batch must still be evaluated, or the streaming state would miss its updates.
            batch_df.write.format("noop").mode("append").save()
            return
        num_batches = 1
        while (batch_id + 1) % (num_batches * FAN_IN) == 0:
            num_batches *= FAN_IN
        first_batch = batch_id + 1 - num_batches
        base_snapshot = self.parts.before(batch_id)
        parts_to_compact = [
            part for part in base_snapshot.folders if int(part) >= first_batch
        ]
        summary_df = self._combine(
            base_snapshot.read(parts_to_compact)
            .drop("first_batch")
            .unionByName(batch_df)
        )
        self.parts.commit(
            batch_id,
            summary_df.withColumn("first_batch", lit(first_batch).cast("bigint")),
            parts_to_compact,
        )
        self.parts.expire()

    def read(self) -> DataFrame:
        """Return the combined aggregate of all committed batches."""
        return self._combine(self.parts.read().drop("first_batch"))
