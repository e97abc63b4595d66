"""Base classes that manage a streaming job's directory, checkpoint and query lifecycle."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.functions.json_values import JSON_SETTINGS
from tallyhouse.session import temporary_settings
from tallyhouse.sinks.batches import AppendOnlyTable
from tallyhouse.sinks.versioned import VersionedTable
from tallyhouse.storage import exists

# Sufficient for one state row per window. Each partition adds a few files per micro-batch.
WINDOW_STATE_PARTITIONS = 2


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one directory.

    On restart, Spark replays the uncommitted batch with the same rows and batch ID. All table
    writes are keyed by batch ID, so `write_batch` is idempotent.

    ``partitions`` is the number of state store partitions and defaults to the session's
    shuffle partitions. It cannot be changed after the job's first run.
    """

    output_mode = "append"
    settings = JSON_SETTINGS

    def __init__(self, spark: SparkSession, folder: str, partitions: int | None = None):
        self.spark = spark
        self.folder = folder
        self.partitions = partitions
        self._versioned_tables: list[VersionedTable] = []

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint with trigger interval ``every``, or ``availableNow`` if unset."""
        partition_settings = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        # A query takes a copy of the session's settings when it starts.
        with temporary_settings(
            streams[0].sparkSession, self.settings | partition_settings
        ):
            writer = _build_stream_writer(
                self.transform(*streams), f"{self.folder}/_checkpoint", every
            )
            return (
                writer.outputMode(self.output_mode)
                .foreachBatch(self._write_and_expire)
                .start()
            )

    def catch_up(self, *streams: DataFrame, every: str | None = None) -> None:
        """Process all new input and stop, or keep running at trigger interval ``every`` if set."""
        self.start(*streams, every=every).awaitTermination()

    def append_only_table(
        self, name: str, schema: str, file_format: str = "parquet"
    ) -> AppendOnlyTable:
        """Return an append-only table in the job's directory."""
        return AppendOnlyTable(self.spark, f"{self.folder}/{name}", schema, file_format)

    def versioned_table(
        self, name: str, schema: str, partition_by: Column | None = None
    ) -> VersionedTable:
        """Register and return an updatable table in the job's directory. Old versions expire as the job runs."""
        self._versioned_tables.append(
            VersionedTable(self.spark, f"{self.folder}/{name}", schema, partition_by)
        )
        return self._versioned_tables[-1]

    def _write_and_expire(self, batch: DataFrame, batch_id: int) -> None:
        self.write_batch(batch, batch_id)
        for table in self._versioned_tables:
            table.expire()


class CatalogJob(ABC):
    """Base class for streaming jobs that append to catalog tables, which can be queried by name in SQL.

    Each table has its own streaming query, and Spark's file sink metadata log gives exactly-once writes.
    Missing tables are created in the job's directory. Tables populated by another writer are
    rejected, since the existing log would treat this job's first batches as already committed.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str):
        self.spark = spark
        self.folder = folder
        self.table = table

    @abstractmethod
    def outputs(self, stream: DataFrame) -> dict[str, DataFrame]:
        """Return the streaming DataFrames to append, keyed by table name."""

    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def catch_up(self, stream: DataFrame, every: str | None = None) -> None:
        """Process all new input and stop, or keep running at trigger interval ``every`` if set."""
        active_queries = []
        try:
            with temporary_settings(stream.sparkSession, JSON_SETTINGS):
                for table, df in self.outputs(stream).items():
                    active_queries.append(self._start(table, df, every))
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def _start(self, table: str, df: DataFrame, every: str | None) -> StreamingQuery:
        name = table.rpartition(".")[2]
        checkpoint_path = f"{self.folder}/_checkpoints/{name}"
        is_preexisting = not exists(
            self.spark, checkpoint_path
        ) and self.spark.catalog.tableExists(table)
        if is_preexisting and not self.spark.table(table).isEmpty():
            raise ValueError(
                f"{table} has rows that the job in {self.folder} did not write"
            )
        return _build_stream_writer(df, checkpoint_path, every).toTable(
            table, "parquet", path=f"{self.folder}/{name}"
        )


def _build_stream_writer(
    df: DataFrame, checkpoint_path: str, every: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )
