"""Append-only sinks that write one partition directory per batch."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import storage
from tallyhouse.frames import create_report_df


class AppendOnlyTable:
    """A file-based table partitioned by batch ID.

    Appends are idempotent: a batch retried after a restart overwrites its own partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format

    def append(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write a batch to its partition."""
        batch_df.write.format(self.file_format).mode("overwrite").save(
            f"{self.path}/batch={batch_id:d}"
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has written any data files."""
        file_names = storage.list_names(self.spark, f"{self.path}/batch={batch_id:d}")
        return any(name.startswith("part-") for name in file_names)

    def read(self) -> DataFrame:
        """Read all batches written so far."""
        if not storage.exists(self.spark, self.path):
            return create_report_df(self.spark, [], self.schema)
        return (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .load(self.path)
            .drop("batch")
        )
