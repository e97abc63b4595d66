"""Incremental ingestion of sales shards."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import cached
from tallyhouse.sources.csv_feeds import SALES, clean, rejected
from tallyhouse.sources.lines import drop_headers
from tallyhouse.streaming.job import StreamJob

_SALES_SCHEMA = "file_name string, time_stamp timestamp_ntz, product_name string, units_sold bigint, retail_price double"


class IncrementalSalesLoad(StreamJob):
    """Append each new shard's valid lines to ``sales`` and its invalid lines to ``rejected``.

    Consumes a stream from `stream_shards`. The checkpoint tracks loaded files by path,
    so a shard that is resent under a different name is loaded again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sales = self.append_only_table("sales", _SALES_SCHEMA)
        self.rejected = self.append_only_table("rejected", "raw_line string", "text")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(SALES.parse(drop_headers(batch))) as parsed:
            records = clean(parsed).select("file_name", *SALES.fields)
            self.sales.append(batch_id, records.replace("", None, "product_name"))
            self.rejected.append(batch_id, rejected(parsed).select("raw_line"))

    def result(self) -> DataFrame:
        return self.sales.read()
