"""Upsert an export into the stored wine list, as an alternative to a full refresh."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, max_by, struct, when

from tallyhouse.frames import cached, checkpoint_with_metrics
from tallyhouse.schemas import WINE_ATTRIBUTES, WINERY_LIST
from tallyhouse.sinks.database import Database
from tallyhouse.sinks.files import write_lines
from tallyhouse.sources.csv_feeds import WINERY
from tallyhouse.sources.lines import data_lines


def merge_wines(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target`` by id, recording the ``action`` taken for each row.

    An update overwrites all attributes of its id, and no rows are deleted. Updates are
    deduplicated by id, keeping the last by ``file_name`` and ``line_no``.
    """
    attributes = struct(*WINE_ATTRIBUTES)
    latest_updates = updates.groupBy("id").agg(
        max_by(attributes, struct("file_name", "line_no")).alias("new")
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
    )
    return (
        target.select("id", attributes.alias("old"))
        .join(latest_updates, "id", "full")
        .select(
            "id",
            coalesce(new, old).alias("wine"),
            action.otherwise("updated").alias("action"),
        )
        .select("id", "wine.*", "action")
    )


def run_upsert(
    numbered_lines: DataFrame, database: Database, rejects_path: str
) -> DataFrame:
    """Atomically upsert an export into the wine table and return the merged rows with their actions.

    Lines that are malformed or do not fit the table's schema are written to ``rejects_path``.
    """
    target = database.read(numbered_lines.sparkSession, WINERY_LIST)
    is_valid = col("bad_field").isNull() & WINERY_LIST.fits()
    with cached(
        WINERY.with_exact_prices(
            WINERY.parse(data_lines(numbered_lines), keep_digits=True)
        )
    ) as parsed:
        write_lines(parsed.filter(~is_valid).select("raw_line"), rejects_path)
        merged = merge_wines(target, WINERY_LIST.conform(parsed.filter(is_valid)))
        merged, metrics = checkpoint_with_metrics(merged, rows=count("*"))
    database.replace(WINERY_LIST, merged.drop("action"), metrics["rows"])
    return merged
