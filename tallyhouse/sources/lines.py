"""Read text files as DataFrames of lines. Lines end with LF or CRLF; a lone CR is treated as data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from tallyhouse.frames import cached
from tallyhouse.functions.text import BYTE_ORDER_MARK
from tallyhouse.functions.times import from_instant
from tallyhouse.operators.joins import checkpoint_with_size, lookup

# A shard too large for one writer may arrive as a ``shard=<url-encoded name>`` directory
# of part files, each starting with the header.
SHARD_FOLDER_KEY = "shard"

# By default, the file source ignores new files modified more than a week before the newest file.
STREAM_OPTIONS = {"maxFileAge": "36500d"}

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_SPLIT_KEY = ["path", "split_start"]

Paths = str | Sequence[str]


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, directories or glob patterns into one ``raw_line`` row per line."""
    return read_shards(spark, paths).select("raw_line")


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lines from files arriving in a directory. Options are passed to Spark's file source."""
    return stream_shards(spark, folder, **options).select("raw_line")


def stream_arrivals(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lines like `stream_lines`, adding the file modification time as ``arrived_at``."""
    text_df = spark.readStream.options(**_TEXT_OPTIONS | STREAM_OPTIONS | options).text(
        folder
    )
    return text_df.select(
        _strip_trailing_cr(),
        from_instant(col("_metadata.file_modification_time")).alias("arrived_at"),
    )


def read_verbatim(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``raw_line`` as `write_lines` wrote it, preserving any trailing CR or leading byte order mark.

    Spark always strips a file's leading BOM, so it is detected by comparing the file size with the bytes read.
    """
    lines_df = (
        spark.read.options(**_TEXT_OPTIONS)
        .text(folder)
        .select(*_file_metadata_columns(), "value", "_metadata.file_size")
    )
    skipped_bytes = F.max("file_size") - F.sum(octet_length("value") + 1)
    files_df = lines_df.groupBy("path").agg(
        (skipped_bytes == len(BYTE_ORDER_MARK.encode())).alias("had_mark")
    )
    bom_files_df, size_bytes = checkpoint_with_size(files_df.filter("had_mark"))
    if not size_bytes:
        return lines_df.select(col("value").alias("raw_line"))
    joined_df = lookup(
        lines_df.withColumn("is_first", _is_first_line_of_file()),
        bom_files_df,
        "path",
        "left",
        table_bytes=size_bytes,
    )
    bom_prefix = when(col("is_first") & col("had_mark"), BYTE_ORDER_MARK).otherwise("")
    return joined_df.select(concat(bom_prefix, "value").alias("raw_line"))


def read_shards(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines with their file path and split offset, for use with `with_header_flag` or `numbered`.

    Spark's CSV reader is unsuitable for loads that must account for every line: it drops
    blank lines and treats the first non-blank line as the header.
    """
    return _with_file_metadata(
        spark.read.options(**_TEXT_OPTIONS).text(
            [paths] if isinstance(paths, str) else list(paths)
        )
    )


def stream_shards(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream files from a directory with the `read_shards` schema. Each micro-batch contains whole files."""
    return _with_file_metadata(
        spark.readStream.options(**_TEXT_OPTIONS | STREAM_OPTIONS | options).text(
            folder
        )
    )


def with_header_flag(shards: DataFrame) -> DataFrame:
    """Return ``file_name``, ``raw_line`` and an ``is_header`` flag for the first line of each file.

    The input must come directly from the reader. Each task computes the flag without a cache, join or shuffle.
    """
    return shards.select(
        _file_name(col("path")).alias("file_name"),
        "raw_line",
        _is_first_line_of_file().alias("is_header"),
    )


def drop_headers(shards: DataFrame) -> DataFrame:
    """Drop each file's first line, regardless of content, and return ``file_name`` and ``raw_line``.

    The input must come directly from the reader.
    """
    return with_header_flag(shards).filter(~col("is_header")).drop("is_header")


@contextmanager
def numbered(shards: DataFrame) -> Iterator[DataFrame]:
    """Yield lines with ``file_name`` and a 1-based ``line_no``, cached for the duration of the context.

    The input may have been parsed, but must not have been filtered or shuffled. Each task assigns
    row IDs, which are converted to line numbers using per-split line counts. Caching pins the
    split-to-task assignment, keeping the IDs stable across task retries. If there are too many splits
    to broadcast the counts, the lines are shuffled. Use `with_header_flag` if you only need to
    identify headers.
    """
    with cached(shards.withColumn("_row", monotonically_increasing_id())) as lines_df:
        cumulative_line_count = F.sum("lines").over(
            Window.partitionBy("path").orderBy("split_start")
        )
        offsets_df = (
            lines_df.groupBy(*_SPLIT_KEY)
            .agg(count("*").alias("lines"), F.max("_row").alias("last_row"))
            .select(
                *_SPLIT_KEY,
                _file_name(col("path")).alias("file_name"),
                (cumulative_line_count - col("last_row")).alias("_shift"),
            )
        )
        numbered_df = lookup(lines_df, offsets_df, _SPLIT_KEY).withColumn(
            "line_no", col("_row") + col("_shift")
        )
        yield numbered_df.select(
            "file_name",
            "line_no",
            *(name for name in shards.columns if name not in _SPLIT_KEY),
        )


def data_lines(numbered_df: DataFrame) -> DataFrame:
    """Drop line 1 of each file, which is treated as the header regardless of content."""
    return numbered_df.filter(col("line_no") != 1)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(*_file_metadata_columns(), _strip_trailing_cr())


def _file_metadata_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
    ]


def _strip_trailing_cr() -> Column:
    line = col("value")
    return (
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("raw_line")
    )


def _is_first_line_of_file() -> Column:
    """Return a flag for the first line a task reads from a split at file offset 0.

    No built-in function can access the previous row without a shuffle. The UDF receives only one integer per line.
    """

    @arrow_udf("boolean")
    def is_file_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch in batches:
            path_hashes = batch.fill_null(0).to_numpy()
            yield pa.array(
                (np.diff(path_hashes, prepend=previous_hash) != 0) & (path_hashes != 0)
            )
            previous_hash = path_hashes[-1]

    # Mark the UDF as non-deterministic so filters are not pushed down past it.
    return is_file_start.asNondeterministic()(
        when(col("split_start") == 0, xxhash64("path"))
    )


def _file_name(uri: Column) -> Column:
    path = _percent_decode(uri)
    shard_folder = regexp_extract(path, f"/{SHARD_FOLDER_KEY}=([^/]+)/", 1)
    # Shard directory names are percent-encoded twice: by the producer and by Spark's writer.
    return when(
        shard_folder != "", _percent_decode(_percent_decode(shard_folder))
    ).otherwise(substring_index(path, "/", -1))


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
