"""Readers for a source code corpus, with one row per file and its text in ``content``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.text import matches_glob

JAVA_FILES = "*.java"
TRIAL_DOCUMENTS = 3000
CONTENT_QUERY = "SELECT content FROM source_files"


def read_source_folder(
    spark: SparkSession, folder: str, pattern: str = JAVA_FILES
) -> DataFrame:
    """Recursively read the ``file_path`` and ``content`` of files whose names match the glob pattern."""
    files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.select("_metadata.file_path", col("value").alias("content"))


def filter_files_by_pattern(files: DataFrame, pattern: str = JAVA_FILES) -> DataFrame:
    """Return corpus rows whose ``file_path`` matches the glob pattern."""
    return files.filter(matches_glob(col("file_path"), pattern))


def query_corpus(files: DataFrame, query: str = CONTENT_QUERY) -> DataFrame:
    """Run a SQL query with the corpus exposed as ``source_files``."""
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return files.sparkSession.sql(
        f"WITH source_files AS (TABLE {{files}}) (\n{escaped_query}\n)", files=files
    )


def limit_files(files: DataFrame, max_files: int = TRIAL_DOCUMENTS) -> DataFrame:
    """Return ``file_id`` and ``content`` for the lowest file IDs, for a reproducible trial run.

    The cutoff ID is computed first so the content scan can skip higher IDs. The IDs are shuffled
    before the limit so the number of per-partition top-N results to merge does not grow with the scan.
    """
    lowest_ids_df = (
        files.select("file_id").distinct().orderBy("file_id").limit(max_files)
    )
    return files.select("file_id", "content").filter(
        col("file_id") <= lowest_ids_df.agg(F.max("file_id")).scalar()
    )
