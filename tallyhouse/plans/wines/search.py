"""Substring search over the raw lines of the winery files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.sinks.files import write_lines
from tallyhouse.sources.lines import Paths, read_lines

SEARCH_TERM = "California"


def filter_lines_containing(lines: DataFrame, term: str = SEARCH_TERM) -> DataFrame:
    """Return lines containing ``term`` as a literal, case-sensitive substring. Lines are not parsed."""
    return lines.filter(col("raw_line").contains(term))


def run_search(
    spark: SparkSession, source: Paths, output: str, term: str = SEARCH_TERM
) -> DataFrame:
    """Write the source lines containing ``term`` to ``output`` and return them."""
    matches = filter_lines_containing(read_lines(spark, source), term)
    write_lines(matches, output)
    return matches
