"""Quarantine handling for malformed lines in text jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.frames import checkpoint_with_metrics
from tallyhouse.sinks.files import write_lines
from tallyhouse.sources.sales_lines import filter_valid_rows


class BadLinesError(ValueError):
    """Raised when a job encounters malformed lines in strict mode."""


def set_aside(df: DataFrame, quarantine_path: str, strict: bool = False) -> DataFrame:
    """Write non-null ``bad_line`` values to a quarantine directory and return the valid rows.

    In strict mode, any bad line raises `BadLinesError` before output is written.
    The DataFrame is checkpointed so the input is parsed only once across all of a job's outputs.
    Filter or aggregate before calling this function, preserving the bad lines.
    """
    df, metrics = checkpoint_with_metrics(
        df, lines=count("bad_line"), example=F.max("bad_line")
    )
    if strict and metrics["lines"]:
        raise BadLinesError(
            f"{metrics['lines']} lines cannot be used, such as {metrics['example']!r}"
        )
    write_lines(df.select("bad_line").dropna(), quarantine_path)
    return filter_valid_rows(df)
