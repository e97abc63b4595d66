"""Text, CSV and Parquet sinks. Each output is a directory of part files written in parallel."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.delimited import CSV_DIALECT, to_csv_line
from tallyhouse.operators.running import Order


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a single-column DataFrame verbatim, one line per row."""
    df.write.mode(mode).text(path)


def write_delimited(df: DataFrame, path: str) -> None:
    """Write one comma-separated line per row, without a header."""
    write_lines(df.select(to_csv_line(*df.columns)), path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV shards, each with a header row."""
    df.write.mode(mode).options(**CSV_DIALECT).csv(path, header=True)


def write_top_list(
    df: DataFrame, path: str, order_by: Order, columns: list[str]
) -> None:
    """Write a top-N result as a single sorted CSV file without a header. The caller applies the limit."""
    sorted_df = df.repartition(1).sortWithinPartitions(*order_by).select(*columns)
    sorted_df.write.options(**CSV_DIALECT, maxRecordsPerFile=0).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read CSV files written by this module. Empty strings are read as null."""
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema, header=header, multiLine=True, mode="FAILFAST"
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_stamp(run_time: datetime) -> str:
    """Format a run time as an identifier with minute precision, such as ``20240115_0200``."""
    return f"{run_time:%Y%m%d_%H%M}"


def write_runs(df: DataFrame, path: str) -> None:
    """Write CSV shards partitioned by ``run_stamp``. A rerun overwrites only its own partition."""
    writer = df.write.mode("overwrite").options(
        **CSV_DIALECT, partitionOverwriteMode="dynamic"
    )
    writer.partitionBy("run_stamp").csv(path, header=True)


def read_runs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all runs as one DataFrame. Filtering on ``run_stamp`` enables partition pruning."""
    runs_df = read_csv(spark, path, f"{schema}, run_stamp string")
    return runs_df.select("run_stamp", *runs_df.drop("run_stamp").columns)
