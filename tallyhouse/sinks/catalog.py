"""Helpers for writing warehouse tables to the session catalog."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage import new_folder


def append_to_table(
    df: DataFrame, table_name: str, schema: str, table_format: str = "parquet"
) -> None:
    """Append rows to a table, creating it with the given schema if it does not exist."""
    create_sql = (
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({schema}) USING {table_format}"
    )
    df.sparkSession.sql(create_sql, {"table": table_name})
    df.write.format(table_format).mode("append").saveAsTable(table_name)


def new_namespace(spark: SparkSession) -> str:
    """Create an empty, uniquely named catalog database in the shared directory and return its name."""
    database_name = f"tallyhouse_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database_name} LOCATION {{folder}}",
        folder=new_folder(spark, "warehouse"),
    )
    return database_name
