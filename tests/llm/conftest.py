import duckdb
import pytest

from tallyhouse.llm.tables import SCHEMAS


@pytest.fixture(scope="session")
def corpus(data_dir) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection
