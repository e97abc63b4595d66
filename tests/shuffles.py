"""Helper for inspecting the shuffles in a DataFrame's physical plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]
