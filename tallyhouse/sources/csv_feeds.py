"""The winery and sales CSV feeds. Each definition specifies the parsing rules, header and target table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, when
from pyspark.sql.types import DecimalType

from tallyhouse.frames import with_computed_columns
from tallyhouse.functions.casts import (
    to_numeric_string,
    to_integer,
    to_number,
    to_number_or_zero,
    to_sale_time,
)
from tallyhouse.functions.delimited import split_csv_line, unquote
from tallyhouse.schemas import SALES_WEEKLY, WINERY_LIST, Table


def any_text(text: Column) -> Column:
    """Return the field unchanged, preserving whitespace and empty strings."""
    return text


@dataclass(frozen=True)
class CsvFeed:
    """A CSV feed definition: ordered fields, each with a converter that returns null for invalid input."""

    name: str
    fields: dict[str, Callable[[Column], Column]]
    table: Table

    @property
    def header(self) -> str:
        return ",".join(self.fields)

    def parse(self, lines_df: DataFrame, keep_digits: bool = False) -> DataFrame:
        """Parse each ``raw_line`` into typed columns and add ``bad_field``.

        ``bad_field`` names the first missing or invalid field, and is null for a valid line. Extra
        fields are ignored. ``keep_digits`` adds the ``*_digits`` columns required by `with_exact_prices`.
        """
        split_df = lines_df.withColumn("_cells", split_csv_line(col("raw_line")))
        raw_df = split_df.withColumns(
            {
                f"_{name}": unquote(get("_cells", position))
                for position, name in enumerate(self.fields)
            }
        )
        typed_df = with_computed_columns(
            raw_df,
            **{name: convert(col(f"_{name}")) for name, convert in self.fields.items()},
        )
        bad_field = coalesce(*(when(col(name).isNull(), name) for name in self.fields))
        price_cols = self._prices if keep_digits else []
        digit_cols = (
            to_numeric_string(col(f"_{name}"), col(name)).alias(f"{name}_digits")
            for name in price_cols
        )
        return typed_df.select(
            *lines_df.columns, *self.fields, bad_field.alias("bad_field"), *digit_cols
        )

    def with_exact_prices(self, parsed_df: DataFrame) -> DataFrame:
        """Replace double prices with their numeric strings to avoid floating-point error when rounding."""
        return parsed_df.withColumns(
            {name: col(f"{name}_digits") for name in self._prices}
        )

    @property
    def _prices(self) -> list[str]:
        return [
            name
            for name, data_type in self.table.columns.items()
            if isinstance(data_type, DecimalType)
        ]

    def records(self, lines_df: DataFrame) -> DataFrame:
        """Parse lines and return the typed columns of the valid rows."""
        return clean(self.parse(lines_df)).select(*self.fields)


def clean(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that passed validation."""
    return parsed_df.filter(col("bad_field").isNull())


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that failed validation."""
    return parsed_df.filter(col("bad_field").isNotNull())


WINERY = CsvFeed(
    "winery",
    {
        "id": to_integer,
        "winery": any_text,
        "variety": any_text,
        "province": any_text,
        "country": any_text,
        "points": to_integer,
        "price": to_number_or_zero,
    },
    WINERY_LIST,
)

SALES = CsvFeed(
    "sales",
    {
        "time_stamp": to_sale_time,
        "product_name": any_text,
        "units_sold": to_integer,
        "retail_price": to_number,
    },
    SALES_WEEKLY,
)
