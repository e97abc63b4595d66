"""Schemas of the target database tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

PRICE = DecimalType(18, 4)


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered columns and optional primary key."""

    name: str
    columns: dict[str, DataType]
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type.simpleString()}"
            for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast columns to the table's types, converting empty strings to null and rounding prices half up.

        Out-of-range values also become null, so validate with `fits` first.
        """
        return df.withColumns({name: self._conformed(name) for name in self.columns})

    def fits(self) -> Column:
        """Return a predicate that checks every value in a row is in range for its column type."""
        all_in_range = lit(True)
        for name, data_type in self.columns.items():
            if not isinstance(data_type, StringType):
                all_in_range &= col(name).isNull() | self._conformed(name).isNotNull()
        return all_in_range

    def _conformed(self, name: str) -> Column:
        if isinstance(self.columns[name], StringType):
            return nullif(col(name), lit(""))
        return col(name).try_cast(self.columns[name])


WINERY_LIST = Table(
    "winery_list",
    {
        "id": LongType(),
        "winery": StringType(),
        "variety": StringType(),
        "province": StringType(),
        "country": StringType(),
        "points": IntegerType(),
        "price": PRICE,
    },
    key=("id",),
)

WINE_ATTRIBUTES = [name for name in WINERY_LIST.columns if name not in WINERY_LIST.key]

SALES_WEEKLY = Table(
    "sales_weekly",
    {
        "time_stamp": DateType(),
        "product_name": StringType(),
        "units_sold": IntegerType(),
        "retail_price": PRICE,
    },
)
