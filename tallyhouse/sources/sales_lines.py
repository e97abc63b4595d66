"""Parsers for the headerless, unquoted retail feeds: plain sales lines, the till log and offers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    size,
    split,
    substring_index,
    try_element_at,
    when,
)

from tallyhouse.frames import with_computed_columns
from tallyhouse.functions.casts import to_integer, to_number
from tallyhouse.functions.times import event_time


def parse_plain_sales(
    lines_df: DataFrame, allow_extra_fields: bool = False
) -> DataFrame:
    """Parse ``time,name,units,price`` lines by splitting on every comma. The time field is ignored.

    Valid lines populate ``product_name``, ``units_sold`` and ``retail_price``. Invalid lines have
    nulls in those columns and their raw text in ``bad_line``.
    """
    fields = col("_fields")
    typed_df = with_computed_columns(
        lines_df.withColumn("_fields", split("raw_line", ",")),
        product_name=get(fields, 1),
        units_sold=to_number(get(fields, 2)),
        retail_price=to_number(get(fields, 3)),
        _has_right_width=lit(allow_extra_fields) | (size(fields) == 4),
    )
    is_valid = (
        col("_has_right_width")
        & col("units_sold").isNotNull()
        & col("retail_price").isNotNull()
    )
    return typed_df.select(
        *lines_df.columns,
        *_fields_or_bad_line(is_valid, "product_name", "units_sold", "retail_price")
    )


def parse_till_log(lines_df: DataFrame) -> DataFrame:
    """Parse tab-separated till lines with three or more fields.

    Valid lines populate ``product_id`` (first field), ``product_name`` (third) and ``quantity``
    (last, an integer). Invalid lines have nulls in those columns and their raw text in ``bad_line``.
    """
    fields = col("_fields")
    typed_df = with_computed_columns(
        lines_df.withColumn("_fields", split("raw_line", "\t")),
        product_id=get(fields, 0),
        product_name=get(fields, 2),
        quantity=to_integer(try_element_at(fields, lit(-1))),
    )
    is_valid = col("product_name").isNotNull() & col("quantity").isNotNull()
    return typed_df.select(
        *lines_df.columns,
        *_fields_or_bad_line(is_valid, "product_id", "product_name", "quantity")
    )


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Keep rows where ``bad_line`` is null and drop that column."""
    return parsed_df.filter(col("bad_line").isNull()).drop("bad_line")


def with_event_time(lines_df: DataFrame) -> DataFrame:
    """Add the ``event_time`` extracted from each line, or null if there is none."""
    return with_computed_columns(lines_df, event_time=event_time(col("raw_line")))


def timed_till_sales(lines_df: DataFrame) -> DataFrame:
    """Parse the till log and return the valid sales that have an event time."""
    sales_df = with_event_time(filter_valid_rows(parse_till_log(lines_df))).filter(
        col("event_time").isNotNull()
    )
    return sales_df.select("product_id", "product_name", "quantity", "event_time")


def parse_offers(lines_df: DataFrame) -> DataFrame:
    """Parse offer lines into ``product_id``, ``offer_name`` and ``discount``.

    The ID is always present but may be empty. The name is null if its field is missing.
    The discount is null unless it is an integer percentage from 0 to 100.
    """
    fields = split("raw_line", "\t")
    discount = to_integer(get(fields, 2))
    return lines_df.select(
        substring_index("raw_line", "\t", 1).alias("product_id"),
        get(fields, 1).alias("offer_name"),
        when(discount.between(0, 100), discount).cast("int").alias("discount"),
    )


def _fields_or_bad_line(is_valid: Column, *field_names: str) -> list[Column]:
    fields = [when(is_valid, col(name)).alias(name) for name in field_names]
    return [*fields, when(~is_valid, col("raw_line")).alias("bad_line")]
