"""Strict JSON parsing: no trailing text, and no coercion between strings and numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyhouse.functions.text import trim

# JSON allows duplicate object keys, but Spark's parser rejects them by default.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``[text, sentinel]`` into an array of variants, for use with `unwrap_json_values`.

    Spark stops parsing after the first JSON value and ignores trailing text. The sentinel, a hash
    of the text, is the second and last element only if the text was exactly one JSON value.
    """
    wrapped = concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    return try_parse_json(wrapped).cast("array<variant>")


def unwrap_json_values(parsed: Column, text: Column) -> Column:
    """Return a JSON array's elements, a single-element array for any other value, or null for invalid JSON."""
    value = get(parsed, 0)
    sentinel = get(parsed, 1)
    is_valid = (size(parsed) == 2) & (sentinel.try_cast("bigint") == xxhash64(text))
    values = when(
        trim(text).startswith("["), value.try_cast("array<variant>")
    ).otherwise(array(value))
    return when(is_valid, values)


def get_field(value: Column, key: str) -> Column:
    """Return a JSON object's field, or null if it is missing or the value is not an object."""
    return try_variant_get(value, f"$.{key}", "variant")


def has_json_type(value: Column, sql_type: str) -> Column:
    """Check whether a value has exactly the given type, such as ``string`` or ``bigint``, without coercion."""
    return schema_of_variant(value).eqNullSafe(sql_type.upper())
