"""Parse and format CSV lines.

``from_csv`` returns null for both empty and missing fields. The load jobs need to
distinguish the two, so lines are split here instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    to_csv,
    when,
)

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN})?[^,]*+)'

# Standard CSV options that preserve values exactly: quotes are doubled and nothing is trimmed.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def split_csv_line(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. An unclosed quote extends to the end of the line."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(cell: Column) -> Column:
    """Unquote and unescape a CSV field. Quotes are literal unless the field starts with one."""
    unquoted = regexp_replace(cell, rf'^"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def to_csv_line(*columns: Column | str) -> Column:
    """Format columns as one CSV line, quoting values where needed."""
    return to_csv(struct(*columns), CSV_DIALECT)
