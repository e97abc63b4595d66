"""Trimming, line splitting, glob matching and ASCII folding."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    split,
    when,
)

WHITESPACE = " \t\r\n\v\f"
BYTE_ORDER_MARK = "\ufeff"


def trim(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def split_lines(document: Column) -> Column:
    """Split a document into lines on LF or CRLF. A lone CR is not a line ending."""
    lines = split(replace(document, lit("\r\n"), lit("\n")), "\n")
    newline_count = octet_length(document) - octet_length(replace(document, lit("\n")))
    is_last_line_empty = document.endswith("\n") | (document == "")
    return when(is_last_line_empty, F.slice(lines, 1, newline_count)).otherwise(lines)


def matches_glob(name: Column, pattern: str) -> Column:
    """Check whether a name matches a glob, where ``*`` matches any string and ``?`` any single character."""
    escaped = re.sub(r"([%_\\])", r"\\\1", pattern)
    return name.like(escaped.replace("*", "%").replace("?", "_"))


def ascii_fold(text: Column) -> Column:
    """Apply NFKD normalization and remove non-ASCII characters: ``Café`` becomes ``Cafe``.

    Spark has no Unicode normalization function, so this calls its bundled ICU library.
    """
    compatibility = lit(True)
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, compatibility
    )
    has_non_ascii = octet_length(text) > length(text)
    folded = regexp_replace(decomposed, r"\P{ASCII}+", "")
    return when(has_non_ascii, folded).otherwise(text)


def normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase ASCII letters and digits, for matching spelling variants."""
    return lower(regexp_replace(ascii_fold(name), "[^A-Za-z0-9]+", ""))


def bare_id(product_id: Column) -> Column:
    """Strip the surrounding whitespace and leading zeros that tills and offer lists sometimes add to an id."""
    return regexp_replace(trim(product_id), r"^0+(?=\d)", "")
