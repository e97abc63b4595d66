"""Extract package declarations, imports and TODO/FIXME markers from Java-like source code.

Parsing is regex-based: a declaration is a line that starts with ``import`` or ``package``, and
its name is the text between that keyword and the first semicolon. Patterns are matched against
the whole file, which avoids exploding irrelevant lines into rows.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    concat,
    lit,
    log,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_element_at,
    when,
)

from tallyhouse.functions.text import trim

# Markers for unfinished work, highest priority first.
MARKERS = ("FIXME", "TODO")

# Listed explicitly because Java regexes use a lookup table for single characters but test ranges sequentially.
_WORD_CHARACTERS = f"{string.ascii_letters}{string.digits}_$"


def lines_starting_with(content: Column, prefix: str) -> Column:
    """Return the unindented lines that start with a literal prefix, without line endings."""
    return _find_at_line_starts(
        replace(content, lit("\r\n"), lit("\n")), rf"({re.escape(prefix)}[^\n]*+)"
    )


def import_texts(content: Column) -> Column:
    """Extract the untrimmed name from each import line that has one."""
    return _find_at_line_starts(content, r"import([^;\n]++);")


def declared_package(content: Column) -> Column:
    """Return the name in the last package declaration, or null if the declaration or its name is missing."""
    last_package = try_element_at(
        _find_at_line_starts(content, r"package(?:([^;\n]++);)?"), lit(-1)
    )
    return trim(nullif(last_package, lit("")))


def imported_packages(content: Column) -> Column:
    """Extract each import's package (the name up to its last dot), skipping static and unqualified imports."""
    return _find_at_line_starts(content, _import_pattern(r"[^.\s;]*+"))


def extract_single_imports(content: Column) -> Column:
    """Extract the ``package`` and ``simple_name`` of each single-type (non-wildcard) import."""
    pattern = _import_pattern(f"[{_WORD_CHARACTERS}]++")
    packages, simple_names = (
        _find_at_line_starts(content, pattern, group) for group in (1, 2)
    )
    return arrays_zip(packages.alias("package"), simple_names.alias("simple_name"))


def extract_body_words(content: Column) -> Column:
    """Extract the words in a file, excluding import and package lines."""
    body = regexp_replace(
        concat(lit("\n"), content), r"\n(?:import|package)[^\n]*+", ""
    )
    return regexp_extract_all(body, lit(f"[{_WORD_CHARACTERS}]++"), 0)


def marker(text: Column) -> Column:
    """Return the highest-priority marker in the text, or null if there is none."""
    return coalesce(*(when(text.contains(keyword), keyword) for keyword in MARKERS))


def marker_line_count(content: Column) -> Column:
    """Count the lines that contain a marker, returning 0 for null content."""
    marker_pattern = lit(rf"(?:{'|'.join(MARKERS)})[^\n]*+")
    count = when(marker(content).isNotNull(), regexp_count(content, marker_pattern))
    return count.otherwise(0).cast("bigint")


def help_score(popularity: Column, marker_count: Column) -> Column:
    """Return ``log(popularity) * log(marker_count)``, or 0 unless both counts are at least 2.

    Log scaling prevents one very large count from compensating for a very small one.
    """
    meets_threshold = (popularity >= 2) & (marker_count >= 2)
    return when(meets_threshold, log(popularity) * log(marker_count)).otherwise(0.0)


def _import_pattern(name_pattern: str) -> str:
    whitespace = r"[ \t\r\x0B\f]*+"
    return rf"import{whitespace}([^.\s;][^\s;]*)\.({name_pattern}){whitespace};"


def _find_at_line_starts(content: Column, pattern: str, group: int = 1) -> Column:
    # Unlike a ``^`` anchor, a literal prefix lets the regex engine skip ahead.
    return regexp_extract_all(concat(lit("\n"), content), lit("\n" + pattern), group)
