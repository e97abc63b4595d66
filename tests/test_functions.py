"""Tests for column expressions against Python's standard library and hand-written cases."""

import csv
import json
import random
import unicodedata
from collections import Counter
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, length, transform

from tallyhouse.functions import casts, java, text, times
from tallyhouse.functions.delimited import split_csv_line, to_csv_line, unquote
from tallyhouse.functions.json_values import JSON_SETTINGS
from tallyhouse.session import temporary_settings
from tallyhouse.sources.messages import (
    DELIVERY_SCHEMA,
    find_invalid_deliveries,
    parse_payloads,
    extract_sale_records,
)


@pytest.fixture
def evaluate(frame):
    """Provide a helper that applies a column function and returns a dict mapping each input to its result."""

    def apply_function(column_fn, inputs, data_type="string"):
        return dict(
            frame(f"x {data_type}", list(inputs))
            .select("x", column_fn(col("x")).alias("y"))
            .collect()
        )

    return apply_function


def generate_random_texts(fragments, count, longest):
    rng = random.Random(1)
    return {
        "".join(rng.choices(fragments, k=rng.randint(1, longest))) for _ in range(count)
    }


def test_to_integer_accepts_only_plain_digits_within_int64_range(evaluate):
    valid = {"7": 7, "+07": 7, "\v-7\f": -7, "-9223372036854775808": -(2**63)}
    invalid = [
        "",
        " ",
        "7.0",
        "1e3",
        "1_000",
        "7L",
        "٧",
        "\x007",
        "9223372036854775808",
        "- 7",
    ]
    assert evaluate(casts.to_integer, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_to_number_accepts_only_finite_decimals(evaluate):
    valid = {"7": 7.0, "7.": 7.0, " .5\t": 0.5, "1.2E+01": 12.0, "-1e-999": 0.0}
    invalid = [
        "",
        ".",
        "7d",
        "7f",
        "nan",
        "Infinity",
        "1e999",
        "0x1p3",
        "$7",
        "1,5",
        "1e",
    ]
    assert evaluate(casts.to_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_only_empty_string_defaults_to_zero(evaluate):
    assert evaluate(casts.to_number_or_zero, ["", " ", None]) == {
        "": 0.0,
        " ": None,
        None: None,
    }


def test_to_sale_time_requires_fractional_seconds_and_valid_date(evaluate):
    valid = {"2024-1-2 3:4:5.1": datetime(2024, 1, 2, 3, 4, 5, 100_000)}
    invalid = [
        "2024-01-02 03:04:05",
        "2023-02-29 03:04:05.1",
        "2024-01-02 24:00:00.0",
        "2024-01-02 03:04:05.1\n",
    ]
    assert evaluate(casts.to_sale_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_csv_parsing_matches_csv_module(evaluate):
    lines = generate_random_texts(
        ['"', '""', ",", "a", " ", "\\", "é"], count=3000, longest=9
    )
    fields = evaluate(lambda line: transform(split_csv_line(line), unquote), lines)
    well_formed = {
        line: row
        for line in lines
        if (row := parse_csv_strict(line) or parse_csv_strict(line + '"'))
    }
    assert len(well_formed) > 1000
    assert {line: fields[line] for line in well_formed} == well_formed


def parse_csv_strict(line):
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


def test_csv_line_round_trip(evaluate):
    values = generate_random_texts(
        ['"', ",", "a", " ", "\\", "#"], count=500, longest=6
    )
    round_trip = evaluate(
        lambda value: transform(
            split_csv_line(to_csv_line(value, value.alias("y"))), unquote
        ),
        values,
    )
    assert round_trip == {value: [value, value] for value in values}


def test_large_quoted_field_does_not_overflow_stack(evaluate):
    line = '"' + 'a""' * 200_000 + '",b'
    assert evaluate(lambda x: length(unquote(split_csv_line(x)[0])), [line]) == {
        line: 400_000
    }


def test_ascii_fold_matches_unicodedata_for_assigned_characters(evaluate):
    characters = [
        chr(code)
        for code in range(1, 0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    chunks = [
        "".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    expected = {
        chunk: unicodedata.normalize("NFKD", chunk).encode("ascii", "ignore").decode()
        for chunk in chunks
    }
    assert evaluate(text.ascii_fold, [*chunks, "", None]) == expected | {
        "": "",
        None: None,
    }


def test_splits_lines_on_lf_or_crlf(evaluate):
    expected = {
        "a\r\nb\rc\n\n": ["a", "b\rc", ""],
        "a\r": ["a\r"],
        "\n": [""],
        "": [],
        None: None,
    }
    assert evaluate(text.split_lines, expected) == expected


def test_glob_supports_only_star_and_question_mark_wildcards(evaluate):
    expected = {"a/b_1.java": True, "a/bx1.java": False, "_1.JAVA": False}
    assert (
        evaluate(lambda name: text.matches_glob(name, "*_?.java"), expected) == expected
    )


def test_event_time_uses_first_timestamp_in_line(evaluate):
    expected = {
        "x12024-03-10 02:30:59.9999999": datetime(2024, 3, 10, 2, 30, 59),
        "2024-02-30 02:30:00.000000 2024-03-10 02:30:00.000000": None,
        "2024-03-10 02:30:00.00000": None,
    }
    assert evaluate(times.event_time, expected) == expected


def test_time_conversions_ignore_session_timezone(evaluate):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 5, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    expected_seconds = {
        ts: ts.replace(tzinfo=UTC).timestamp() // 1 for ts in timestamps
    }
    assert (
        evaluate(times.epoch_seconds, timestamps, "timestamp_ntz") == expected_seconds
    )
    round_trip = evaluate(
        lambda ts: times.from_instant(times.to_instant(ts)), timestamps, "timestamp_ntz"
    )
    assert round_trip == {ts: ts for ts in timestamps}


def test_time_literal_converts_aware_datetime_to_utc(spark):
    lima_time = datetime(2024, 1, 15, 2, tzinfo=timezone(timedelta(hours=-5)))
    assert spark.range(1).select(times.time_literal(lima_time)).first()[0] == datetime(
        2024, 1, 15, 7
    )


def test_declared_package_uses_last_declaration_even_if_malformed(evaluate):
    expected = {
        "package a;\npackage\tb ;": "b",
        "package a;\npackage b": None,
        " package a;": None,
        "package ;": "",
    }
    assert evaluate(java.declared_package, expected) == expected


def test_search_term_is_matched_literally(evaluate):
    content = "a.* (x)\r\nab (x)\n a.* (x)"
    assert evaluate(lambda x: java.lines_starting_with(x, "a.* ("), [content]) == {
        content: ["a.* (x)"]
    }


def test_payload_parsing_matches_json_module(spark, frame):
    fragments = [
        '{"product_name":"a","units_sold":1}',
        "[",
        "]",
        ",",
        " ",
        "1",
        '"',
        "null",
        "{",
        "}",
        "-",
        ".5",
        "\\",
    ]
    payloads = dict(
        enumerate(generate_random_texts(fragments, count=20_000, longest=5))
    )
    with temporary_settings(spark, JSON_SETTINGS):
        parsed_df = parse_payloads(
            frame(
                DELIVERY_SCHEMA,
                [
                    (message_id, None, None, payload)
                    for message_id, payload in payloads.items()
                ],
            )
        )
        sale_counts = Counter(
            sale.message_id for sale in extract_sale_records(parsed_df).collect()
        )
        invalid_counts = {
            row.message_id: row.bad_values
            for row in find_invalid_deliveries(parsed_df).collect()
        }
    actual = {
        payload: (sale_counts[message_id], invalid_counts.get(message_id, 0))
        for message_id, payload in payloads.items()
    }
    assert actual == {
        payload: count_valid_and_invalid_values(payload)
        for payload in payloads.values()
    }


def count_valid_and_invalid_values(payload):
    try:
        document = json.loads(payload)
    except ValueError:
        return 0, None
    values = document if isinstance(document, list) else [document]
    valid_count = values.count({"product_name": "a", "units_sold": 1})
    return valid_count, len(values) - valid_count
