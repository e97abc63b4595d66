"""Tests for URL filtering against a linear scan of all rules. All URLs are synthetic."""

import itertools
import random

import pytest

from tallyhouse.duckdb_sql import get_query_sql
from tallyhouse.llm.queries import url_verdicts
from tallyhouse.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.made_up import with_conflicting_columns


def test_url_verdicts_match_sql(spark, data_dir, corpus):
    assert assert_matches_sql(
        url_verdicts(spark, data_dir), corpus, get_query_sql(url_verdicts)
    )


def test_trie_lookup_matches_linear_scan(frame):
    hosts = [
        ".".join(labels)
        for size in (1, 2, 3)
        for labels in itertools.product(["a", "ba"], repeat=size)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for size in range(4)
            for chars in itertools.product("x/", repeat=size)
        ),
    ]
    rng = random.Random(1)
    rules = [Rule(*map(rng.choice, ([ALLOW, BLOCK], hosts, paths))) for _ in range(60)]

    def scan_rules(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule.host), len(rule.path), rule.verdict == BLOCK),
            default=None,
        )
        return (
            host,
            path,
            best_rule and best_rule.host + best_rule.path,
            best_rule.verdict if best_rule else ALLOW,
        )

    host_path_pairs = list(itertools.product(hosts, paths))
    verdicts_df = apply_url_rules(
        frame(
            "url string", [f"https://{host}{path}" for host, path in host_path_pairs]
        ),
        rules,
    )
    assert list(map(tuple, verdicts_df.drop("url").collect())) == [
        scan_rules(*pair) for pair in host_path_pairs
    ]


def test_handles_edge_case_rows(frame):
    rules = [
        Rule(ALLOW, "test", "/"),
        Rule(BLOCK, "TEST", "/"),
        Rule(ALLOW, "test", "/"),
    ]
    long_path = "/a" * 200_000
    urls = [
        None,
        "",
        "a.test/",
        "x://É.Test/A?b=c://d/",
        "x://a.test#/",
        "x://a.test#/",
        f"x://test{long_path}",
    ]
    verdicts_df = apply_url_rules(
        with_conflicting_columns(frame("url string", urls), "host", "verdict"), rules
    )
    assert verdicts_df.columns == ["url", "odd.name", "host", "path", "rule", "verdict"]
    assert [row[2:] for row in verdicts_df.collect()] == [
        *[("", "", None, ALLOW)] * 3,
        ("É.test", "/A", "test/", BLOCK),
        *[("a.test", "", None, ALLOW)] * 2,
        ("test", long_path, "test/", BLOCK),
    ]


def test_empty_inputs_and_max_rules_limit(frame):
    assert collect_sorted_rows(apply_url_rules(frame("url string", []), [])) == []
    assert (
        apply_url_rules(frame("url string", ["x://a.test/"]), [], default=BLOCK)
        .first()
        .verdict
        == BLOCK
    )
    with pytest.raises(ValueError, match="too many"):
        apply_url_rules(frame("url string", []), [Rule(ALLOW, "test")] * 3, max_rules=2)
