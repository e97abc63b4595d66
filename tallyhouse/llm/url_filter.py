"""URL allowlist and blocklist matching using a trie of reversed host labels and path segments."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_extract, translate

from tallyhouse.llm.batches import sanitize_utf8, with_struct_fields

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Reserved keys in the nested-dict trie. The slash prevents collisions with host labels and path segments.
_PATHS = "/paths"
_ENDINGS = "/endings"
_ENDING_LENGTHS = "/lengths"


class Rule(NamedTuple):
    """An allow or block rule matching a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    max_rules: int = 1_000_000,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The
    path runs from there to the next ``?`` or ``#``. Rule precedence is longest host, then longest path,
    then block over allow. If no rule matches, ``rule`` is null and ``verdict`` is ``default``.

    The trie is broadcast and limited to ``max_rules`` rules. Rows are evaluated independently, without a
    shuffle. A URL that is null or lacks ``://`` has an empty host and path. Existing columns are preserved
    unless an output column has the same name.
    """
    trie = pages.sparkSession.sparkContext.broadcast(_build_trie(rules, max_rules))

    @arrow_udf("host string, path string, rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        url_parts = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        rule_names, verdicts = zip(
            *(
                _longest_match(trie.value, *parts) or (None, default)
                for parts in url_parts
            ),
            strict=True,
        )
        columns = [hosts, paths, pa.array(rule_names, pa.string()), pa.array(verdicts)]
        return pa.StructArray.from_arrays(columns, ["host", "path", "rule", "verdict"])

    host, path = (
        regexp_extract(
            coalesce(sanitize_utf8("url"), lit("")), _HOST_AND_PATH_PATTERN, group
        )
        for group in (1, 2)
    )
    return with_struct_fields(
        pages,
        match_rules(
            translate(host, string.ascii_uppercase, string.ascii_lowercase), path
        ),
    )


def _build_trie(rules: Iterable[Rule], max_rules: int) -> dict:
    root: dict = {}
    for rule_number, (verdict, host, path) in enumerate(rules, 1):
        if rule_number > max_rules:
            raise ValueError(f"more than {max_rules} rules are too many to broadcast")
        if verdict not in (ALLOW, BLOCK) or not host or "/" in host:
            raise ValueError(
                f"rule {rule_number} needs the verdict {ALLOW} or {BLOCK} and a host without a slash"
            )
        host, path = host.translate(_TO_LOWER), path or ""
        # A rule's last segment only needs to be a prefix of the corresponding URL segment.
        *segments, last_segment = path.split("/")
        node = root
        for key in [*reversed(host.split(".")), _PATHS, *segments]:
            node = node.setdefault(key, {})
        rules_by_prefix = node.setdefault(_ENDINGS, {})
        if verdict == BLOCK or last_segment not in rules_by_prefix:
            rules_by_prefix[last_segment] = host + path, verdict
        node[_ENDING_LENGTHS] = sorted(
            {*node.get(_ENDING_LENGTHS, ()), len(last_segment)}
        )
    return root


def _longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    match, segments = None, path.split("/")
    for host_node in _walk_trie(trie, reversed(host.split("."))):
        for path_node, segment in zip(
            _walk_trie(host_node.get(_PATHS), segments), segments, strict=False
        ):
            for length in path_node.get(_ENDING_LENGTHS, ()):
                match = path_node[_ENDINGS].get(segment[:length], match)
    return match


def _walk_trie(node: dict | None, keys: Iterable[str]) -> Iterator[dict]:
    """Yield ``node`` and its descendants along ``keys``, stopping at the first missing key."""
    remaining = iter(keys)
    while node is not None:
        yield node
        node = node.get(next(remaining, None))
