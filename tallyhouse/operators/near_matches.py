"""Fuzzy matching of texts at edit distance 1 without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    encode,
    explode,
    get,
    lit,
    sequence,
    struct,
    substring,
    to_json,
    transform,
    unhex,
)

from tallyhouse.frames import with_computed_columns
from tallyhouse.functions.digests import digest

_STEP = 64


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges connecting texts in the same block that differ by one character insertion or substitution.

    ``texts`` must have one row per ``block`` and non-empty ``text``, identified by a short, unique ``node``.
    Match keys are generated by placing a wildcard at every position, either replacing a character or
    inserted between two. Two texts are one edit apart if and only if they share a key. Texts
    sharing a key (at most the alphabet size plus one) are linked to their minimum node,
    which gives the same connected components as linking every pair.
    """
    text = col("text")
    length = col("length")
    position = col("position")
    offsets = sequence(lit(0), F.length(text), lit(_STEP))
    # Hash prefixes and suffixes every _STEP characters to keep match keys short regardless of text length.
    prepared = with_computed_columns(
        texts,
        length=F.length(text),
        wide=encode(text, "UTF-32"),
        heads=transform(
            offsets,
            lambda size: digest(
                to_json(struct("block", F.left(text, size).alias("head")))
            ),
        ),
        tails=transform(offsets, lambda size: digest(F.right(text, size))),
    )
    suffix_length = length - position - col("width")
    wildcards = (
        prepared.withColumn("position", explode(sequence(lit(0), length)))
        .withColumn("width", explode(array(lit(0), lit(1))))
        .filter(suffix_length >= 0)
    )
    prefix_hash = get("heads", (position / _STEP).cast("int"))
    suffix_hash = get("tails", (suffix_length / _STEP).cast("int"))
    left = _fixed_width_substring(position - position % _STEP, position % _STEP)
    right = _fixed_width_substring(length - suffix_length, suffix_length % _STEP)
    match_key = unhex(
        digest(concat_ws(" ", position, prefix_hash, left, right, suffix_hash))
    )
    keyed = wildcards.select("node", match_key.alias("hole"))
    min_node = F.min("node").over(Window.partitionBy("hole"))
    edges = keyed.select(col("node").alias("source"), min_node.alias("target"))
    return edges.filter(col("source") != col("target"))


def _fixed_width_substring(start: Column, length: Column) -> Column:
    """Return a hex-encoded substring. UTF-32 uses four bytes per character, which avoids scanning from the start."""
    return F.hex(substring("wide", 4 * start + 1, 4 * length))
