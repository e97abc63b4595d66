"""Exact similarity join for near-duplicate pairs that the LSH forest may have missed in its dense regions.

Each document's shingles are sorted in one global order, rarest first. Two sets can only be near
duplicates if both have enough shingles remaining (``left``) from their first shared shingle on
(Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). This
filter prunes pages that only share a template without pairing them. Edges within a component are
redundant, and documents in one component with the same shingle, size and remaining count pass or
fail together, so the filter runs once per such equivalence class. The cost of a large group of
near duplicates is therefore linear in its size.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode_outer,
    greatest,
    least,
    row_number,
)

from tallyhouse.llm.batches import apply_text_udf
from tallyhouse.llm.shingles import ShingleSimilarity
from tallyhouse.llm.workspace import Store
from tallyhouse.operators.joins import lookup

_CLASS_COLUMNS = ["shingle", "size", "left", "component"]
_OTHER_CLASS_COLUMNS = ["shingle", "other_size", "other_left", "other_component"]
_BYTES_PER_COUNT = 48


def build_prefix_index(
    docs: DataFrame, similarity: ShingleSimilarity, store: Store
) -> DataFrame:
    """Index each ``shingle`` that could be the first ``doc_id`` shares with a near duplicate, with ``size`` and ``left``."""

    def hash_shingles(chunk: list[str]) -> list[list[np.ndarray]]:
        return [[similarity.hashes(text.encode()).view(np.int64) for text in chunk]]

    shingle_sets = docs.select(
        "doc_id",
        F.hash("text").alias("version"),
        apply_text_udf("hashes array<long>", hash_shingles).hashes,
    )
    shingles = shingle_sets.toDF("doc_id", "version", "hashes").select(
        "doc_id",
        "version",
        F.size("hashes").cast("long").alias("size"),
        explode_outer("hashes").alias("shingle"),
    )
    counts = store(shingles.groupBy("shingle").count().filter(col("count") > 1))
    shared = lookup(
        shingles, counts, "shingle", table_bytes=counts.count() * _BYTES_PER_COUNT
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("count"), "shingle"
    )
    ranked = shared.select(
        "doc_id",
        "shingle",
        "size",
        row_number().over(frequency_window).cast("long").alias("left"),
    )
    return store(ranked.filter(100 * col("left") >= similarity.percent * col("size")))


def find_cross_component_pairs(
    prefix_index: DataFrame,
    components: DataFrame,
    similarity: ShingleSimilarity,
    all_members: bool,
) -> DataFrame:
    """Return candidate near-duplicate pairs of ``doc_id`` and ``partner`` from different components.

    If ``all_members`` is true, return every such pair. Otherwise use one representative per equivalence class.
    """
    members = prefix_index.join(
        components.toDF("doc_id", "least"), "doc_id", "left"
    ).select(
        "doc_id", *_CLASS_COLUMNS[:-1], coalesce("least", "doc_id").alias("component")
    )
    classes = members.groupBy(*_CLASS_COLUMNS).agg(F.min("doc_id").alias("doc_id"))
    percent = similarity.percent
    size = col("size")
    remaining = col("left")
    other_size = col("other_size")
    smaller_sets = classes.filter((100 + percent) * remaining >= 2 * percent * size)
    pairs = smaller_sets.join(
        classes.toDF(*_OTHER_CLASS_COLUMNS, "partner"), "shingle"
    ).filter(
        (col("component") != col("other_component"))
        & (size <= other_size)
        & (
            (100 + percent) * least(remaining, "other_left")
            >= percent * (size + other_size)
        )
    )
    if all_members:
        pairs = pairs.drop("doc_id", "partner").join(members, _CLASS_COLUMNS)
        pairs = pairs.join(
            members.toDF("partner", *_OTHER_CLASS_COLUMNS), _OTHER_CLASS_COLUMNS
        )
    id_columns = "doc_id", "partner"
    return pairs.select(
        greatest(*id_columns).alias("doc_id"), least(*id_columns).alias("partner")
    ).distinct()
