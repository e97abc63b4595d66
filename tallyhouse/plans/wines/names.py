"""Canonicalise winery names using fuzzy matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyhouse.frames import checkpoint
from tallyhouse.functions.text import normalize_name
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.near_matches import find_single_edit_edges


def cluster_winery_names(wines: DataFrame) -> DataFrame:
    """Cluster winery names within each province and map each to its cluster's most frequent spelling.

    Two names match if their edit distance is at most one, ignoring case, accents, spaces and
    punctuation. Clusters are the connected components of the match graph. Names with no
    Latin letters or digits are never matched.
    """
    normalized_name = col("text")
    spellings = checkpoint(
        wines.dropna(subset="winery")
        .groupBy("province", "winery")
        .agg(count("*").alias("wines"))
        .withColumn("text", normalize_name(col("winery")))
        .withColumn("form", struct("province", normalized_name))
        .withColumn("number", monotonically_increasing_id())
    )
    nodes = checkpoint(
        spellings.filter(normalized_name != "")
        .groupBy("form")
        .agg(F.min("number").alias("node"))
    )
    edges = find_single_edit_edges(
        nodes.select("node", col("form.province").alias("block"), "form.text")
    )
    name_nodes = lookup(spellings, nodes, "form", "left").withColumn(
        "node", coalesce("node", "number")
    )
    cluster_key = struct(
        "label", when(col("label").isNull(), col("node")).alias("alone")
    ).alias("label")
    labelled = checkpoint(
        lookup(name_nodes, connected_components(edges), "node", "left").select(
            "province", "winery", "wines", cluster_key
        )
    )
    clusters = labelled.groupBy("label").agg(
        min_by("winery", struct(-col("wines"), "winery")).alias("canonical_winery"),
        count("*").alias("cluster_size"),
    )
    return lookup(labelled, clusters, "label").select(
        "province", "winery", "wines", "canonical_winery", "cluster_size"
    )
