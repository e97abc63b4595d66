"""Construction and analysis of the package dependency graph."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    posexplode,
    size,
)

from tallyhouse.frames import checkpoint
from tallyhouse.operators import graphs
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.code.facts import with_file_facts

TOP_HELP_WANTED_PACKAGES = 5


@dataclass(frozen=True)
class PackageGraph:
    """The declared packages (``node``, ``help``) and their weighted import dependencies."""

    nodes: DataFrame
    dependencies: DataFrame

    @property
    def edges(self) -> DataFrame:
        """One edge from each package to each other declared package that its files import."""
        return self.dependencies.filter("in_corpus").select(
            col("package").alias("source"), col("imported_package").alias("target")
        )


def build_graph(files: DataFrame) -> PackageGraph:
    """Build the dependency graph with one corpus scan and one shuffle.

    Each file is exploded into its own package, then its imports, then its deduplicated imports.
    A row's position determines which count it contributes to, avoiding a distinct count of files.
    """
    imports = col("imports")
    exploded_packages = posexplode(
        concat(array("package"), imports, array_distinct(imports))
    )
    pair_counts = checkpoint(
        with_file_facts(files, "package", "imports", "help")
        .dropna(subset="package")
        .withColumn("imports", array_remove(imports, col("package")))
        .select(
            "package",
            "help",
            size(imports).alias("lines"),
            exploded_packages.alias("position", "imported_package"),
        )
        .groupBy("package", "imported_package")
        .agg(
            F.sum("help").alias("help"),
            count_if(col("position") <= col("lines")).alias("import_lines"),
            count_if(col("position") > col("lines")).alias("importing_files"),
        )
    )
    is_declaration = col("package") == col("imported_package")
    declared = pair_counts.filter(is_declaration).select(
        "imported_package", lit(True).alias("in_corpus")
    )
    dependencies = (
        lookup(
            pair_counts.filter(~is_declaration), declared, "imported_package", "left"
        )
        .select(
            "package",
            "imported_package",
            "import_lines",
            "importing_files",
            "in_corpus",
        )
        .fillna({"in_corpus": False})
    )
    return PackageGraph(
        pair_counts.filter(is_declaration).select(col("package").alias("node"), "help"),
        dependencies,
    )


def rank_packages(graph: PackageGraph) -> DataFrame:
    """Return each package's PageRank ``score``; imports from higher-ranked packages count for more."""
    return graphs.pagerank(graph.nodes, graph.edges).toDF("package", "score")


def find_ecosystems(graph: PackageGraph) -> DataFrame:
    """Return each package with its connected component's label (smallest package name) and size."""
    components = graph.nodes.join(
        graphs.canonicalize_labels(graphs.connected_components(graph.edges)),
        "node",
        "left",
    )
    with_singletons = components.select(
        "node", coalesce("group", "node"), coalesce("size", lit(1))
    )
    return with_singletons.toDF("package", "component", "component_size")


def find_dependency_cycles(graph: PackageGraph) -> DataFrame:
    """Return packages in cycles, with their strongly connected component's label (smallest name) and size."""
    components = graphs.canonicalize_labels(
        graphs.strongly_connected_components(graph.edges)
    )
    return components.filter(col("size") > 1).toDF(
        "package", "cycle_group", "group_size"
    )


def find_help_wanted_dependents(
    graph: PackageGraph, top_n: int = TOP_HELP_WANTED_PACKAGES
) -> DataFrame:
    """Return all direct and transitive dependents of the top help-wanted packages.

    Packages are ranked by marker line count multiplied by number of direct dependents.
    """
    edges = graph.edges
    top_packages = (
        edges.groupBy(col("target").alias("node"))
        .count()
        .join(graph.nodes.filter(col("help") > 0), "node")
        .orderBy((col("help") * col("count")).desc(), "node")
        .limit(top_n)
    )
    distances = graphs.shortest_distances_to(
        top_packages.select(col("node").alias("goal")), edges
    )
    return distances.toDF("needy_package", "dependent_package", "distance")
