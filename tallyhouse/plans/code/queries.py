"""Entry points that run the code mining jobs against a directory of table snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.code import (
    co_imports,
    dependencies,
    help_wanted,
    popularity,
    repositories,
)
from tallyhouse.sinks.files import write_table
from tallyhouse.sources.corpus import (
    TRIAL_DOCUMENTS,
    filter_files_by_pattern,
    limit_files,
    query_corpus,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import new_folder


def grep_imports(
    spark: SparkSession, data_dir: str, term: str = popularity.IMPORT_TERM
) -> DataFrame:
    """Return every line in the Java files that starts with ``term``."""
    return popularity.run_grep(
        filter_files_by_pattern(_read_source_files(spark, data_dir)),
        _new_output_path(spark, "import_lines"),
        term,
    )


def popular_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most imported package prefixes in the Java files."""
    return popularity.run_popular_packages(
        filter_files_by_pattern(_read_source_files(spark, data_dir)),
        _new_output_path(spark, "popular"),
    )


def packages_needing_help(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the packages that are widely imported and have many TODO/FIXME markers."""
    return help_wanted.run_packages_needing_help(
        query_corpus(_read_source_files(spark, data_dir)),
        _new_output_path(spark, "scores"),
    )


def limit_rows(
    spark: SparkSession, data_dir: str, cap: int = TRIAL_DOCUMENTS
) -> DataFrame:
    """Limit the corpus to ``cap`` files for a reproducible trial run."""
    return limit_files(_read_source_files(spark, data_dir), cap)


def package_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of import and marker counts per package prefix."""
    return write_table(
        help_wanted.prefix_counts(_read_source_files(spark, data_dir)),
        _new_output_path(spark, "prefix_counts"),
    )


def package_reach_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repositories that import each prefix, and how many of them do not declare it."""
    return popularity.count_repositories_by_prefix(_read_source_files(spark, data_dir))


def unused_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unused imports of each package."""
    return popularity.unused_import_counts(_read_source_files(spark, data_dir))


def approx_heavy_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter import prefixes with error-bounded approximate counts."""
    return popularity.find_heavy_hitter_prefixes(_read_source_files(spark, data_dir))


def repos_needing_help(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's marker line count, dependent repository count and score."""
    return repositories.score_repositories(_read_source_files(spark, data_dir))


def help_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TODO and FIXME lines of each package that is imported by files outside it."""
    return help_wanted.find_todo_markers(_read_source_files(spark, data_dir))


def package_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the weighted package dependency table."""
    return write_table(
        _load_package_graph(spark, data_dir).dependencies,
        _new_output_path(spark, "dependencies"),
    )


def package_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each package's PageRank score in the dependency graph."""
    return dependencies.rank_packages(_load_package_graph(spark, data_dir))


def package_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the dependency graph."""
    return dependencies.find_ecosystems(_load_package_graph(spark, data_dir))


def package_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of packages with circular dependencies."""
    return dependencies.find_dependency_cycles(_load_package_graph(spark, data_dir))


def help_impact_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all direct and transitive dependents of the top five help-wanted packages."""
    return dependencies.find_help_wanted_dependents(
        _load_package_graph(spark, data_dir)
    )


def frequent_import_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of two to four packages that are frequently imported together."""
    return co_imports.frequent_package_sets(_read_source_files(spark, data_dir))


def import_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations and the held-out package for each file importing five or more packages."""
    return co_imports.backtest_recommendations(_read_source_files(spark, data_dir))


def _read_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files")


def _load_package_graph(
    spark: SparkSession, data_dir: str
) -> dependencies.PackageGraph:
    return dependencies.build_graph(_read_source_files(spark, data_dir))


def _new_output_path(spark: SparkSession, name: str) -> str:
    return f"{new_folder(spark, 'code')}/{name}"
