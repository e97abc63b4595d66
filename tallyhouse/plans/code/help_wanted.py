"""Help-wanted reports for contributors: widely used packages with many TODO and FIXME markers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_if,
    desc,
    explode,
    posexplode,
    when,
)

from tallyhouse.frames import checkpoint
from tallyhouse.functions import java
from tallyhouse.functions.text import split_lines, trim
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.code.facts import extract_package_references, with_file_facts
from tallyhouse.plans.code.popularity import popularity_order
from tallyhouse.sinks.files import write_top_list

CANDIDATE_PACKAGES = 1000


def prefix_counts(files: DataFrame) -> DataFrame:
    """Count each prefix's import lines, its declaring files and the marker lines in those files."""
    is_import = col("is_import")
    return (
        extract_package_references(
            with_file_facts(files, "package", "import_texts", "help"), "help"
        )
        .groupBy("package")
        .agg(
            count_if(is_import).alias("uses"),
            count_if(~is_import).alias("declaring_files"),
            F.sum(when(is_import, 0).otherwise(col("help"))).alias("help"),
        )
    )


def most_used(counts: DataFrame, max_candidates: int = CANDIDATE_PACKAGES) -> DataFrame:
    """Return the most imported prefixes, up to ``max_candidates``."""
    return (
        counts.filter(col("uses") > 0)
        .orderBy(*popularity_order())
        .limit(max_candidates)
    )


def score_packages(counts: DataFrame) -> DataFrame:
    """Return prefixes with a positive ``score``, which requires at least two uses and two marker lines."""
    score = java.help_score(col("uses"), col("help"))
    return counts.select("package", "uses", "help", score.alias("score")).filter(
        col("score") > 0
    )


def run_packages_needing_help(
    files: DataFrame, output: str, max_candidates: int = CANDIDATE_PACKAGES
) -> DataFrame:
    """Score the most used prefixes and write ``package,score`` lines to one file, highest first."""
    scores = checkpoint(score_packages(most_used(prefix_counts(files), max_candidates)))
    write_top_list(scores, output, [desc("score"), "package"], ["package", "score"])
    return scores


def find_todo_markers(files: DataFrame) -> DataFrame:
    """Return the marker lines of packages imported by a file that declares a different package or none."""
    other_packages = array_except("imports", array("package"))
    importer_counts = (
        with_file_facts(files, "package", "imports")
        .select(explode(other_packages).alias("package"))
        .groupBy("package")
        .agg(count("*").alias("importing_files"))
    )
    content, line = col("content"), col("line")
    marker_lines = checkpoint(
        with_file_facts(files.filter(java.marker(content).isNotNull()), "package")
        .select(
            "file_id",
            "package",
            posexplode(split_lines(content)).alias("position", "line"),
        )
        .filter(java.marker(line).isNotNull())
    )
    return lookup(marker_lines, importer_counts, "package").select(
        "file_id",
        (col("position") + 1).alias("line_no"),
        "package",
        java.marker(line).alias("marker"),
        trim(line).alias("line_text"),
        "importing_files",
    )
