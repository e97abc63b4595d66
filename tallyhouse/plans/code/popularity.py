"""Package popularity, measured by import lines and by importing repositories."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_and,
    bool_or,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.frames import (
    checkpoint,
    checkpoint_with_metrics,
    merger,
    with_computed_columns,
)
from tallyhouse.functions import java
from tallyhouse.operators.ranking import top
from tallyhouse.operators.running import Order
from tallyhouse.plans.code.facts import (
    extract_import_names,
    extract_package_references,
    with_file_facts,
    with_prefixes,
)
from tallyhouse.sinks.files import write_lines, write_top_list

IMPORT_TERM = "import"
POPULAR_PACKAGES = 5

# The error of a frequent-items sketch is at most this factor * total occurrences / number of counters.
_SKETCH_ERROR_FACTOR = 3.5


def popularity_order() -> Order:
    """Return the sort order for all popularity rankings: uses descending, with ties broken by name."""
    return [desc("uses"), "package"]


def grep_lines(files: DataFrame, term: str = IMPORT_TERM) -> DataFrame:
    """Return every unindented line that starts with ``term``, as ``import_line``."""
    return files.select(
        explode(java.lines_starting_with(col("content"), term)).alias("import_line")
    )


def count_prefix_uses(files: DataFrame) -> DataFrame:
    """Count the import lines (``uses``) for each prefix (``package``)."""
    return (
        with_prefixes(extract_import_names(files))
        .groupBy("package")
        .agg(F.count("*").alias("uses"))
    )


def count_repositories_by_prefix(files: DataFrame) -> DataFrame:
    """Count the repositories that import each prefix, and how many of them do not declare it."""
    facts = with_file_facts(files.dropna(subset="repo_name"), "package", "import_texts")
    return (
        extract_package_references(facts, "repo_name")
        .groupBy("package", "repo_name")
        .agg(
            bool_or("is_import").alias("uses"), bool_and("is_import").alias("only_uses")
        )
        .filter("uses")
        .groupBy("package")
        .agg(
            F.count("*").alias("using_repos"),
            count_if("only_uses").alias("outside_repos"),
        )
    )


def unused_import_counts(files: DataFrame) -> DataFrame:
    """Count each package's single-name imports, and how many the importing file never references.

    A file's imports are sorted by name, with a sentinel before and after each unreferenced name. Unused
    imports are the entries between sentinel pairs, which avoids a per-import search and a shuffle of names.
    """
    content = col("content")
    entries = col("entries")
    sentinel_indices = col("brackets")

    def make_entry(name: Column, side: int, package: Column) -> Column:
        return struct(
            name.alias("name"), lit(side).alias("side"), package.alias("package")
        )

    def make_sentinels(side: int) -> Column:
        return transform("unmentioned", lambda name: make_entry(name, side, lit("")))

    def slice_between_sentinels(start_index: Column, pair_index: Column) -> Column:
        return F.slice(
            entries,
            start_index + 2,
            sentinel_indices[2 * pair_index + 1] - start_index - 1,
        )["package"]

    imports = with_computed_columns(
        files, imports=java.extract_single_imports(content)
    ).filter(size("imports") > 0)
    imports = with_computed_columns(
        imports,
        unmentioned=array_except(
            "imports.simple_name", java.extract_body_words(content)
        ),
    )
    import_entries = transform(
        "imports", lambda line: make_entry(line.simple_name, 0, line.package)
    )
    imports = with_computed_columns(
        imports,
        entries=sort_array(
            concat(make_sentinels(-1), import_entries, make_sentinels(1))
        ),
    )
    nullable_indices = transform(entries, lambda entry, i: when(entry.side != 0, i))
    imports = with_computed_columns(imports, brackets=array_compact(nullable_indices))
    unused = flatten(
        transform(
            F.filter(sentinel_indices, lambda _, i: i % 2 == 0), slice_between_sentinels
        )
    )
    return (
        imports.select(
            posexplode(array("imports.package", unused)).alias("is_unused", "packages")
        )
        .select("is_unused", explode("packages").alias("package"))
        .groupBy("package")
        .agg(
            count_if(col("is_unused") == 0).alias("import_lines"),
            F.sum("is_unused").alias("unused_lines"),
        )
    )


def find_heavy_hitter_prefixes(
    files: DataFrame, min_support: float = 0.002, max_error: float = 0.0004
) -> DataFrame:
    """Return every prefix with at least ``min_support`` of all uses, and possibly some just below it.

    ``estimated_uses`` is accurate to within ``max_error`` of all uses. Each task builds a
    fixed-size sketch, so only sketches are shuffled, not the long tail of rare prefixes.
    Sketches are merged in two stages so that no single task has to read all of them.
    """
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    sketches, metrics = checkpoint_with_metrics(
        with_prefixes(extract_import_names(files))
        .withColumn("merger", merger())
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(package, {num_counters})").alias("sketch"),
            F.count("*").alias("uses"),
        ),
        uses=F.sum("uses"),
    )
    # Group by a constant so that an empty corpus yields no rows rather than an untyped sketch.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch")
    )
    return merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {num_counters})")).alias(
            "package", "estimated_uses"
        )
    ).filter(
        col("estimated_uses") >= (min_support - max_error) * (metrics["uses"] or 0)
    )


def run_grep(files: DataFrame, output: str, term: str = IMPORT_TERM) -> DataFrame:
    """Write the lines that start with ``term`` as text files, and return the written lines."""
    write_lines(grep_lines(files, term), output)
    return files.sparkSession.read.text(output, lineSep="\n").toDF("import_line")


def run_popular_packages(
    files: DataFrame, output: str, count: int = POPULAR_PACKAGES
) -> DataFrame:
    """Write the most imported prefixes as ``package,uses`` lines to one file, in rank order."""
    top_packages = checkpoint(top(count_prefix_uses(files), count, popularity_order()))
    write_top_list(top_packages, output, ["place"], ["package", "uses"])
    return top_packages
