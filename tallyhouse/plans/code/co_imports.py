"""Import co-occurrence analysis and package recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    lit,
    log,
    min_by,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.frames import checkpoint, checkpoint_with_metrics
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.joins import checkpoint_with_size, lookup
from tallyhouse.operators.ranking import rank_per_group
from tallyhouse.plans.code.facts import with_file_facts

NUM_RECOMMENDATIONS = 10

# Number of independent MinHash functions used to bucket the files.
_NUM_HASHES = 16

# Pseudo-count added to each bucket's size to down-weight small buckets.
_BUCKET_PRIOR = 2

# Low-weight popularity fallback: an extra bucket of all files, with a key that cannot be a package name.
_GLOBAL_BUCKET = ""
_POPULARITY_WEIGHT = 0.1


def imported_packages(files: DataFrame) -> DataFrame:
    """Return each ``file_id`` with its distinct imported ``packages``, in order of first import."""
    return with_file_facts(files, "imports").select(
        "file_id", array_distinct("imports").alias("packages")
    )


def frequent_package_sets(
    files: DataFrame, min_support: float = 0.01, min_files: int = 5, max_size: int = 4
) -> DataFrame:
    """Return frequent itemsets of two or more packages, with support measured over files that have imports."""
    baskets = imported_packages(files).select(col("packages").alias("items"))
    itemsets = find_frequent_itemsets(baskets, min_support, min_files, max_size).filter(
        size("items") > 1
    )
    return itemsets.select(
        array_join("items", " ").alias("packages"),
        size("items").alias("set_size"),
        col("baskets").alias("files"),
        "lift",
    )


def recommend_packages(
    imports: DataFrame,
    is_target: Column | None = None,
    top_n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Add ``recommended`` to each target file: the top packages not in its ``packages``, best first.

    Files are bucketed by weighted MinHash of all their imports (Das, Datar, Garg and Rajaram, 2007).
    Each hash function selects one import as the file's bucket key (``circle``), favoring rarer ones,
    so similar files tend to collide. A bucket scores packages by the fraction of its files importing them.

    Each bucket ranks all its packages, and a file reads enough pages to fill ``top_n`` after excluding
    its own imports. This yields its best missing packages at a cost linear in its number of imports.
    """
    imports, metrics = checkpoint_with_metrics(
        imports.filter(size("packages") > 0), files=count("*")
    )
    file_packages = imports.select("file_id", explode("packages").alias("package"))
    popularity, size_bytes = checkpoint_with_size(
        file_packages.groupBy("package").agg(count("*").alias("files"))
    )
    bucket_keys = array_distinct(
        array(
            *(min_by("package", _exponential_hash(seed)) for seed in range(_NUM_HASHES))
        )
    )
    buckets = (
        lookup(file_packages, popularity, "package", table_bytes=size_bytes)
        .groupBy("file_id")
        .agg(bucket_keys.alias("circles"))
    )
    bucketed_files = checkpoint(imports.join(buckets, "file_id"))

    global_weight = col("files") * _POPULARITY_WEIGHT / max(metrics["files"], 1)
    weights = _bucket_import_rates(bucketed_files).union(
        popularity.select(lit(_GLOBAL_BUCKET), "package", global_weight)
    )
    pages = (
        rank_per_group(weights, [desc("weight"), "package"], ["circle"])
        .groupBy("circle", floor((col("place") - 1) / top_n).alias("page"))
        .agg(collect_list(struct(-col("weight"), "package")).alias("favourites"))
    )
    target_files = (
        bucketed_files if is_target is None else bucketed_files.filter(is_target)
    )
    page_keys = target_files.withColumn(
        "circle", explode(array_append("circles", _GLOBAL_BUCKET))
    ).select(
        "file_id",
        "circle",
        explode(sequence(lit(0), ceil(size("packages") / top_n))).alias("page"),
    )
    ranked_packages = sort_array(flatten(collect_list("favourites")))["package"].alias(
        "suggested"
    )
    candidates = (
        lookup(page_keys, pages, ["circle", "page"])
        .groupBy("file_id")
        .agg(ranked_packages)
    )
    recommended = F.slice(array_except("suggested", "packages"), 1, top_n).alias(
        "recommended"
    )
    return target_files.join(candidates, "file_id").select(
        *imports.columns, recommended
    )


def backtest_recommendations(files: DataFrame, min_packages: int = 5) -> DataFrame:
    """Hold out the last distinct import of each file with at least ``min_packages``, and recommend from the rest."""
    packages = col("packages")
    num_packages = size("packages")
    holdout_split = imported_packages(files).select(
        "file_id",
        when(num_packages >= min_packages, element_at(packages, -1)).alias(
            "hidden_package"
        ),
        when(num_packages >= min_packages, F.slice(packages, 1, num_packages - 1))
        .otherwise(packages)
        .alias("packages"),
    )
    return recommend_packages(holdout_split, col("hidden_package").isNotNull()).drop(
        "packages"
    )


def _exponential_hash(seed: int) -> Column:
    """Hash a package to a deterministic exponential variate, scaled by the number of files importing it."""
    uniform = (shiftrightunsigned(xxhash64("package", lit(seed)), 11) + 1) / 2.0**53
    return -log(uniform) * col("files")


def _bucket_import_rates(bucketed_files: DataFrame) -> DataFrame:
    """Return the smoothed fraction of files in each bucket (``circle``) that import each ``package``."""
    counts = checkpoint(
        bucketed_files.select("packages", explode("circles").alias("circle"))
        .select("circle", explode("packages").alias("package"))
        .groupBy("circle", "package")
        .count()
    )
    bucket_sizes = counts.filter(col("circle") == col("package")).select(
        "circle", col("count").alias("members")
    )
    weight = col("count") / (col("members") + _BUCKET_PRIOR)
    return lookup(counts, bucket_sizes, "circle").select(
        "circle", "package", weight.alias("weight")
    )
