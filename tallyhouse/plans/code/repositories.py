"""Scoring whole repositories by their open notes and by how many others depend on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    monotonically_increasing_id,
    posexplode,
    when,
    zeroifnull,
)

from tallyhouse.frames import checkpoint
from tallyhouse.functions.java import help_score
from tallyhouse.operators.joins import checkpoint_with_size, lookup
from tallyhouse.operators.reach import count_distinct_users
from tallyhouse.plans.code.facts import with_file_facts


def score_repositories(files: DataFrame) -> DataFrame:
    """Per repository: its files, marker lines (``help``), ``dependents`` and ``score``.

    A dependent is another repository that imports one of its packages. A package that is found
    in several repositories, as in forks, counts for each.
    """
    owns = col("files") > 0
    roles = checkpoint(_repository_package_stats(files.dropna(subset="repo_name")))
    repositories, size = checkpoint_with_size(
        roles.groupBy("repo_name")
        .agg(
            F.sum("files").alias("files"),
            F.sum("help").alias("help"),
            bool_or(owns & col("uses")).alias("uses_itself"),
        )
        .withColumn("user", monotonically_increasing_id())
    )
    users = count_distinct_users(
        owned=roles.filter(owns)
        .select(col("repo_name").alias("owner"), "item")
        .dropna(),
        used=lookup(
            roles.filter("uses"),
            repositories.select("repo_name", "user"),
            "repo_name",
            table_bytes=size,
        ),
    )
    dependents = zeroifnull("users") - col("uses_itself").cast("int")
    return (
        repositories.join(
            users.withColumnRenamed("owner", "repo_name"), "repo_name", "left"
        )
        .select("repo_name", "files", "help", dependents.alias("dependents"))
        .withColumn("score", help_score(col("dependents"), col("help")))
    )


def _repository_package_stats(files: DataFrame) -> DataFrame:
    """Per repository and package (``item``): the files and marker lines in it, and whether it is used."""
    own_then_imported = posexplode(
        concat(array("package"), coalesce("imports", array()))
    )
    is_own = col("position") == 0
    return (
        with_file_facts(files, "package", "imports", "help")
        .select("repo_name", "help", own_then_imported.alias("position", "item"))
        .groupBy("repo_name", "item")
        .agg(
            count_if(is_own).alias("files"),
            F.sum(when(is_own, col("help")).otherwise(0)).alias("help"),
            bool_or(~is_own).alias("uses"),
        )
    )
