"""The few facts about a source file that the mining jobs work from."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    explode,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    when,
)

from tallyhouse.frames import with_computed_columns
from tallyhouse.functions import java
from tallyhouse.functions.text import trim

_FACT_EXTRACTORS = {
    "package": java.declared_package,
    "help": java.marker_line_count,
    "imports": java.imported_packages,
    "import_texts": java.import_texts,
}


def extract_import_names(files: DataFrame, *keep: str) -> DataFrame:
    """The ``name`` of every import line that has one, with the given columns of its file."""
    imports = files.select(
        *keep, explode(java.import_texts(col("content"))).alias("name")
    )
    return imports.withColumn("name", trim(col("name")))


def with_prefixes(names: DataFrame) -> DataFrame:
    """One row per prefix of ``name``, as ``package``: ``a.b.C`` gives ``a``, ``a.b`` and ``a.b.C``.

    A name that starts with a dot is its own only prefix, and a null name has none.
    """
    name = col("name")
    parts = octet_length(name) - octet_length(replace(name, lit("."))) + 1
    depths = sequence(when(name.startswith("."), parts).otherwise(1), parts)
    prefix = call_function("substring_index", name, lit("."), col("_depth"))
    return (
        names.withColumn("_depth", explode(depths))
        .withColumn("package", prefix)
        .drop("_depth")
    )


def with_file_facts(files: DataFrame, *wanted: str) -> DataFrame:
    """Add the wanted facts about each file.

    ``package`` is the one it declares, or null. ``help`` counts its lines with a marker.
    ``imports`` has the imported package, and ``import_texts`` the untrimmed name, of each
    import line that has one.
    """
    return with_computed_columns(
        files, **{fact: _FACT_EXTRACTORS[fact](col("content")) for fact in wanted}
    )


def extract_package_references(facts: DataFrame, *keep: str) -> DataFrame:
    """One row per prefix (``package``) of each import's name and of the file's own package.

    ``is_import`` tells which. Having both in one table lets a job read the corpus only once.
    """
    all_names = concat(array("package"), col("import_texts"))
    named = facts.select(*keep, posexplode(all_names).alias("position", "text"))
    prefixes = with_prefixes(named.withColumn("name", trim(col("text"))))
    return prefixes.select(*keep, "package", (col("position") > 0).alias("is_import"))
