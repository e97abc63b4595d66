"""Individual steps of the code mining jobs, from reading documents to scoring packages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from tallyhouse.functions.text import split_lines
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.code import help_wanted, popularity
from tallyhouse.plans.code.facts import (
    extract_import_names,
    with_file_facts,
    with_prefixes,
)
from tallyhouse.sinks.files import read_csv, write_top_list
from tallyhouse.sources.corpus import query_corpus
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import new_folder

DOCUMENT_QUERY = "SELECT file_id, content FROM source_files"


def scan_table_query(
    spark: SparkSession, data_dir: str, query: str = DOCUMENT_QUERY
) -> DataFrame:
    """Run a SQL query against the corpus. The default query selects all documents."""
    return query_corpus(read_table(spark, data_dir, "source_files"), query)


def explode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document into one row per line, with 1-based line numbers."""
    lines = posexplode(split_lines(col("content"))).alias("line_no", "line")
    return (
        scan_table_query(spark, data_dir)
        .select("file_id", lines)
        .withColumn("line_no", col("line_no") + 1)
    )


def filter_prefix(
    spark: SparkSession, data_dir: str, term: str = popularity.IMPORT_TERM
) -> DataFrame:
    """Return lines starting with ``term`` from all documents, regardless of file name."""
    return popularity.grep_lines(scan_table_query(spark, data_dir), term)


def extract_declaration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the imported name from each import line."""
    return extract_import_names(scan_table_query(spark, data_dir), "file_id")


def explode_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each imported name into its package prefixes."""
    return with_prefixes(extract_declaration(spark, data_dir))


def count_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count import lines per package prefix."""
    return popularity.count_prefix_uses(scan_table_query(spark, data_dir))


def top_k_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 prefixes by import count."""
    return help_wanted.most_used(count_per_key(spark, data_dir))


def sink_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 1,000 most imported prefixes to a single CSV file and read it back."""
    top_prefixes = top_k_by_count(spark, data_dir)
    output_dir = f"{new_folder(spark, 'code')}/most_used"
    write_top_list(
        top_prefixes, output_dir, popularity.popularity_order(), top_prefixes.columns
    )
    return read_csv(spark, output_dir, top_prefixes.schema, header=False)


def last_declaration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's last declared package, or null if it declares none."""
    return with_file_facts(scan_table_query(spark, data_dir), "package").drop("content")


def count_marker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count TODO and FIXME lines per document, repeating the count for each prefix of its package."""
    file_facts = with_file_facts(scan_table_query(spark, data_dir), "package", "help")
    return with_prefixes(file_facts.withColumnRenamed("package", "name")).select(
        "file_id", "package", "help"
    )


def filter_positive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum TODO and FIXME line counts per prefix and keep the positive totals."""
    totals = (
        count_marker_lines(spark, data_dir)
        .groupBy("package")
        .agg(F.sum("help").alias("help"))
    )
    return totals.filter(col("help") > 0)


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the positive TODO and FIXME totals to the import counts of the most imported prefixes."""
    return lookup(
        filter_positive_totals(spark, data_dir),
        top_k_by_count(spark, data_dir),
        "package",
    )


def log_product_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prefixes with a positive score, without a popularity cutoff."""
    return help_wanted.score_packages(
        help_wanted.prefix_counts(scan_table_query(spark, data_dir))
    )
