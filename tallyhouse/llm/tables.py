"""Corpus table schemas and reader. A corpus is a directory with one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `SCHEMAS`. Column types come from the files, so numeric widths may differ."""
    if name not in SCHEMAS:
        raise ValueError(f"a corpus has no table {name}")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
