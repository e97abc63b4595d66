"""Helpers for passing rows to NumPy code in bounded-size Arrow batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import lengths_to_offsets

CHUNK_BYTES = 2**19
CHUNK_ROWS = 2**10


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of at most `CHUNK_ROWS` rows and ``max_bytes`` bytes. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_rows`` rows. The last batch may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield combined[:last_key_start]
        pending = [combined[last_key_start:]]
    yield from pending


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into columns, replacing any with the same names. The struct is evaluated once per row."""
    tmp_col = f"record_{uuid.uuid4().hex}"
    struct_df = df.select("*", explode(array(struct_col)).alias(tmp_col))
    return (
        struct_df.drop(*struct_df.schema[tmp_col].dataType.names)
        .select("*", f"{tmp_col}.*")
        .drop(tmp_col)
    )


def apply_text_udf(
    schema: str, func: Callable[[list[str]], Sequence], max_bytes: int = CHUNK_BYTES
) -> Column:
    """Compute a struct from ``text`` in chunks. ``func`` gets nulls as empty strings and returns the columns."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    def process_chunk(texts: pa.Array) -> pa.Array:
        columns = zip(func(texts.fill_null("").to_pylist()), fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in columns], fields=fields
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_chunk(texts[row_slice])
                for row_slice in chunk_slices(texts, max_bytes)
            ]
        )

    return arrow_udf(process_batch, struct_type)(sanitize_utf8())


def sanitize_utf8(name: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a string column with U+FFFD so that Python can decode it."""
    return make_valid_utf8(col(name).cast("string")).alias(name)
