"""Helpers for processing texts in size-bounded batches and joining narrow results back to their documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierlens.scratch import materialize

# A document is identified by ``doc``, its sortable non-null id, and ``key``, a hash of that id and its text.
DOCUMENT_KEYS = ["doc", "key"]
MISSING_ID_SENTINEL = 2**63 - 1

SLICE_BYTES = 1 << 18
ROW_BYTES = 512
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "8m"


def to_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc``, ``key`` and the UTF-8 encoded ``text``. Null text becomes empty, and null ids sort last."""
    return documents.select(*_document_key_columns(), encode_utf8("text").alias("text"))


def doc_id(column: str = "doc") -> Column:
    """Recover the original document id by mapping the missing-id sentinel back to null."""
    return F.nullif(F.col(column), F.lit(MISSING_ID_SENTINEL))


def encode_utf8(column: str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def join_texts(
    df: DataFrame, texts: DataFrame, on: Sequence[str] = tuple(DOCUMENT_KEYS)
) -> DataFrame:
    """Join texts to the narrow ``df``, using it as the build side of a shuffle hash join to avoid sorting the texts."""
    return texts.join(df.hint("shuffle_hash"), list(on))


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join results (at most one row per document) to the documents, packing their columns into a ``row`` struct."""
    packed = documents.select(*_document_key_columns(), F.struct("*").alias("row"))
    return packed.join(results.hint("shuffle_hash"), DOCUMENT_KEYS, how)


def unpack_row(packed: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct. Each of ``columns`` replaces the field of the same name or is appended at the end."""
    fields = [
        columns.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in packed.schema["row"].dataType.names
    ]
    return packed.select(
        *fields, *(column.alias(name) for name, column in columns.items())
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and delete its shuffle files immediately to limit disk usage."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to batches sliced by ``text`` size. It must return one array per column of ``schema``."""
    return map_batches(df, lambda batches: map(func, slices(batches)), schema)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain arrays or lists, one per column of ``schema``.

    Several copies of each batch are held off-heap, so this sets the session's Arrow batch size limit if it is unset.
    """
    conf = df.sparkSession.conf
    conf.set(
        ARROW_BATCH_BYTES_CONF, conf.get(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # The Python worker is reused across tasks and would otherwise retain its peak memory in all later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator:
    """Split batches at row boundaries into slices with about ``size`` bytes in ``column``, to bound task memory."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // size, prepend=-1)
        )
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def merge_spans(spans: Iterable[dict] | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ``[start, end)`` intervals."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _document_key_columns() -> list[Column]:
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID_SENTINEL))
    return [doc.alias("doc"), F.xxhash64(doc, "text").alias("key")]
