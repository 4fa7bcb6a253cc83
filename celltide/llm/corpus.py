"""Shared operator utilities: text sanitization, batch chunking and intermediate tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celltide.operators.shaping import broadcast_if_small
from celltide.runtime import new_scratch_path

# Arrays of about this size reuse allocated memory; much larger ones are dominated by page faults.
CHUNK_BYTES = 2**19
_ESTIMATED_ROW_BYTES = 64


def sanitize_text(column: Column | str) -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", sanitize_text("text").alias("text"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once instead of per element in nested lambdas."""
    return F.transform(F.array(value), func)[0]


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the last column holds about ``chunk_bytes``, or one oversized value."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
            + _ESTIMATED_ROW_BYTES
        )
        chunk_ids = np.cumsum(row_sizes, dtype=np.int64) // chunk_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: StructType
) -> DataFrame:
    """Map each bounded chunk of ``rows`` to the columns of ``schema``, without a shuffle."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(list(func(chunk)), schema=arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def map_texts(
    rows: DataFrame, func: Callable[[pa.Array], Sequence], ddl: str
) -> DataFrame:
    """Replace the last column of ``rows`` with the result of ``func``, whose schema is ``ddl``."""
    schema = StructType([*rows.schema.fields[:-1], *StructType.fromDDL(ddl).fields])
    return map_chunks(
        rows, lambda chunk: [*chunk.columns[:-1], *func(chunk.columns[-1])], schema
    )


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a new table in shared scratch storage, which survives executor loss.

    Unlike a checkpoint, the table is compressed, supports column pruning and has size statistics.
    """
    return materialize(rows, new_scratch_path(rows.sparkSession, label))


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table at ``path`` and read it back."""
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def join_by_doc_id(
    docs: DataFrame, narrow_df: DataFrame, how: str, row_bytes: int = 16
) -> DataFrame:
    """Join documents to a narrow, materialized table on ``doc_id``.

    The table is counted and, if small enough, broadcast to avoid shuffling the texts.
    Otherwise both sides are shuffled.
    """
    return docs.join(
        broadcast_if_small(narrow_df, narrow_df.count(), row_bytes), "doc_id", how
    )


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
