"""Compute a digest of each group's sorted integer values, for groups of any size."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NUMBERS_PER_CHUNK = 4096
_GROUPS_PER_BATCH = 10_000


def compute_ordered_digests(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return each key's ``sha256`` over its distinct values, sorted ascending and comma-joined.

    Values are serialized in parallel into bounded chunks. Only the hashing is sequential, and it
    streams over the chunks, so a group's full list is never held in memory.
    """
    chunk_id = F.expr(f"`{value_col}` div {NUMBERS_PER_CHUNK}").alias("piece")
    joined_values = F.array_join(
        F.sort_array(F.collect_set(value_col)).cast("array<string>"), ","
    )
    chunks = df.groupBy(key_col, chunk_id).agg(
        joined_values.cast("binary").alias("listed")
    )
    schema = StructType([df.schema[key_col]]).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        groups = itertools.groupby(sorted_rows, itemgetter(0))
        digests = (
            (key, _hash_chunks(map(itemgetter(1), group_rows)))
            for key, group_rows in groups
        )
        for digest_batch in itertools.batched(digests, _GROUPS_PER_BATCH):
            yield pa.record_batch([*map(list, zip(*digest_batch))], schema=arrow_schema)

    sorted_chunks = chunks.repartition(key_col).sortWithinPartitions(key_col, "piece")
    return sorted_chunks.select(key_col, "listed").mapInArrow(hash_partition, schema)


def _hash_chunks(chunks: Iterator[bytes]) -> str:
    digest = hashlib.sha256(next(chunks))
    for chunk in chunks:
        digest.update(b"," + chunk)
    return digest.hexdigest()
