"""Approximate nearest neighbours by cosine similarity, with cost linear in the number of users.

Unit vectors are sorted along a space-filling (Z-order) curve, and each is compared with the
vectors near it in that order. A single curve separates some close pairs, so results from several
randomly rotated curves are merged. Range partitioning keeps the partitions balanced even when many
users have similar vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from celltide.functions.vectors import from_matrix, l2_norm, to_matrix
from celltide.operators.item_block import ItemBlock
from celltide.operators.scoring import RANKED, merge_ranked
from celltide.runtime import get_task_count

_CURVE_BITS = 16
_WINDOWS_PER_CHUNK = 16


def find_nearest_users(
    factors: DataFrame,
    k: int = 5,
    num_curves: int = 6,
    window_size: int = 1024,
    seed: int = 10,
) -> DataFrame:
    """Find ``k`` similar users, with their exact ``cosine``, for each user with a non-zero vector.

    Users are compared in windows of ``window_size`` rows, extended by half a window on each side.
    Increasing ``num_curves`` or ``window_size`` improves recall. The result is exact when all
    users fit in half a window.
    """
    unit_vectors_df = (
        factors.withColumn("length", l2_norm("features"))
        .filter("length > 0")
        .selectExpr("user_id", "transform(features, x -> x / length) AS features")
    )
    num_users, rank = unit_vectors_df.selectExpr(
        "count(*)", "coalesce(max(size(features)), 1)"
    ).first()
    # Give each partition at least one full chunk, so short curves are not split across partitions.
    num_chunks = num_curves * num_users // (_WINDOWS_PER_CHUNK * window_size)
    num_partitions = max(1, min(get_task_count(factors.sparkSession), num_chunks))
    rotations = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(num_curves, rank, rank))
    ).Q

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["features"])
            for curve_index, rotation in enumerate(rotations):
                z_order_keys = _compute_z_order_key(curve_index, vectors @ rotation)
                columns = [z_order_keys, batch["user_id"], from_matrix(vectors)]
                yield pa.record_batch(
                    columns, names=["position", "user_id", "features"]
                )

    def find_top_k_in_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, _WINDOWS_PER_CHUNK * window_size):
            ids = chunk["user_id"].to_numpy()
            vectors = to_matrix(chunk["features"])
            for start in range(0, len(ids), window_size):
                query_slice = slice(start, start + window_size)
                candidate_slice = slice(
                    max(start - window_size // 2, 0),
                    start + window_size + window_size // 2,
                )
                candidate_ids, unique_indices = np.unique(
                    ids[candidate_slice], return_index=True
                )
                block = ItemBlock(
                    candidate_ids, vectors[candidate_slice][unique_indices]
                )
                top_k = block.best(
                    vectors[query_slice],
                    k,
                    np.arange(len(ids[query_slice])),
                    ids[query_slice],
                )
                yield from top_k.as_lists(pa.array(ids[query_slice])).to_batches()

    ranked_lists_df = (
        unit_vectors_df.mapInArrow(
            add_z_order_keys, "position BINARY, user_id BIGINT, features ARRAY<DOUBLE>"
        )
        .repartitionByRange(num_partitions, "position", "user_id")
        .sortWithinPartitions("position", "user_id")
        .drop("position")
        .mapInArrow(find_top_k_in_windows, RANKED)
    )
    return (
        merge_ranked(ranked_lists_df, k)
        .selectExpr("user_id", "posexplode(ranked) AS (at, other)")
        .selectExpr(
            "user_id",
            "at + 1 AS place",
            "other.item_id AS other_user_id",
            "other.score AS cosine",
        )
    )


def _compute_z_order_key(curve_index: int, vectors: np.ndarray) -> pa.Array:
    """Build sort keys: the curve index, then interleaved coordinate bits, most significant first."""
    # Unit vector coordinates cluster around zero; rescale them to a roughly uniform distribution.
    rescaled = np.tanh(vectors * np.sqrt(vectors.shape[1]))
    quantized = ((rescaled + 1) / 2 * (2**_CURVE_BITS - 1)).astype(np.uint16)
    shifts = np.arange(_CURVE_BITS - 1, -1, -1, dtype=np.uint16)
    bits = (quantized[:, None, :] >> shifts[None, :, None]) & 1
    packed = np.packbits(bits.astype(np.uint8).reshape(len(vectors), -1), axis=1)
    keys = np.column_stack([np.full(len(vectors), curve_index, np.uint8), packed])
    fixed_width_keys = pa.Array.from_buffers(
        pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
    )
    return fixed_width_keys.cast(pa.binary())


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(buffered_batch) for buffered_batch in buffer) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
