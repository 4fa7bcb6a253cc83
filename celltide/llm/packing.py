"""Pack documents into fixed-size training sequences, splitting only those that are too long.

Packing is hierarchical. Pieces are hash-partitioned into bounded groups, and each group is packed
with best-fit decreasing. Nearly full bins are finalized. Underfilled bins become the items of the
next round, which merges bins across groups, until the remaining items fit in a single group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltide.llm.byte_tokens import ByteTokenizer
from celltide.llm.corpus import map_chunks, stored, select_texts
from celltide.llm.ragged import to_binary_array, concat_ranges
from celltide.operators.shaping import broadcast_if_small

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
GROUP_SIZE = 65_536
MIN_FILL_RATIO = 0.99

_PIECE_SCHEMA = "piece INT, start BIGINT, length BIGINT, ids BINARY"
_PLACEMENT_ROW_BYTES = 96
_PLACEMENT_SCHEMA = "item BIGINT, bin BIGINT, offset BIGINT, fill BIGINT"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Only a document's first piece can be short. An empty
    or null text yields one piece containing only the EOS token.
    """
    # Workers reuse broadcast values across tasks, which preserves the tokenizer's word cache.
    tokenizer = docs.sparkSession.sparkContext.broadcast(ByteTokenizer(tokenizer_path))

    def tokenize_chunk(chunk: pa.RecordBatch) -> list:
        ids, offsets = tokenizer.value.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        )
        lengths = np.minimum(ends, capacity)
        pieces = to_binary_array(ids, np.append(0, np.cumsum(lengths)))
        return [
            chunk["doc_id"].take(doc_idx),
            piece_idx,
            ends - lengths,
            lengths,
            pieces,
        ]

    texts = select_texts(docs)
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA).fields]
    )
    return map_chunks(texts, tokenize_chunk, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    group_size: int = GROUP_SIZE,
    min_fill_ratio: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Pieces with a ``length`` outside 1 to ``capacity`` get nulls. Input columns are preserved, but
    existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows are each packed.
    The rounds process only ids and sizes, and no task holds much more than ``group_size`` items.
    """
    id_col = "_" * max(map(len, pieces.columns)) + "item"
    unplaced = pieces.drop("sequence_id", "offset")
    indexed = stored(
        unplaced.withColumn(id_col, F.monotonically_increasing_id()), "pieces"
    )
    items = indexed.select(
        F.col(id_col).alias("item"), F.col("length").cast("long").alias("size")
    )
    items = items.filter(F.col("size").between(1, capacity))
    placements = _assign_bins(items, capacity, group_size, min_fill_ratio)
    placements = placements.select(
        F.col("item").alias(id_col), F.col("bin").alias("sequence_id"), "offset"
    )
    placements = broadcast_if_small(placements, indexed.count(), _PLACEMENT_ROW_BYTES)
    return indexed.join(placements, id_col, "left").drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its token ``ids``, piece ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    placed = packed.filter("sequence_id IS NOT NULL")
    # A sequence's pieces are spread across tasks, so map-side aggregation would not help.
    sequences = (
        placed.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    metadata_cols = [
        F.col(f"pieces.{name}").alias(f"{name}s") for name in ("doc_id", "length")
    ]
    return sequences.select("sequence_id", ids.alias("ids"), *metadata_cols)


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item in the fullest bin that fits it, and return each item's bin and offset.

    A bin's id is the index of its first item. Bins are bucketed by free space, and a bitmask
    tracks the non-empty buckets, so placing an item takes constant time.
    """
    bins_by_space: dict[int, list[int]] = {}
    space_mask, bins, offsets = 0, [], []
    for idx, size in enumerate(sizes):
        if fit_mask := space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, idx
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_space.setdefault(free_space - size, []).append(bin_id)
        space_mask |= 1 << (free_space - size)
    return bins, offsets


def _assign_bins(
    items: DataFrame, capacity: int, group_size: int, min_fill_ratio: float
) -> DataFrame:
    """Return each item's final ``bin`` and ``offset``. A bin takes the id of its first item."""
    full_bins = items.filter(F.col("size") == capacity)
    full_bins = full_bins.select(
        "item", F.col("item").alias("bin"), F.lit(0).cast("long").alias("offset")
    )
    items = items.filter(F.col("size") < capacity)
    rounds, num_items = [], items.count()
    while num_items:
        num_groups = math.ceil(num_items / group_size)
        placed = stored(_pack_groups(items, num_groups, capacity, len(rounds)), "bins")
        rounds.append(placed)
        bins = placed.filter("item = bin").select("item", F.col("fill").alias("size"))
        items = bins.filter(F.col("size") < min_fill_ratio * capacity)
        if num_groups == 1:
            break
        # Also finalize bins that cannot fit even the smallest bin, regardless of their fill ratio.
        min_size, num_bins = bins.agg(F.min("size"), F.count("*")).first()
        items = items.filter(F.col("size") + min_size <= capacity)
        num_items = items.count() if num_bins < num_items else 0
    if not rounds:
        return full_bins
    placements = rounds.pop().select("item", "bin", "offset")
    for placed in reversed(rounds):
        outer = placements.toDF("bin", "outer_bin", "outer_offset")
        placements = placed.join(outer, "bin", "left").select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("outer_offset", F.lit(0))).alias("offset"),
        )
    return placements.unionByName(full_bins)


def _pack_groups(
    items: DataFrame, num_groups: int, capacity: int, seed: int
) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        sizes = group["size"].to_numpy()
        bins, offsets = best_fit(sizes.tolist(), capacity)
        fills = np.bincount(bins, sizes).astype(np.int64)[bins]
        return pa.table(
            {"item": item_ids, "bin": item_ids[bins], "offset": offsets, "fill": fills}
        )

    bucketed = items.withColumn(
        "group", F.pmod(F.xxhash64("item", F.lit(seed)), num_groups)
    )
    return bucketed.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
