"""Group shingle sets into bounded tiles and compare them without materializing candidate pairs.

The sets in a ``cell`` are partitioned into numbered blocks. A tile pairs a block with another block
or with itself. Each set is shuffled once per tile, however many sets it is compared with there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.llm.bitmap_tile import BitmapTile
from celltide.llm.ragged import lengths_to_offsets
from celltide.llm.shingles import Similarity
from celltide.operators.shaping import broadcast_if_small
from celltide.runtime import get_task_count

# Target number of sets per block; proportionally fewer when sets exceed the typical size.
SETS_PER_BLOCK = 512
TYPICAL_SET_SIZE = 2048

_MEMBER_ROW_BYTES = 96
_TILE_KEY_COLUMNS = ("cell", "left", "right")


def set_weight(size: Column) -> Column:
    """Return the block capacity consumed by a set of the given size."""
    return F.greatest(size, F.lit(TYPICAL_SET_SIZE))


def required_blocks(weight: Column, sets_per_block: int = SETS_PER_BLOCK) -> Column:
    """Return the number of blocks needed for sets with the given total weight."""
    return F.ceil(weight / (sets_per_block * TYPICAL_SET_SIZE))


def tile_for_blocks(block: Column, other_block: Column) -> Column:
    """Return the tile in which a set from ``block`` is compared with ``other_block``."""
    left = F.least(block, other_block)
    right = F.greatest(block, other_block)
    return F.struct(block.alias("block"), left.alias("left"), right.alias("right"))


def in_tiles(
    members: DataFrame,
    tiles: Column,
    sets: DataFrame,
    similarity: Similarity,
    compare: Callable[[pa.Table, BitmapTile], pa.Table],
    schema: str,
) -> DataFrame:
    """Replicate each member's set to its array of ``tiles`` and apply ``compare`` to each tile.

    ``members`` should already be materialized. Each row has a ``cell`` and either a ``set_id``
    (one set) or a ``doc_id`` (all sets of that document).
    """

    def compare_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("block", "ascending"), ("size", "ascending")])
        blocks = rows["block"].to_numpy()
        offsets = lengths_to_offsets(rows["size"].to_numpy())
        left_count = np.count_nonzero(blocks == blocks[0])
        values = pc.list_flatten(rows["shingles"]).to_numpy()
        return compare(rows, BitmapTile(values, offsets, left_count, similarity))

    join_keys = [name for name in ("set_id", "doc_id") if name in members.columns]
    members = broadcast_if_small(members, members.count(), _MEMBER_ROW_BYTES)
    tiled_sets = sets.join(members, join_keys).select("*", F.inline(tiles))
    tiled_sets = tiled_sets.repartition(
        get_task_count(sets.sparkSession), *_TILE_KEY_COLUMNS
    )
    return tiled_sets.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(compare_tile, schema)
