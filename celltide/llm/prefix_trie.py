"""Build a prefix trie of conversation turns, aggregating subtrees by time-forward processing.

Conversations with a common prefix can share the computation for it. The trie identifies those
prefixes and the resulting savings. A node's id is a hash of its turns, so the trie is built with a
group-by and no text is shuffled.

Totals are aggregated bottom-up in two passes, regardless of depth (Chiang et al., 1995). Spark
sorts the nodes in reverse level order; each node pops its children's totals from a priority queue
and pushes its own for its parent. The first pass covers the *shards*, the maximal subtrees with a
bounded number of conversations. The second covers the *trunk*, the few nodes above the shard roots.
A system prompt shared by all conversations thus becomes one trunk node rather than a skewed shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltide.llm.corpus import stored, sanitize_text
from celltide.llm.ordered_digests import compute_ordered_digests
from celltide.llm.spilling_queue import SpillingQueue
from celltide.operators.shaping import broadcast_if_small
from celltide.runtime import new_scratch_path, get_task_count
from celltide.sources.filesystem import qualify_path

MAX_QUEUE_ENTRIES = 2**16

_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_bytes")
# Columns that are identical for all conversations passing through a node.
_NODE_COLUMNS = ("node_id", "parent_id", "depth", "text_bytes")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose ``nodes`` has one row per distinct prefix of turns, including the empty prefix.

    - ``node_id`` and ``parent_id``: 16 bytes each. The root has no parent.
    - ``conv_id`` and ``parent_conv_id``: the minimum conversation id of the node and its parent.
    - ``depth`` and ``text_bytes``: the number of turns, and the UTF-8 size of the last turn's text.
    - ``n_convs`` and ``n_children``: the number of conversations through the node, and of children.
    - ``n_leaves``: the number of leaves in the subtree, counting the node itself if it is a leaf.
    - ``saved_bytes``: the sum of ``(n_convs - 1) * text_bytes`` over that subtree.

    ``endings`` maps each ``conv_id`` to the ``node_id`` of its last turn.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Add ``ends_sha256``, the digest of the sorted, comma-joined ids ending at each node."""
        digests = compute_ordered_digests(self.endings, "node_id", "conv_id")
        ends_sha256 = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
        return self.nodes.join(digests, "node_id", "left").select(
            *self.nodes.columns, ends_sha256
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    max_shard_size: int | None = None,
    max_queue_entries: int = MAX_QUEUE_ENTRIES,
) -> PrefixTrie:
    """Build the trie from ``turns``, with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, with ties broken by content digest. A null role or
    text is treated as empty, duplicate rows count as separate turns, and rows with a null
    ``conv_id`` are dropped. Ids in ``conversations`` that have no turns are included and end at the
    root. If there are no conversations, the trie has no root.

    A shard holds at most ``max_shard_size`` conversations. The default, the square root of the
    total, keeps both the shards and the trunk small. Each task's queue holds at most
    ``max_queue_entries`` in memory.
    """
    path_nodes = stored(_build_path_nodes(turns, conversations), "steps")
    shard_limit = max_shard_size or math.isqrt(path_nodes.filter("depth = 0").count())
    nodes = stored(_assign_shards(path_nodes, shard_limit), "nodes")
    shards = nodes.filter("shard IS NOT NULL").withColumns(
        dict.fromkeys(_TOTAL_COLUMNS, F.lit(0))
    )
    shards = stored(_aggregate_subtrees(shards, max_queue_entries), "shards")
    shard_totals = (
        shards.filter("node_id = shard")
        .groupBy(F.col("parent_id").alias("node_id"))
        .agg(
            F.count("*").alias("n_children"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_bytes").alias("saved_bytes"),
        )
    )
    trunk = (
        nodes.filter("shard IS NULL")
        .join(shard_totals, "node_id", "left")
        .fillna(0, _TOTAL_COLUMNS)
    )
    totals = shards.unionByName(
        stored(_aggregate_subtrees(trunk, max_queue_entries), "trunk")
    )
    parents = nodes.selectExpr("node_id AS parent_id", "conv_id AS parent_conv_id")
    trie_nodes = totals.join(parents, "parent_id", "left").select(
        *_NODE_COLUMNS, "conv_id", "parent_conv_id", "n_convs", *_TOTAL_COLUMNS
    )
    return PrefixTrie(
        trie_nodes, path_nodes.filter("is_last").select("conv_id", "node_id")
    )


def _build_path_nodes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation and node on its path, including the root.

    A node's id is the cumulative XOR of the 120-bit digests of each turn's depth and content.
    """
    role = sanitize_text("role")
    text = sanitize_text("text")
    hashed_turns = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias(
            "content"
        ),
        F.octet_length(text).cast("long").alias("text_bytes"),
    )
    conv_ids = hashed_turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(F.col("conv_id").cast("long")))
    df = hashed_turns.unionByName(conv_ids.distinct(), allowMissingColumns=True).dropna(
        subset="conv_id"
    )
    is_turn = F.col("content").isNotNull()
    window = Window.partitionBy("conv_id").orderBy("turn", "content")
    df = df.withColumn("depth", F.row_number().over(window).cast("long") - 1)
    df = df.withColumn(
        "digest", F.sha2(F.concat_ws(":", "depth", F.hex("content")), 256)
    )

    window = Window.partitionBy("conv_id").orderBy("depth")

    def cumulative_xor(start: int) -> Column:
        digest_part = F.conv(F.substring("digest", start, 15), 16, 10).cast("long")
        running_xor = F.bit_xor(digest_part).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.lpad(F.hex(running_xor), 16, "0")

    return df.withColumn(
        "node_id", F.unhex(F.concat(cumulative_xor(1), cumulative_xor(16)))
    ).select(
        "conv_id",
        "depth",
        "node_id",
        F.lag("node_id").over(window).alias("parent_id"),
        F.when(is_turn, F.col("text_bytes")).otherwise(0).alias("text_bytes"),
        F.lead("depth").over(window).isNull().alias("is_last"),
    )


def _assign_shards(path_nodes: DataFrame, max_shard_size: int) -> DataFrame:
    """Assign each node its ``shard`` root: the first node on its path within the size limit."""
    hot_nodes = (
        path_nodes.groupBy("node_id").count().filter(F.col("count") > max_shard_size)
    )
    hot_nodes = stored(hot_nodes, "busy")
    flagged = path_nodes.join(
        broadcast_if_small(hot_nodes, hot_nodes.count(), 48), "node_id", "left"
    )
    window = Window.partitionBy("conv_id").orderBy("depth")
    candidate_root = F.when(F.col("count").isNull(), F.col("node_id"))
    flagged = flagged.withColumn(
        "shard", F.first(candidate_root, ignorenulls=True).over(window)
    )
    return flagged.groupBy(*_NODE_COLUMNS, "shard").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )


def _aggregate_subtrees(nodes: DataFrame, max_queue_entries: int) -> DataFrame:
    """Add each node's own contribution and those of its same-shard children to its totals."""
    spark = nodes.sparkSession
    spill_dir = qualify_path(spark, new_scratch_path(spark, "queues"))
    saved_bytes = F.col("saved_bytes") + (F.col("n_convs") - 1) * F.col("text_bytes")
    nodes = nodes.withColumn("saved_bytes", saved_bytes)
    passthrough_cols = [name for name in nodes.columns if name not in _TOTAL_COLUMNS]
    nodes = nodes.select(
        *passthrough_cols, *(F.col(name).cast("long") for name in _TOTAL_COLUMNS)
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(SpillingQueue(spill_dir, max_queue_entries)) as queue:
            for batch in batches:
                columns = batch.select(
                    ["shard", "depth", "node_id", "parent_id", *_TOTAL_COLUMNS]
                )
                totals = [
                    _visit_node(queue, *row)
                    for row in zip(*columns.to_pydict().values())
                ]
                yield pa.record_batch(
                    [*batch.select(passthrough_cols).columns, *map(list, zip(*totals))],
                    schema=batch.schema,
                )

    partitioned = nodes.repartition(get_task_count(spark), "shard")
    sorted_nodes = partitioned.sortWithinPartitions("shard", F.desc("depth"), "node_id")
    return sorted_nodes.mapInArrow(aggregate_partition, nodes.schema)


def _visit_node(
    queue: SpillingQueue,
    shard_id: bytes | None,
    depth: int,
    node_id: bytes,
    parent_id: bytes | None,
    n_children: int,
    n_leaves: int,
    saved_bytes: int,
) -> tuple[int, int, int]:
    for child_leaves, child_saved_bytes in queue.take(_traversal_key(depth, node_id)):
        n_children = n_children + 1
        n_leaves = n_leaves + child_leaves
        saved_bytes = saved_bytes + child_saved_bytes
    n_leaves = n_leaves or 1
    if parent_id is not None and node_id != shard_id:
        queue.push(_traversal_key(depth - 1, parent_id), (n_leaves, saved_bytes))
    return n_children, n_leaves, saved_bytes


def _traversal_key(depth: int, node_id: bytes) -> bytes:
    """Return a sort key for the traversal order within a shard: deepest first, then by node id."""
    return (2**63 - depth).to_bytes(8) + node_id
