"""Exact Jaccard self-join on word n-grams, using size-banded tiles and a bitmap filter.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Documents with too many unique shingles cannot match and are pruned. Counting document
   frequencies over just part of the hash range is enough to prune most of a corpus.
3. The remaining sets are assigned to *cells*. Matching sets fall in the same or adjacent size bands
   and share one of their rarest shingles, so a cell is keyed by a size band and a rare shingle.
4. Each cell is split into bounded blocks, and a task compares one *tile* of one or two blocks
   (:mod:`celltide.llm.bitmap_tile`). Candidate pairs exist only inside that task.

When computing groups, each block of a large cell is first compared only with itself, which connects
a cluster of near-duplicates in linear time. After that, only sets outside the cell's largest
component are compared with all others. No step introduces false negatives. Aggregates are
materialized before being joined back, so adaptive query execution can split a skewed shingle or cell.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltide.llm import shingles
from celltide.llm.bitmap_tile import BitmapTile
from celltide.llm.components import merge_components, empty_components, with_component
from celltide.llm.corpus import join_by_doc_id, map_texts, stored, select_texts
from celltide.llm.shingles import Similarity
from celltide.llm.tiling import (
    SETS_PER_BLOCK,
    required_blocks,
    in_tiles,
    tile_for_blocks,
    set_weight,
)
from celltide.operators.shaping import broadcast_if_small

DEFAULT_SIMILARITY = Similarity(percent=80)

# Sampled fraction of the hash range, as a multiple of a matching set's maximum unique fraction.
_COUNTED_MARGIN = 1.5


def find_similar_groups(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Shingle sets are defined in :mod:`celltide.llm.shingles`, and the threshold is inclusive. A row
    with no words or a null id matches nothing. Duplicate rows each get the same result, and an id
    with several texts gets the matches of all of them.
    """
    summaries, duplicates, sets = _prepare_candidate_sets(docs, similarity)
    components = merge_similar_components(
        sets, empty_components(docs.sparkSession), similarity, block_sets
    )
    return shingles.assign_component_ids(summaries, duplicates, components)


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return the matching pairs as ``doc_id``, a larger ``other_id`` and ``jaccard``.

    Documents with identical sets are paired only with the first of them, which represents them in
    all other pairs. A cluster of similar but distinct texts still yields quadratically many pairs;
    :func:`find_similar_groups` uses the same matches and is cheaper.
    """
    _, duplicates, sets = _prepare_candidate_sets(docs, similarity)
    members = _assign_cells(sets.withColumn("component", F.col("doc_id")), similarity)
    num_blocks = required_blocks(F.sum("weight"), block_sets)
    cells = members.groupBy("cell").agg(
        num_blocks.alias("blocks"), num_blocks.alias("outer_blocks")
    )
    members = members.join(stored(cells, "cells"), "cell").withColumn(
        "is_outer", F.lit(True)
    )

    def find_tile_pairs(rows: pa.Table, tile: BitmapTile) -> pa.Table:
        ids, tables = rows["doc_id"].to_numpy(), []
        for row, matches, overlap in tile.links():
            jaccard = overlap / (tile.sizes[row] + tile.sizes[matches] - overlap)
            endpoints = np.minimum(ids[row], ids[matches]), np.maximum(
                ids[row], ids[matches]
            )
            tables.append(
                pa.table([*endpoints, jaccard], ["doc_id", "other_id", "jaccard"])
            )
        return pa.concat_tables(tables).combine_chunks()

    schema = "doc_id BIGINT, other_id BIGINT, jaccard DOUBLE"
    similar_pairs = in_tiles(
        stored(members, "members"),
        _all_pairs_tiles(),
        sets,
        similarity,
        find_tile_pairs,
        schema,
    )
    duplicate_pairs = duplicates.select("first", "doc_id", F.lit(1.0))
    grouped_pairs = (
        similar_pairs.union(duplicate_pairs)
        .filter("doc_id < other_id")
        .groupBy("doc_id", "other_id")
    )
    return grouped_pairs.agg(F.max("jaccard").alias("jaccard"))


def merge_similar_components(
    sets: DataFrame,
    components: DataFrame,
    similarity: Similarity,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Merge the existing ``components`` using all matches among the materialized ``sets``."""

    def find_tile_merges(rows: pa.Table, tile: BitmapTile) -> pa.Table:
        old_labels = rows["component"].to_numpy()
        new_labels = tile.merge(old_labels)
        return pa.table({"component": old_labels, "joins": new_labels}).filter(
            old_labels != new_labels
        )

    initial_components = broadcast_if_small(components, components.count(), 32)
    members = _assign_cells(with_component(sets, initial_components), similarity)
    for is_final in (F.col("outer_blocks") == 1, F.lit(True)):
        unresolved = _filter_multi_component_cells(
            with_component(members, components), block_sets
        )
        tiles = F.when(is_final, _all_pairs_tiles()).otherwise(_diagonal_tiles())
        edges = in_tiles(
            unresolved,
            tiles,
            sets,
            similarity,
            find_tile_merges,
            "component BIGINT, joins BIGINT",
        )
        components = merge_components(components, edges)
        members = unresolved.filter(~is_final).select(*members.columns)
        if members.isEmpty():
            break
    return components


def _prepare_candidate_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-row summaries, the duplicate ids, and the shingle sets left after pruning."""
    texts = select_texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    sample_fraction = min(_COUNTED_MARGIN * (1 - similarity.percent / 100), 1)
    hash_cutoff = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def summarise(chunk: pa.Array) -> list:
        return shingles.summarise_sets(
            shingles.compute_shingle_sets(chunk, similarity.shingle_words)
        )

    def sample_shingles(chunk: pa.Array) -> list:
        sets = shingles.compute_shingle_sets(chunk, similarity.shingle_words)
        # Truncate the hashes to shrink the shuffle. Collisions only make pruning more conservative.
        return [
            shingles.sets_to_arrow(
                [hashes[hashes < hash_cutoff] >> np.uint64(16) for hashes in sets]
            )
        ]

    summaries = stored(
        map_texts(texts, summarise, shingles.SUMMARY_SCHEMA), "summaries"
    )
    ids = stored(shingles.get_linkable_ids(summaries), "ids")
    duplicates = shingles.find_duplicate_sets(ids)
    samples = join_by_doc_id(
        map_texts(texts, sample_shingles, "part ARRAY<BIGINT>"), duplicates, "left_anti"
    )
    by_shingle = samples.select("doc_id", F.explode("part").alias("shingle")).groupBy(
        "shingle"
    )
    doc_frequencies = by_shingle.agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    representatives = (
        ids.join(duplicates, "doc_id", "left_anti")
        .join(unique_counts, "doc_id", "left")
        .fillna(0, ["own"])
    )
    can_match = 100 * (F.col("size") - F.col("own")) >= similarity.percent * F.col(
        "size"
    )
    candidate_ids = stored(
        representatives.filter(can_match | F.col("is_mixed")).select("doc_id"),
        "hopeful",
    )
    return (
        summaries,
        duplicates,
        shingles.materialize_shingle_sets(texts, candidate_ids, similarity),
    )


def _assign_cells(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign sets to cells, returning ``cell``, ``set_id``, ``doc_id`` and ``weight``.

    Matching sets from different components always share a cell. Each set goes to its primary size
    band and is replicated to the band below. A cell needs a primary set that could be the smaller
    side of a pair, and keeps only the sets that could match the smallest such set.
    """
    size, suffix_size = F.col("size"), F.col("rest")
    primary_band = F.floor(F.log(size) / (math.log(100 / similarity.percent) + 1e-6))
    bands = F.explode(F.array(primary_band, primary_band - 1))
    assignments = _prefix_filter_classes(sets, similarity).withColumn("band", bands)
    can_be_smaller = (F.col("band") == primary_band) & similarity.allows(
        suffix_size, size, size
    )
    assignments = assignments.withColumns(
        {"cell": F.xxhash64("rarity", "anchor", "band"), "leads": can_be_smaller}
    )
    assignments = stored(assignments, "placed")
    cells = assignments.groupBy("cell").agg(
        F.min(F.when(F.col("leads"), size)).alias("smallest"),
        F.count("*").alias("sets"),
    )
    members = assignments.join(
        stored(cells.filter("sets > 1").dropna(), "cells"), "cell"
    )
    min_size = F.col("smallest")
    return members.filter(
        (size >= min_size) & similarity.allows(suffix_size, size, min_size)
    ).select("cell", "set_id", "doc_id", set_weight(size).alias("weight"))


def _prefix_filter_classes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the shingle classes in each set's prefix, with the suffix size (``rest``) from each.

    Only shingles that occur in several components count. Those with a similar document frequency
    (``rarity``) and the same smallest component (``anchor``) form one class, so a copied passage
    yields one row rather than one per shingle. With classes ordered rarest first, the overlap of two
    sets is bounded by either set's suffix size at their first common class. A widely quoted passage
    sorts last, where the suffix is too short to reach the threshold.
    """
    postings = sets.select(
        "set_id", "component", F.explode("shingles").alias("shingle")
    )
    classes = postings.groupBy("shingle").agg(
        F.floor(F.log2(F.count("*"))).alias("rarity"),
        F.min("component").alias("anchor"),
        F.max("component").alias("last"),
    )
    classes = stored(classes.filter("anchor < last").drop("last"), "classes")
    class_counts = (
        postings.join(classes, "shingle").groupBy("set_id", "rarity", "anchor").count()
    )
    suffix_window = Window.partitionBy("set_id").orderBy(
        F.desc("rarity"), F.desc("anchor")
    )
    suffix_sizes = class_counts.withColumn(
        "rest", F.sum("count").over(suffix_window)
    ).drop("count")
    with_set_sizes = suffix_sizes.join(
        sets.select("set_id", "doc_id", "size"), "set_id"
    )
    return with_set_sizes.filter(
        100 * F.col("rest") >= similarity.percent * F.col("size")
    )


def _filter_multi_component_cells(members: DataFrame, block_sets: int) -> DataFrame:
    """Return the members of cells that span several components, with each cell's ``blocks`` count.

    The first ``outer_blocks`` blocks hold the members flagged ``is_outer``: those outside the
    largest component, or all members if the cell fits in one block.
    """
    component_weights = members.groupBy("cell", "component").agg(
        F.sum("weight").alias("weight")
    )
    cells = component_weights.groupBy("cell").agg(
        F.max(F.struct("weight", "component")).alias("largest"),
        F.sum("weight").alias("total"),
    )
    is_large = required_blocks(F.col("total"), block_sets) > 1
    inner_weight = F.when(is_large, F.col("largest.weight")).otherwise(0)
    outer_blocks = required_blocks(F.col("total") - inner_weight, block_sets)
    cells = cells.filter("largest.weight < total").select(
        "cell",
        F.when(is_large, F.col("largest.component")).alias("inner"),
        outer_blocks.alias("outer_blocks"),
        (outer_blocks + required_blocks(inner_weight, block_sets)).alias("blocks"),
    )
    unresolved = members.join(stored(cells, "cells"), "cell")
    is_outer = ~F.col("component").eqNullSafe(F.col("inner"))
    return stored(unresolved.withColumn("is_outer", is_outer).drop("inner"), "members")


def _all_pairs_tiles() -> Column:
    """Return tiles pairing an outer block with every block, and an inner block with the outer ones."""
    set_hash = F.xxhash64("set_id")
    num_outer = F.col("outer_blocks")
    num_blocks = F.col("blocks")
    inner_block = num_outer + F.pmod(
        set_hash, F.greatest(num_blocks - num_outer, F.lit(1))
    )
    block = F.when(F.col("is_outer"), F.pmod(set_hash, num_outer)).otherwise(
        inner_block
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(F.col("is_outer"), num_blocks).otherwise(num_outer) - 1
    )
    return F.transform(other_blocks, lambda other: tile_for_blocks(block, other))


def _diagonal_tiles() -> Column:
    """Return tiles pairing each block with itself, under two hash partitionings of the cell.

    The second partitioning connects components that the first splits across blocks.
    """
    num_blocks = F.col("blocks")
    blocks = (
        salt * num_blocks
        + F.pmod(F.xxhash64("set_id", "cell", F.lit(salt)), num_blocks)
        for salt in (0, 1)
    )
    return F.array(*(tile_for_blocks(block, block) for block in blocks))
