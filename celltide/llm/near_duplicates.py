"""Group near-duplicate documents using MinHash LSH, star-graph candidates and exact verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket picks one member as its hub, and the others are compared only with the hub. A
   document therefore has at most one candidate per band, regardless of bucket size.
3. Candidates are verified on their full sets, and the matches form connected components. The most
   likely candidates are verified first, and the rest only if they would still merge two components.
   A large cluster of near-duplicates thus costs about one comparison per member.
4. Two members of a bucket may match each other but not the hub. Stars that still span several
   components go through an exact join (:func:`celltide.llm.jaccard_join.merge_similar_components`),
   which merges components incrementally and never compares sets that are already connected.

Texts are never shuffled, except to select the candidates when there are too many to broadcast.
Aggregates are materialized before being joined back, so adaptive query execution can split a
skewed key.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.llm import shingles
from celltide.llm.bitmap_tile import BitmapTile
from celltide.llm.components import (
    connected_components,
    merge_components,
    with_component,
)
from celltide.llm.corpus import join_by_doc_id, map_texts, stored, select_texts
from celltide.llm.jaccard_join import merge_similar_components
from celltide.llm.minhash import MinHashLsh
from celltide.llm.ragged import as_lists, lengths_to_offsets
from celltide.llm.shingles import Similarity
from celltide.llm.tiling import required_blocks, in_tiles, tile_for_blocks, set_weight


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    banding: MinHashLsh = MinHashLsh(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one
    shingle becomes a single shingle. A row with no words or a null id matches nothing and is kept.
    Duplicate rows each get the same result. Shingles are compared by their 64-bit hashes, and a
    match is missed only with the probability documented in :class:`MinHashLsh`.
    """
    texts = select_texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    signatures = stored(_compute_signatures(texts, similarity, banding), "signatures")
    duplicates = shingles.find_duplicate_sets(
        stored(shingles.get_linkable_ids(signatures), "ids")
    )
    representatives = join_by_doc_id(
        signatures.filter("doc_id IS NOT NULL"), duplicates, "left_anti"
    )

    star_edges = stored(_build_star_edges(representatives), "stars")
    sets = shingles.materialize_shingle_sets(
        texts, stored(_endpoint_ids(star_edges), "candidates"), similarity
    )
    max_overlap = F.least("size", "hub_size")
    candidates = star_edges.filter(
        similarity.allows(max_overlap, F.col("size"), F.col("hub_size"))
    )
    components = connected_components(
        _confirm(_select_top_candidates(candidates), sets, similarity)
    )
    cross_component_pairs = _with_components(candidates, components).filter(
        "component != other"
    )
    verified_edges = _with_components(
        _confirm(cross_component_pairs, sets, similarity), components
    )
    components = merge_components(
        components, verified_edges.select("component", "other")
    )

    unresolved_sets = join_by_doc_id(
        sets,
        stored(_find_unresolved_docs(star_edges, components), "unsettled"),
        "left_semi",
    )
    components = merge_similar_components(unresolved_sets, components, similarity)
    labeled_docs = shingles.assign_component_ids(signatures, duplicates, components)
    return labeled_docs.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _compute_signatures(
    texts: DataFrame, similarity: Similarity, banding: MinHashLsh
) -> DataFrame:
    def hash_chunk(chunk: pa.Array) -> list:
        sets = shingles.compute_shingle_sets(chunk, similarity.shingle_words)
        sizes, *digest = shingles.summarise_sets(sets)
        keys = as_lists(
            banding.bucket_keys(sets).ravel(),
            lengths_to_offsets((sizes > 0) * banding.bands),
        )
        return [sizes, *digest, keys]

    return map_texts(
        texts, hash_chunk, f"{shingles.SUMMARY_SCHEMA}, buckets ARRAY<BIGINT>"
    )


def _build_star_edges(signed: DataFrame) -> DataFrame:
    """Pair each document with its buckets' hubs, with both set sizes and the shared ``buckets`` count.

    Half of the buckets pick a random hub, which works well for clusters of edited copies. The rest
    pick their smallest set, which is the most similar to all members when they share a long passage.
    """
    members = signed.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    doc_hash = F.pmod(F.xxhash64("doc_id"), 2**31)
    sort_key = F.when(F.col("bucket") % 2 == 0, doc_hash).otherwise(
        F.col("size") * 2**31 + doc_hash
    )
    hubs = members.groupBy("bucket").agg(
        F.min_by("doc_id", sort_key).alias("hub"),
        F.min_by("size", sort_key).alias("hub_size"),
        F.count("*").alias("members"),
    )
    edges = members.join(stored(hubs.filter("members > 1"), "hubs"), "bucket").filter(
        "doc_id != hub"
    )
    return edges.groupBy("doc_id", "size", "hub", "hub_size").agg(
        F.count("*").alias("buckets")
    )


def _endpoint_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("doc_id", "hub")).alias("doc_id")).distinct()


def _select_top_candidates(star_edges: DataFrame) -> DataFrame:
    """Pair each document with its most frequent hub, and each such hub with all of its own hubs."""
    top_edges = star_edges.groupBy("doc_id", "size").agg(
        F.expr("max(struct(buckets, hub)).hub AS hub")
    )
    top_hubs = top_edges.select(F.col("hub").alias("doc_id")).distinct()
    return top_edges.union(
        star_edges.join(top_hubs, "doc_id", "left_semi").select(*top_edges.columns)
    ).distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the (``doc_id``, ``hub``) pairs whose full shingle sets meet the similarity threshold.

    A hub's spokes are hash-partitioned into bounded blocks, and its set is replicated once per block.
    """
    spokes = stored(pairs.select(F.col("hub").alias("cell"), "doc_id", "size"), "rays")
    hubs = spokes.groupBy("cell").agg(
        required_blocks(F.sum(set_weight(F.col("size")))).alias("blocks")
    )
    hubs = stored(hubs, "hubs")
    hub_members = hubs.withColumn("doc_id", F.col("cell"))
    members = spokes.drop("size").join(hubs, "cell").unionByName(hub_members)
    hub_block = F.lit(-1).cast("long")
    num_blocks = F.col("blocks")
    hub_tiles = F.transform(
        F.sequence(F.lit(0), num_blocks - 1),
        lambda block: tile_for_blocks(hub_block, block),
    )
    spoke_tiles = F.array(
        tile_for_blocks(F.pmod(F.xxhash64("doc_id"), num_blocks), hub_block)
    )
    tiles = F.when(F.col("doc_id") == F.col("cell"), hub_tiles).otherwise(spoke_tiles)

    def find_tile_matches(rows: pa.Table, tile: BitmapTile) -> pa.Table:
        match_indices = [row for _, matches, _ in tile.links() for row in matches]
        return rows.select(["doc_id", "cell"]).take(pa.array(match_indices, pa.int64()))

    schema = "doc_id BIGINT, cell BIGINT"
    verified_edges = in_tiles(
        stored(members, "members"), tiles, sets, similarity, find_tile_matches, schema
    )
    return verified_edges.withColumnRenamed("cell", "hub")


def _with_components(pairs: DataFrame, components: DataFrame) -> DataFrame:
    return with_component(with_component(pairs, components), components, "hub", "other")


def _find_unresolved_docs(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the documents in stars that may contain an undetected match between two components."""
    spoke_stats = (
        with_component(star_edges, components)
        .groupBy("hub")
        .agg(
            F.min("component").alias("lowest"),
            F.max("component").alias("highest"),
            F.count("*").alias("rays"),
        )
    )
    hubs = with_component(spoke_stats.filter("rays > 1"), components, "hub")
    multi_component_hubs = hubs.filter(
        "lowest != component OR highest != component"
    ).select("hub")
    return _endpoint_ids(
        star_edges.join(stored(multi_component_hubs, "spanning"), "hub", "left_semi")
    )
