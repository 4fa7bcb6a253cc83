"""Approximate nearest neighbour search by multi-index hashing, reranked on the original vectors.

Every vector is encoded once, and a single index over all codes generates each query's candidates
(:mod:`celltide.llm.code_search`). The full vectors are shuffled only once, into bounded blocks,
where exact distances are computed for those candidates only.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltide.functions.vectors import flatten_list_column, combine_chunks, to_matrix
from celltide.llm.code_search import CodeSearch
from celltide.llm.corpus import stored
from celltide.llm.hamming_index import ItqEncoder, MultiIndexLayout, codes_to_arrow
from celltide.llm.ragged import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
)
from celltide.operators.ordering import top_k_per_group
from celltide.runtime import create_small_dataframe, get_task_count

_RESULT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class IndexSettings:
    """Index configuration: code length, training sample size, and cell and block sizes.

    A query's Hamming radius extends ``margin`` standard deviations beyond its k-th nearest code. A
    larger margin improves recall at the cost of more probing.
    """

    bits: int = 256
    margin: float = 2.5
    sample_rows: int = 10_000
    cell_rows: int = 32_768
    block_rows: int = 4_096


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
    touched: Accumulator[int] | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``, and a query never matches its own id. The score
    is the Euclidean distance in double precision, with ties broken by the smaller id. A separate
    index is built per vector dimension and searched by the queries of that dimension. ``touched``
    counts the postings scanned while probing.

    Rows are ignored if their id is null, or if their vector is null, all zeros or contains a null
    or non-finite value. A duplicate id is reported once, using its nearest vector.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(
        queries
    ).toDF("query_id", "embedding")
    dim_col = F.size("embedding").alias("length")
    dim_counts = (
        vectors.groupBy(dim_col)
        .count()
        .join(queries.select(dim_col), "length", "left_semi")
    )
    results = create_small_dataframe(vectors.sparkSession, [], _RESULT_SCHEMA)
    for dim, count in dim_counts.collect():
        dim_vectors, dim_queries = (
            df.filter(F.size("embedding") == dim) for df in (vectors, queries)
        )
        layout = MultiIndexLayout.for_rows(count, settings.bits, settings.cell_rows)
        search = CodeSearch(layout, settings.cell_rows, k, settings.margin, touched)
        encoder = _fit_coder(dim_vectors, count, settings)
        encoded_queries = _with_codes(dim_queries, encoder).withColumn(
            "query", F.monotonically_increasing_id()
        )
        candidates = search.candidates(
            _build_code_index(dim_vectors, encoder, k),
            stored(encoded_queries, "queries"),
        )
        num_blocks = math.ceil(count / settings.block_rows)
        results = results.union(
            _rerank(
                dim_vectors,
                _build_rerank_requests(candidates, search, num_blocks),
                num_blocks,
                k,
            )
        )
    deduplicated = results.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_k_per_group(deduplicated, ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _fit_coder(vectors: DataFrame, count: int, settings: IndexSettings) -> ItqEncoder:
    max_rows = settings.sample_rows
    downsampled = vectors.filter(F.pmod(F.xxhash64("vec_id"), count) < 2 * max_rows)
    sample = (
        downsampled.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(max_rows).toArrow()
    )
    # Sampling is by id hash, so the sample can be empty if the table has few distinct ids.
    sample = sample if len(sample) else vectors.limit(max_rows).toArrow()
    return ItqEncoder.fit(to_matrix(sample["embedding"]), settings.bits)


def _with_arrow_column(
    df: DataFrame,
    name: str,
    data_type: str,
    compute: Callable[[pa.RecordBatch], pa.Array],
) -> DataFrame:
    def add_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.append_column(name, compute(batch)) for batch in batches)

    return df.mapInArrow(add_column, StructType([*df.schema]).add(name, data_type))


def _with_codes(df: DataFrame, encoder: ItqEncoder) -> DataFrame:
    return _with_arrow_column(
        df,
        "code",
        "binary",
        lambda batch: codes_to_arrow(encoder.encode(to_matrix(batch["embedding"]))),
    )


def _build_code_index(vectors: DataFrame, encoder: ItqEncoder, k: int) -> DataFrame:
    """Return ``vec_id`` and ``code``, capping identical vectors at the ``k + 1`` that can rank."""
    encoded = _with_codes(
        vectors.withColumn("digest", F.xxhash64("embedding")), encoder
    )
    distinct = encoded.drop("embedding").distinct()
    capped = top_k_per_group(distinct, ["digest", "code"], ["vec_id"], k + 1)
    return stored(capped.select("vec_id", "code"), "codes")


def _hash_to_blocks(ids: np.ndarray, num_blocks: int) -> np.ndarray:
    return (mix64(ids.view(np.uint64)) % np.uint64(num_blocks)).astype(np.int64)


def _build_rerank_requests(
    candidates: DataFrame, search: CodeSearch, num_blocks: int
) -> DataFrame:
    """Group the distinct candidate ``ids`` within each query's final radius by their ``block``.

    Lists are merged within bounded batches, so a query may have several requests for one block.
    """

    def merge_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, ids = flatten_list_column(batch["ids"])
            radii = search.radius(batch["kth"].to_numpy())
            queries = batch["query"].to_numpy()
            in_radius = batch["distances"].flatten().to_numpy() <= radii[row_indices]
            first_rows = np.searchsorted(queries, queries)[row_indices[in_radius]]
            ids = ids[in_radius]
            keyed = pa.table(
                {
                    "key": first_rows * num_blocks + _hash_to_blocks(ids, num_blocks),
                    "id": ids,
                }
            )
            merged = keyed.group_by("key", use_threads=False).aggregate(
                [("id", "distinct")]
            )
            first_rows, block_ids = np.divmod(merged["key"].to_numpy(), num_blocks)
            query_rows = batch.select(["query_id", "embedding"]).take(first_rows)
            candidate_ids = combine_chunks(merged["id_distinct"])
            yield query_rows.append_column("block", block_ids).append_column(
                "ids", candidate_ids
            )

    schema = candidates.select(
        "query_id", "embedding", F.col("query").alias("block"), "ids"
    ).schema
    partitioned = candidates.repartition(
        get_task_count(candidates.sparkSession), "query"
    )
    return partitioned.sortWithinPartitions("query").mapInArrow(
        merge_candidates, schema
    )


def _rerank(
    vectors: DataFrame, requests: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    """Rerank by exact distance. Each task holds one block at a time and streams its requests."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_request), group in itertools.groupby(
            _split_batches_by_key(batches), itemgetter(0)
        ):
            if not is_request:
                block = pa.Table.from_batches(batch for _, batch in group).sort_by(
                    "vec_id"
                )
                ids, embeddings = block["vec_id"].to_numpy(), to_matrix(
                    block["embedding"]
                )
            else:
                yield from (
                    _top_k_in_block(ids, embeddings, batch, k) for _, batch in group
                )

    vectors_with_block = _with_arrow_column(
        vectors,
        "block",
        "long",
        lambda batch: _hash_to_blocks(batch["vec_id"].to_numpy(), num_blocks),
    )
    combined = vectors_with_block.unionByName(requests, allowMissingColumns=True)
    combined = combined.withColumn("asks", F.col("vec_id").isNull().cast("int"))
    partitioned = combined.repartition(get_task_count(vectors.sparkSession), "block")
    return partitioned.sortWithinPartitions("block", "asks").mapInArrow(
        score_partition, _RESULT_SCHEMA
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split batches wherever the ``(block, asks)`` key changes and yield ``(key, slice)`` pairs."""
    for batch in batches:
        keys = 2 * batch["block"].to_numpy() + batch["asks"].to_numpy()
        boundaries = [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
        for start, end in itertools.pairwise(boundaries):
            yield divmod(keys[start], 2), batch.slice(start, end - start)


def _top_k_in_block(
    ids: np.ndarray, embeddings: np.ndarray, requests: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return the ``k`` nearest candidates for each request."""
    request_rows = zip(
        requests["query_id"].to_numpy(),
        to_matrix(requests["embedding"]),
        requests["ids"],
    )
    results = []
    for query_id, query_vector, id_list in request_rows:
        candidate_ids = np.sort(id_list.values)
        starts = np.searchsorted(ids, candidate_ids)
        counts = np.searchsorted(ids, candidate_ids, side="right") - starts
        scores = np.sqrt(
            np.square(embeddings[concat_ranges(starts, counts)] - query_vector).sum(
                axis=1
            )
        )
        scores = reduce_segments(np.minimum, scores, lengths_to_offsets(counts))
        top_k = np.argsort(scores, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
        )
    return pa.record_batch(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )
