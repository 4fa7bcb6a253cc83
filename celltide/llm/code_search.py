"""Distributed nearest-neighbour search over a table of binary codes, using multi-index hashing.

Each code has one posting per substring. The postings are partitioned into bounded *cells* once and
cached; each round shuffles only the probes, and searches a few bits deeper. A query's Hamming
radius shrinks as nearer codes are found, and its search ends once the pigeonhole principle
guarantees that every code within that radius has been seen.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.llm.corpus import stored
from celltide.llm.hamming_index import CellIndex, MultiIndexLayout, codes_from_arrow
from celltide.llm.ragged import as_lists, lengths_to_offsets
from celltide.operators.ordering import top_k_per_group
from celltide.operators.shaping import broadcast_if_small
from celltide.runtime import cached, create_small_dataframe, get_task_count

_POSTING_SCHEMA = "cell BIGINT, vec_id BIGINT, code BINARY"
_PROBE_SCHEMA = "cell BIGINT, query BIGINT, query_id BIGINT, code BINARY, done INT, radius INT, depth INT"
_CANDIDATE_SCHEMA = "query BIGINT, ids ARRAY<BIGINT>, distances ARRAY<INT>"
_CELLS_PER_TASK = 16


@dataclass(frozen=True)
class CodeSearch:
    """Search for all codes up to ``margin`` standard deviations beyond a query's k-th neighbour.

    ``touched`` is an optional accumulator that counts the postings scanned by probes.
    """

    substrings: MultiIndexLayout
    cell_rows: int
    k: int
    margin: float
    touched: Accumulator[int] | None = None

    def radius(self, kth_distance: np.ndarray) -> np.ndarray:
        """Return the search radius, modelling Hamming distance as a binomial over the bits."""
        bits = self.substrings.bits
        stddev = np.sqrt(
            (1 + kth_distance) * (1 - np.minimum(kth_distance / bits, 0.5))
        )
        return np.minimum(kth_distance + np.ceil(self.margin * stddev), bits).astype(
            np.int32
        )

    def candidates(self, codes: DataFrame, queries: DataFrame) -> DataFrame:
        """Find candidate neighbours of ``queries`` in ``codes`` (``vec_id``, ``code``).

        Both inputs should be materialized. Each query has a numeric key ``query``, a ``code``, and
        a ``query_id`` that is excluded from its results. Output rows hold the query, its ``kth``
        distance, and arrays of ``ids`` and ``distances``. Together they cover every id within the
        radius, but may include duplicates and a few ids beyond it.
        """
        postings = codes.mapInArrow(self._post, _POSTING_SCHEMA)
        num_parts = F.ceil(F.count("*") / (2 * self.cell_rows)).alias("parts")
        skewed_cells = stored(
            postings.groupBy("cell").agg(num_parts).filter("parts > 1"), "crowded"
        )
        skewed_cells = broadcast_if_small(skewed_cells, self.substrings.cells, 32)
        num_partitions = max(
            get_task_count(codes.sparkSession), self.substrings.cells // _CELLS_PER_TASK
        )

        def repartition_with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            """Salt skewed cells: a posting goes to one part, and a probe is replicated to all."""
            with_parts = df.join(skewed_cells, "cell", "left").fillna(1, ["parts"])
            salted = with_parts.select(*df.columns, F.expr(salt_expr).alias("part"))
            return salted.repartition(num_partitions, "cell", "part")

        candidates = create_small_dataframe(codes.sparkSession, [], _CANDIDATE_SCHEMA)
        queries_with_kth = queries.withColumn("kth", F.lit(self.substrings.bits))
        depths = itertools.chain([-1], (3**power for power in itertools.count()))
        with cached(
            repartition_with_salt(postings, "pmod(xxhash64(vec_id), parts)")
        ) as index:
            # Spark only knows the partitioning of a cache once it has been materialized.
            index.count()
            for prev_depth, depth in itertools.pairwise(depths):
                round_queries = queries_with_kth.withColumns(
                    {"done": F.lit(prev_depth), "depth": F.lit(depth)}
                )
                probes = stored(
                    round_queries.mapInArrow(self._address, _PROBE_SCHEMA), "probes"
                )
                if probes.isEmpty():
                    break
                probes = repartition_with_salt(
                    probes, "explode(sequence(0L, parts - 1))"
                )
                cogrouped = index.groupBy("cell", "part").cogroup(
                    probes.groupBy("cell", "part")
                )
                matches = cogrouped.applyInArrow(
                    lambda left, right: self._answer(left, right), _CANDIDATE_SCHEMA
                )
                candidates = candidates.union(stored(matches, "candidates"))
                queries_with_kth = self._with_kth_distance(queries, candidates)
        return candidates.join(queries_with_kth, "query")

    def _post(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cells in self.substrings.cells_of(codes_from_arrow(batch["code"])).T:
                yield batch.add_column(0, "cell", pa.array(cells))

    def _address(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-cell probes for queries whose radius needs more depth than earlier rounds."""
        for batch in batches:
            radii = self.radius(batch["kth"].to_numpy())
            codes = codes_from_arrow(batch["code"])
            depths = np.minimum(
                self.substrings.depth_for(radii), batch["depth"].to_numpy()
            )
            probes = batch.select(["query", "query_id", "code", "done"])
            probes = probes.append_column("radius", radii).append_column(
                "depth", depths
            )
            for row in np.flatnonzero(depths > batch["done"].to_numpy()):
                cells = self.substrings.cells_near(codes[row], depths[row])
                yield probes.take(np.full(len(cells), row)).add_column(
                    0, "cell", pa.array(cells)
                )

    def _answer(self, postings: pa.Table, probes: pa.Table) -> pa.Table:
        """Return each probe's query with the scanned ids within its radius, nearest first."""
        empty_hits = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, np.int32),
        )
        probe_rows, ids, distances = map(
            np.concatenate, zip(empty_hits, *self._hits(postings, probes))
        )
        matched_probes, counts = np.unique(probe_rows, return_counts=True)
        list_columns = [
            as_lists(values, lengths_to_offsets(counts)) for values in (ids, distances)
        ]
        return pa.table(
            [probes["query"].take(matched_probes), *list_columns],
            ["query", "ids", "distances"],
        )

    def _hits(
        self, postings: pa.Table, probes: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of hits as flat arrays of probe row, id and minimum distance per id."""
        if not len(postings) or not len(probes):
            return
        ids, id_indices = np.unique(postings["vec_id"].to_numpy(), return_inverse=True)
        cell_index = CellIndex(
            self.substrings,
            postings["cell"][0].as_py(),
            codes_from_arrow(postings["code"]),
        )
        query_ids, radii, prev_depths, depths = (
            probes[name].to_numpy() for name in ("query_id", "radius", "done", "depth")
        )
        for probe_rows, posting_rows, distances in cell_index.probe(
            codes_from_arrow(probes["code"]), prev_depths, depths
        ):
            if self.touched is not None:
                self.touched.add(len(posting_rows))
            hits = np.flatnonzero(distances <= radii[probe_rows])
            hits = hits[
                ids[id_indices[posting_rows[hits]]] != query_ids[probe_rows[hits]]
            ]
            hits = hits[np.lexsort((distances[hits], probe_rows[hits]))]
            pair_keys = probe_rows[hits] * len(ids) + id_indices[posting_rows[hits]]
            hits = hits[np.sort(np.unique(pair_keys, return_index=True)[1])]
            hits = hits[self._within_own_radius(probe_rows[hits], distances[hits])]
            yield probe_rows[hits], ids[id_indices[posting_rows[hits]]], distances[hits]

    def _within_own_radius(
        self, probe_rows: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the sorted hits within the radius set by their probe's k-th hit."""
        _, starts, counts = np.unique(probe_rows, return_index=True, return_counts=True)
        kth_distances = distances[starts + np.minimum(counts, self.k) - 1]
        return distances <= np.repeat(self.radius(kth_distances), counts)

    def _with_kth_distance(
        self, queries: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        first_k_hits = F.inline(F.slice(F.arrays_zip("ids", "distances"), 1, self.k))
        by_id = candidates.select("query", first_k_hits).groupBy("query", "ids")
        deduplicated = by_id.agg(F.min("distances").alias("kth"))
        nearest = top_k_per_group(deduplicated, ["query"], ["kth"], self.k)
        kth_distances = nearest.filter(F.col("place") == self.k).select("query", "kth")
        return queries.join(kth_distances, "query", "left").fillna(
            self.substrings.bits, ["kth"]
        )
