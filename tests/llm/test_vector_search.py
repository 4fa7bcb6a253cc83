import itertools
import math

import numpy as np
import pytest

from celltide.llm import queries
from celltide.llm.hamming_index import ItqEncoder, CellIndex, MultiIndexLayout
from celltide.llm.vector_search import IndexSettings, find_nearest_neighbours
from celltide.runtime import create_small_dataframe


def make_vectors_df(spark, rows):
    return create_small_dataframe(
        spark,
        [(*row, 0) for row in rows],
        "vec_id BIGINT, embedding ARRAY<FLOAT>, shard INT",
    )


def compute_recall(results, points, query_ids):
    hits = 0
    for query_id in query_ids:
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        neighbours = sorted(
            (row.rank, row.score, row.vec_id)
            for row in results
            if row.query_id == query_id
        )
        assert [row[0] for row in neighbours] == list(
            range(1, 11)
        ) and neighbours == sorted(neighbours, key=lambda r: r[1:])
        assert [row[1] for row in neighbours] == pytest.approx(
            distances[[row[2] for row in neighbours]], rel=1e-12
        )
        hits += len(
            {row[2] for row in neighbours} & set(np.argsort(distances)[1:11].tolist())
        )
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("cell_rows", [3_000, 500])
def test_probe_finds_all_codes_within_hamming_radius(cell_rows):
    points = np.random.default_rng(0).normal(size=(3_000, 24))
    codes = ItqEncoder.fit(points, 128).encode(points)
    layout = MultiIndexLayout.for_rows(len(codes), 128, cell_rows)
    cell_assignments = layout.cells_of(codes)
    members = [
        np.flatnonzero((cell_assignments == cell_id).any(axis=1))
        for cell_id in range(layout.cells)
    ]
    cells = [
        CellIndex(layout, cell_id, codes[rows]) for cell_id, rows in enumerate(members)
    ]
    for code, radius in itertools.product(codes[:4], (0, 10, 11, 31, 45, 128)):
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        depth = layout.depth_for(radius)
        matches = set()
        depth_ranges = [(-1, 0), (0, depth)]
        for cell_id, depth_range in itertools.product(
            layout.cells_near(code, depth), depth_ranges
        ):
            [(_, rows, probe_distances)] = cells[cell_id].probe(
                code[None], *np.array(depth_range)[:, None]
            )
            assert (
                probe_distances.tolist() == distances[members[cell_id][rows]].tolist()
            )
            matches.update(members[cell_id][rows[probe_distances <= radius]].tolist())
        assert sorted(matches) == np.flatnonzero(distances <= radius).tolist()


def test_multi_query_probe_of_skewed_cell_yields_bounded_batches():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**64, (4_000, 2), dtype=np.uint64)
    codes[::3] = codes[0]
    layout = MultiIndexLayout.for_rows(len(codes), 128, len(codes))
    query_codes = codes[:300]
    depths = rng.integers(0, 5, len(query_codes))
    batches = list(
        CellIndex(layout, 0, codes).probe(query_codes, depths // 2 - 1, depths)
    )
    assert len(batches) > 4 and max(len(rows) for _, rows, _ in batches) < 2**15
    query_indices, rows, distances = map(np.concatenate, zip(*batches))
    substring_distances = np.bitwise_count(
        layout.values(query_codes, 0)[:, None] ^ layout.values(codes, 0)
    )
    expected_mask = (substring_distances >= depths[:, None] // 2) & (
        substring_distances <= depths[:, None]
    )
    assert sorted(zip(query_indices, rows)) == sorted(zip(*np.nonzero(expected_mask)))
    assert (
        distances
        == np.bitwise_count(query_codes[query_indices] ^ codes[rows]).sum(axis=1)
    ).all()


def test_recall_across_cells_and_blocks_with_skewed_data(spark):
    points = np.random.default_rng(1).normal(size=(12_000, 64)).astype(np.float32)
    points[::3] = points[0] + 0.001 * points[::3]
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    settings = IndexSettings(cell_rows=1_500, block_rows=500)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 30"), settings=settings
    )
    assert compute_recall(result_df.collect(), points.astype(float), range(30)) >= 0.9


def test_scanned_fraction_decreases_as_clustered_table_grows(spark):
    scanned_fractions = []
    for num_vectors in (2_000, 32_000):
        rng = np.random.default_rng(2)
        centres = rng.normal(size=(num_vectors // 100, 64))
        points = (
            np.tile(centres, (100, 1)) + rng.normal(0, 0.2, (num_vectors, 64))
        ).astype("f4")
        vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
        scanned_count = spark.sparkContext.accumulator(0)
        results = find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id < 20"), touched=scanned_count
        ).collect()
        assert compute_recall(results, points.astype(float), range(20)) >= 0.9
        scanned_fractions.append(scanned_count.value / (20 * num_vectors))
    assert scanned_fractions[1] < scanned_fractions[0] / 16


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows_2d = [
        (0, [1.0, 0.0]),
        (9, [1.0, 3.0]),
        (8, [1.0, 3.0]),
        (8, [1.0, 3.0]),
        (None, [1.0, 0.0]),
    ]
    rows_3d = [(20, [1.0, 1.0, 3.0]), *((-n, [1.0, 1.0, 1.0]) for n in range(1, 500))]
    vectors_df = make_vectors_df(
        spark, [*rows_2d, *rows_3d, *enumerate(invalid_vectors, 21)]
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (0, -499) OR vec_id >= 20"), k=3
    )
    assert sorted(map(tuple, result_df.collect())) == [
        *((-499, rank, rank - 499, 0.0) for rank in (1, 2, 3)),
        *((0, 1, 8, 3.0), (0, 2, 9, 3.0)),
        *((20, rank, rank - 500, 2.0) for rank in (1, 2, 3)),
    ]
    assert find_nearest_neighbours(make_vectors_df(spark, []), vectors_df).count() == 0
    assert find_nearest_neighbours(vectors_df, make_vectors_df(spark, [])).count() == 0


def test_recall_on_embeddings_dataset(spark, datasets):
    dataset_dir = str(datasets / "sf0.1")
    points = np.array(
        [
            row.embedding
            for row in sorted(queries.table(spark, dataset_dir, "embeddings").collect())
        ]
    )
    results = queries.embedding_neighbours(spark, dataset_dir).collect()
    assert compute_recall(results, points, range(0, len(points), 100)) >= 0.95
