import numpy as np
import pyarrow as pa
import pytest

from celltide.llm import queries, sql
from celltide.llm.bitmap_tile import BitmapTile
from celltide.llm.jaccard_join import (
    DEFAULT_SIMILARITY,
    find_similar_groups,
    find_similar_pairs,
)
from celltide.llm.ragged import lengths_to_offsets
from celltide.llm.shingles import Similarity, compute_shingle_sets
from celltide.operators import shaping
from celltide.runtime import temporary_settings
from tests.llm.brute_force import find_connected_components, linked_pairs
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_near_duplicate_texts,
    make_templated_texts,
    random_words,
    run_sql,
    shingles,
)


class CountingTile(BitmapTile):
    intersections = 0

    def overlaps(self, row, candidates):
        self.intersections += len(candidates)
        return super().overlaps(row, candidates)


def make_tile(texts: list[str]) -> CountingTile:
    sets = compute_shingle_sets(pa.array(texts), 5)
    return CountingTile(
        np.concatenate(sets),
        lengths_to_offsets([*map(len, sets)]),
        len(sets),
        DEFAULT_SIMILARITY,
    )


def test_bit_counts_give_tight_upper_bound_on_overlap():
    texts = make_near_duplicate_texts(1, 12, 10)
    tile = make_tile(texts)
    sets = [*map(shingles, texts)]
    all_indices = np.arange(len(texts))
    for row, shingle_set in enumerate(sets):
        exact_overlaps = tile.overlaps(row, all_indices)
        assert exact_overlaps.tolist() == [len(shingle_set & other) for other in sets]
        assert (tile.overlap_bounds(row, all_indices) >= exact_overlaps).all()
    tile.intersections = 0
    num_edges = sum(len(neighbors) for _, neighbors, _ in tile.links())
    assert (
        num_edges == len(linked_pairs(texts, 80))
        and tile.intersections < 1.2 * num_edges
    )


def test_clustering_needs_about_one_intersection_per_document():
    texts = make_templated_texts(2000)
    tile = make_tile(texts)
    assert tile.merge(np.arange(len(texts))).tolist() == find_connected_components(
        texts, 80
    )
    assert tile.intersections < 2 * len(texts)


@pytest.mark.parametrize(("percent", "block_sets"), [(80, 512), (60, 6)])
def test_groups_match_brute_force(spark, percent, block_sets):
    texts = make_near_duplicate_texts(2, 30, 40) + make_templated_texts(150)
    groups = find_similar_groups(
        make_documents_df(spark, texts), Similarity(percent), block_sets
    )
    actual = sorted(groups.collect())
    assert [row.component_id for row in actual] == find_connected_components(
        texts, percent
    )
    assert [row.n_shingles for row in actual] == [len(shingles(text)) for text in texts]


def test_groups_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(shaping, "MAX_BROADCAST_BYTES", -1)
    texts = make_near_duplicate_texts(4, 15, 30)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = sorted(find_similar_groups(make_documents_df(spark, texts)).collect())
    assert [row.component_id for row in actual] == find_connected_components(texts, 80)


def test_pairs_include_all_matches_between_distinct_shingle_sets(spark):
    texts = list(
        {
            frozenset(shingles(text)): text
            for text in make_near_duplicate_texts(3, 20, 30)
        }.values()
    )
    expected = linked_pairs(texts, 80) | {
        (0, len(texts)): 1.0,
        (0, len(texts) + 1): 1.0,
    }
    actual = find_similar_pairs(
        make_documents_df(spark, [*texts, texts[0], texts[0].upper()]), block_sets=5
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        (*ids, j) for ids, j in expected.items()
    )


def test_groups_handle_edge_cases_and_threshold_boundary(spark):
    words = random_words(1, 104)
    unrelated = " ".join(random_words(2, 50))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (10, " ".join(words)),
            (11, " ".join(words[:84])),
            (12, " ".join(words[21:])),
        ),
        *(
            (None, unrelated),
            (20, unrelated),
            (20, unrelated),
            (21, unrelated),
            (21, "ONE"),
            (22, "long " * 5),
        ),
    ]
    ids, texts = zip(*rows)
    actual = find_similar_groups(make_documents_df(spark, texts, ids)).collect()
    component_by_id = {5: 4, 11: 10, 20: 3, 21: 3, 22: 7}
    expected = [
        (id_, len(shingles(text)), component_by_id.get(id_, id_)) for id_, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert find_similar_groups(make_documents_df(spark, [])).count() == 0
