"""Compare top-k scoring, co-occurrence, nearest neighbours and random walks with brute force."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from celltide.operators import shaping
from celltide.operators.cooccurrence import find_cooccurring_items
from celltide.operators.neighbours import find_nearest_users
from celltide.operators.walk import compute_random_walk_scores
from tests.samples import make_df, sorted_tuples

PAIR_SCHEMA = "user_id BIGINT, item_id BIGINT"


def make_factors_df(spark, id_col, vectors):
    rows = [
        (vector_id, list(map(float, vector))) for vector_id, vector in vectors.items()
    ]
    return make_df(spark, rows, f"{id_col} BIGINT, features ARRAY<DOUBLE>").repartition(
        3
    )


def make_tied_vectors(rng, count, first_id):
    """Generate vectors with widely varying norms. A third are duplicates and one is all zeros."""
    matrix = rng.normal(size=(count, 5)) * rng.lognormal(0, 1.5, (count, 1))
    matrix[::3] = matrix[rng.integers(4, size=len(matrix[::3]))]
    matrix[1] = 0
    return dict(zip((rng.permutation(count) + first_id).tolist(), matrix))


def brute_force_top_k(user_factors, item_factors, k, seen_pairs):
    rows = []
    for user, user_vector in user_factors.items():
        scores = [
            (-sum(user_vector * item_vector), item)
            for item, item_vector in item_factors.items()
            if (user, item) not in seen_pairs
        ]
        rows += [
            (user, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(rows)


@pytest.fixture(scope="module")
def likes():
    """Return skewed (user, item) pairs with many heavy users, one hot item and a long tail."""
    rng = random.Random(2)
    pairs = {
        (user, item)
        for user in range(70)
        for item in range(60)
        if rng.random() < 0.3 + user / 200
    }
    pairs |= {(0, item) for item in range(60, 110)} | {
        (user, 5) for user in range(70, 200)
    }
    pairs |= {(rng.randrange(70, 220), rng.randrange(130)) for _ in range(250)}
    return sorted(pairs | {(2**40, -(2**40))})


def group_pairs(pairs):
    groups = defaultdict(set)
    for key, member in pairs:
        groups[key].add(member)
    return groups


@pytest.mark.parametrize(
    ("long_list", "counts_per_task"), [(2000, 10**6), (45, 10**6), (8, 150)]
)
def test_cooccurrence_is_exact_regardless_of_partitioning(
    spark, likes, long_list, counts_per_task
):
    assert_also_rated_is_exact(spark, likes, long_list, counts_per_task)


def test_cooccurrence_is_exact_with_more_heavy_users_than_mask_bits(spark):
    samples = np.random.default_rng(5).random((100, 80))
    assert_also_rated_is_exact(
        spark, list(map(tuple, np.argwhere(samples < 0.4).tolist())), 10, 5_000
    )


def assert_also_rated_is_exact(spark, likes, heavy_user_threshold, counts_per_task):
    users_by_item = group_pairs((item, user) for user, item in likes)
    expected = []
    for item, users in users_by_item.items():
        overlaps = sorted(
            (-len(users & other_users), other)
            for other, other_users in users_by_item.items()
            if other != item
        )
        for rank, (neg_count, other) in enumerate(overlaps[:10], 1):
            if neg_count:
                cosine = -neg_count / math.sqrt(len(users) * len(users_by_item[other]))
                expected.append((item, rank, other, -neg_count, cosine))
    actual = find_cooccurring_items(
        make_df(spark, likes, PAIR_SCHEMA), 10, heavy_user_threshold, counts_per_task
    )
    assert sorted_tuples(actual) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_random_walk_scores_match_for_broadcast_and_salted_joins(
    spark, likes, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(shaping, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items_by_user = group_pairs(likes)
    users_by_item = group_pairs((item, user) for user, item in likes)
    item_scores = dict.fromkeys(users_by_item, 1 / len(users_by_item))
    for _ in range(3):
        user_scores = {
            user: sum(item_scores[i] / len(users_by_item[i]) for i in items)
            for user, items in items_by_user.items()
        }
        item_scores = {
            item: 0.15 / len(users_by_item)
            + 0.85 * sum(user_scores[user] / len(items_by_user[user]) for user in users)
            for item, users in users_by_item.items()
        }
    actual = sorted_tuples(
        compute_random_walk_scores(
            make_df(spark, likes, PAIR_SCHEMA), steps=3, links_per_task=16
        )
    )
    assert actual == [
        (i, len(users_by_item[i]), pytest.approx(item_scores[i], rel=1e-12))
        for i in sorted(item_scores)
    ]


def validate_and_compute_recall(actual, vectors, k=5):
    """Validate the neighbour lists and return recall@k. Ties with the true k-th nearest are hits."""
    ids = [user for user, vector in vectors.items() if np.any(vector)]
    unit_vectors = np.array(
        [vectors[user] / np.linalg.norm(vectors[user]) for user in ids]
    )
    index_by_user, k = {user: row for row, user in enumerate(ids)}, min(k, len(ids) - 1)
    neighbours_by_user = group_pairs(
        (user, (rank, -cosine, other)) for user, rank, other, cosine in actual
    )
    assert set(neighbours_by_user) == set(ids)
    hits = 0
    for user, entries in neighbours_by_user.items():
        ranks, neg_scores, neighbours = zip(*sorted(entries))
        assert ranks == tuple(range(1, k + 1))
        assert sorted(zip(neg_scores, neighbours)) == list(zip(neg_scores, neighbours))
        assert len(set(neighbours) - {user}) == k
        cosines = unit_vectors @ unit_vectors[index_by_user[user]]
        assert np.allclose(
            np.negative(neg_scores),
            cosines[[index_by_user[other] for other in neighbours]],
            atol=1e-12,
        )
        hits += sum(
            -neg_score >= np.partition(cosines, -k - 1)[-k - 1] - 1e-6
            for neg_score in neg_scores
        )
    return hits / len(actual)


def test_nearest_users_have_high_recall_on_unclustered_and_duplicate_vectors(spark):
    matrix = np.random.default_rng(3).normal(size=(18_000, 8))
    matrix[::3], matrix[1] = matrix[0], 0
    vectors = dict(enumerate(matrix))
    actual = sorted_tuples(
        find_nearest_users(make_factors_df(spark, "user_id", vectors))
    )
    assert validate_and_compute_recall(actual, vectors) > 0.95


@pytest.mark.parametrize("count", [3, 40])
def test_nearest_users_are_exact_for_small_inputs(spark, count):
    vectors = {
        user: np.array([user % 7 + 1.0, 2.0, -user % 3]) for user in range(count)
    }
    actual = sorted_tuples(
        find_nearest_users(make_factors_df(spark, "user_id", vectors))
    )
    assert validate_and_compute_recall(actual, vectors) == 1
