"""Test training against the least squares equations, and recommenders against later events."""

import glob
from collections import defaultdict
from time import monotonic

import numpy as np
import pytest
from pyspark.errors import PySparkException

from celltide.jobs.behavior import recommend_from_external_store
from celltide.plans import behavior
from celltide.sources.dataset import Dataset
from celltide.sources.jdbc import get_recommendation_target
from celltide.sources.puts import Put
from tests.samples import timestamp_at, sorted_tuples

RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating INT"


def load_rating_history(spark, folder):
    return sorted_tuples(Dataset(spark, folder).table("rating_history"))


def usable(spark, folder, table_name):
    rows = Dataset(spark, folder).table(table_name).collect()
    vectors = {entity_id: np.array(vector, dtype=float) for entity_id, vector in rows}
    return {
        key: vector
        for key, vector in vectors.items()
        if len(vector) == 8 and np.isfinite(vector).all()
    }


def solve_factors(ratings, fixed_factors):
    """Run one ALS half-step: solve for each rating's first ID with the second ID's factors fixed."""
    factor_matrix = np.array(list(fixed_factors.values()))
    rows_by_id = defaultdict(list)
    for entity_id, fixed_id, rating, *_ in ratings:
        rows_by_id[entity_id].append((fixed_factors[fixed_id], rating))
    factors = {}
    for entity_id, rows in rows_by_id.items():
        rhs_terms = [
            (1 + 0.01 * rating) * vector for vector, rating in rows if rating > 0
        ]
        lhs = factor_matrix.T @ factor_matrix + 0.01 * len(rhs_terms) * np.eye(
            factor_matrix.shape[1]
        )
        lhs += sum(
            0.01 * abs(rating) * np.outer(vector, vector) for vector, rating in rows
        )
        factors[entity_id] = (
            np.linalg.solve(lhs, sum(rhs_terms))
            if rhs_terms
            else np.zeros(factor_matrix.shape[1])
        )
    return factors


def vectors_by_id(rows):
    vectors = defaultdict(list)
    for entity_id, *_, factor in rows:
        vectors[entity_id].append(factor)
    return {entity_id: np.array(vector) for entity_id, vector in vectors.items()}


def split_user_item_factors(factor_rows):
    return [
        vectors_by_id(row[1:] for row in factor_rows if row[0] == side)
        for side in ("user", "item")
    ]


def assert_same_vectors(actual, expected, **tolerance):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), **tolerance
    )


def test_training_from_store_client_reads_each_row_once(spark, root):
    def make_event_cells(index):
        fields = {"Uid": f"U{index % 3}", "Aid": f"D{index % 5}", "behavior": "x"}
        return [
            *((f"INFO:{name}", text) for name, text in fields.items()),
            ("LATER:behavior", "1"),
        ]

    rows = {str(index): make_event_cells(index) for index in range(120)}

    class FakeClient:
        def regions(self, tablename):
            return ["5", "11", "5", "110"]

        def scan(self, tablename, start, stop, qualifiers):
            if tablename == "broken" and start == "5":
                raise ConnectionError("region offline")
            keys_in_range = (
                key
                for key in rows
                if (start or "") <= key and (stop is None or key < stop)
            )
            return [Put(tablename, key, rows[key]) for key in keys_in_range]

        def close(self):
            """No-op: there are no resources to release."""

    target = get_recommendation_target(spark, "scanned")
    result_df = recommend_from_external_store(spark, FakeClient, "site", root, target)
    assert sorted_tuples(result_df, "Uid", "ratings") == [
        (f"U000000{user}", 40) for user in range(3)
    ]
    with pytest.raises(PySparkException, match="region offline"):
        recommend_from_external_store(spark, FakeClient, "broken", root, target)
    assert sorted_tuples(target.read()) == sorted_tuples(result_df, "Uid", "results")


def get_shuffle_columns(plan):
    node_columns = [plan.schema().fieldNames()] if plan.nodeName() == "Exchange" else []
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return node_columns + [
        columns for child in children for columns in get_shuffle_columns(child)
    ]
