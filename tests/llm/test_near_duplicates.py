import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from celltide.llm import jaccard_join, near_duplicates, queries, sql, tiling
from celltide.llm.components import connected_components
from celltide.llm.minhash import MinHashLsh
from celltide.llm.near_duplicates import find_near_duplicate_groups
from celltide.llm.shingles import compute_shingle_sets
from celltide.runtime import create_small_dataframe
from tests.comparison import describe_difference
from tests.llm.brute_force import find_connected_components
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_templated_texts,
    random_words,
    run_sql,
    shingles,
)


def brute_force_clusters(texts):
    sets, components = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (n, len(sets[n]), component, n == component)
        for n, component in enumerate(components)
    ]


def make_edge_case_texts():
    """Build near-threshold duplicates, a chain of overlapping texts, and pairs sharing a long passage."""
    rng = random.Random(2)
    base = random_words(1, 200)
    passage = random_words(2, 120)
    chain = random_words(3, 300)
    texts = [chain[start : start + 100] for start in range(0, 200, 10)]
    for i in range(80):
        edit_positions = set(rng.sample(range(200), rng.randint(0, 9)))
        texts.append(
            [
                f"x{i}" if pos in edit_positions else word
                for pos, word in enumerate(base)
            ]
        )
    for i in range(40):
        doc_words = passage + random_words(100 + i, rng.randint(15, 90))
        texts += [doc_words, doc_words[:-3]]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_minhash_signatures_estimate_jaccard_similarity():
    for size in (12, 60, 2_000):
        word_lists = [random_words(seed, size + size // 4) for seed in range(40)]
        texts = [
            " ".join(part)
            for words in word_lists
            for part in (words[:size], words[size // 4 :])
        ]
        signatures = np.array(
            [
                MinHashLsh().signature(shingle_set)
                for shingle_set in compute_shingle_sets(pa.array(texts), 5)
            ]
        )
        left, right = map(shingles, texts[:2])
        estimated_jaccard = (signatures[::2] == signatures[1::2]).mean()
        assert estimated_jaccard == pytest.approx(
            len(left & right) / len(left | right), abs=0.02
        )


@pytest.mark.parametrize("banding", [MinHashLsh(), MinHashLsh(bands=6, rows=1)])
def test_groups_match_brute_force(spark, banding):
    """Single-row LSH bands produce buckets so large that most matching pairs do not include a hub."""
    texts = make_edge_case_texts()
    actual = find_near_duplicate_groups(
        make_documents_df(spark, texts), banding=banding
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_clusters(texts)


def test_handles_edge_case_rows_and_exact_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "TWICE\ttold",
        "É",
        "é",
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f x",
    ]
    docs_df = make_documents_df(
        spark, [*texts, texts[5], "one"], [*range(len(texts)), 5, None]
    )
    expected = [*brute_force_clusters(texts), (5, 1, 4, False), (None, 1, None, True)]
    assert sorted(
        map(tuple, find_near_duplicate_groups(docs_df).collect()), key=repr
    ) == sorted(expected, key=repr)
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_connected_components_on_long_path(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        (100, 100),
        (101, None),
        (103, 102),
        (102, 103),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "one BIGINT, other BIGINT")
    )
    assert sorted(map(tuple, components_df.collect())) == [
        *((n, 0) for n in range(1, 61)),
        (103, 102),
    ]


def test_query_matches_sql(spark, dataset):
    actual = queries.near_duplicate_documents(spark, dataset).toArrow()
    assert (
        describe_difference(
            actual, run_sql(sql.get_statement("near_duplicate_documents"), dataset)
        )
        is None
    )


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    base = random_words(4, 150)
    pair_counts = []
    original_confirm = near_duplicates._confirm
    texts = [
        " ".join([*base[: n % 150], f"x{n}", *base[n % 150 + 1 :]])
        for n in range(3_000)
    ]

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    assert (
        find_near_duplicate_groups(make_documents_df(spark, texts))
        .filter("component_id != 0")
        .count()
        == 0
    )
    assert sum(pair_counts) < 2 * len(texts)


def test_templated_documents_match_brute_force_at_linear_cost(spark, monkeypatch):
    shuffled_row_counts = []
    original_in_tiles = tiling.in_tiles

    def in_tiles_spy(members, tiles, *args):
        shuffled_row_counts.append(members.select(F.explode(tiles)).count())
        return original_in_tiles(members, tiles, *args)

    for module in (near_duplicates, jaccard_join):
        monkeypatch.setattr(module, "in_tiles", in_tiles_spy)
    shuffled_rows_per_doc = []
    for num_docs in (2_000, 8_000):
        texts = make_templated_texts(num_docs)
        actual = sorted(
            find_near_duplicate_groups(make_documents_df(spark, texts)).collect()
        )
        assert [row.component_id for row in actual] == find_connected_components(
            texts, 75
        )
        shuffled_rows_per_doc.append(sum(shuffled_row_counts) / num_docs)
        shuffled_row_counts.clear()
    assert shuffled_rows_per_doc[1] < 1.2 * shuffled_rows_per_doc[0]
