import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celltide.llm.periodic_runs import find_runs, find_periodic_runs
from tests.llm.brute_force import collapse_repeats, runs_of, split_words
from tests.llm.helpers import EDGE_CASE_TEXTS, make_documents_df


def find_run_tuples(*texts: list[int], min_length: int = 12) -> list[tuple]:
    offsets = np.cumsum([0, *map(len, texts)])
    words = np.array([word for text in texts for word in text], dtype=np.int64)
    return [*map(tuple, find_runs(words, offsets, min_length).tolist())]


repetitive_sequences = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 7)),
    max_size=6,
).map(lambda parts: [word for pattern, repeats in parts for word in pattern * repeats])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(repetitive_sequences, max_size=3),
    st.integers(1, 2),
    st.sampled_from([2, 3, 7, 12]),
)
def test_runs_match_brute_force(texts, repeats, min_length):
    texts = [text * repeats for text in texts]
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        (offset + start, length, period)
        for offset, text in zip(offsets, texts)
        for start, length, period in runs_of(text, min_length)
    ]
    assert find_run_tuples(*texts, min_length=min_length) == expected


def test_finds_runs_when_every_seed_repeats_within_period():
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 600:
        fibonacci, previous = fibonacci + previous, fibonacci
    assert find_run_tuples(fibonacci) == runs_of(fibonacci)


@pytest.mark.parametrize("period", [6, 7, 8, 13, 21, 37, 69, 70, 133])
def test_finds_run_of_exactly_two_periods_at_any_offset(period):
    pattern = list(range(period))
    for offset in range(2 * period):
        prefix = list(range(1000, 1000 + offset))
        assert find_run_tuples(prefix + pattern * 2) == [(offset, 2 * period, period)]
        assert find_run_tuples(prefix + pattern + pattern[:-1]) == []


def test_processes_million_word_run_within_time_limit():
    start_time = time.monotonic()
    assert find_run_tuples([0] * 1_000_000) == [(0, 1_000_000, 1)]
    assert time.monotonic() - start_time < 20


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    random_text = " ".join(rng.choices("ab", k=400))
    mixed_whitespace_text = "\x0b".join(["Tick\ttock\xa0", "tick"] * 9) + "\r\n"
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        random_text,
        mixed_whitespace_text,
        "no " * 11,
        "no " * 12,
        "no " * 12,
    ]
    doc_ids = [None, 1, 1, *range(3, len(texts))]
    actual = find_periodic_runs(
        make_documents_df(spark, texts, doc_ids).coalesce(1)
    ).collect()
    assert [row.doc_id for row in actual] == doc_ids
    for text, row in zip(texts, actual):
        words = split_words(text)
        assert [*map(tuple, row.runs)] == runs_of(words)
        assert row.collapsed == collapse_repeats(words)
    assert [row.collapsed for row in actual[-3:]] == [" ".join(["no"] * 11), "no", "no"]
    long_text_row = find_periodic_runs(
        make_documents_df(spark, EDGE_CASE_TEXTS[-1:])
    ).first()
    assert ([*map(tuple, long_text_row.runs)], long_text_row.collapsed) == (
        [(0, 40_000, 1)],
        "long",
    )
    assert find_periodic_runs(make_documents_df(spark, [])).count() == 0
    assert find_periodic_runs(make_documents_df(spark, [None])).first().collapsed == ""
