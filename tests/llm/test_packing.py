import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from celltide.llm import packing, queries
from celltide.llm.corpus import resolve_tokenizer_path
from celltide.runtime import create_small_dataframe
from tests.llm.helpers import EDGE_CASE_TEXTS, make_documents_df

TOKENIZER = resolve_tokenizer_path(queries.BYTE_BPE_FILE)


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def count_single_task_bins(sizes, capacity):
    return len(set(packing.best_fit(sorted(sizes, reverse=True), capacity)[0]))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_enough_capacity(sizes):
    bin_loads = {}
    for size, bin_id, offset in zip(sizes, *packing.best_fit(sizes, 20)):
        assert offset == max(
            (load for load in bin_loads.values() if load + size <= 20), default=0
        )
        assert offset == bin_loads.get(bin_id, 0)
        bin_loads[bin_id] = offset + size


def test_later_rounds_merge_underfilled_bins_from_small_groups(spark):
    rng = random.Random(1)
    sizes = [rng.randint(1, 12) for _ in range(600)]
    pieces_df = create_small_dataframe(
        spark, [(size, 5, 5) for size in sizes], "length INT, item INT, offset INT"
    )
    packed_rows = packing.pack_pieces(pieces_df, capacity=100, group_size=8).collect()
    assert sorted(row.length for row in packed_rows) == sorted(sizes)
    assert (
        validate_and_count_sequences(packed_rows, 100)
        <= 1.3 * count_single_task_bins(sizes, 100)
        < len(sizes) / 8
    )


def test_invalid_lengths_get_null_offsets(spark):
    pieces_df = create_small_dataframe(
        spark, [(None,), (0,), (11,), (10,)], "length INT"
    )
    assert {
        row.length: row.offset for row in packing.pack_pieces(pieces_df, 10).collect()
    } == {None: None, 0: None, 11: None, 10: 0}


def test_sequences_preserve_token_ids_for_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "again", "again", "nameless"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(make_documents_df(spark, texts, doc_ids), TOKENIZER)
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(rows, 1024)
    actual = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.piece):
        actual[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    expected = defaultdict(bytes)
    reference = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in zip(doc_ids, texts):
        expected[doc_id] += np.array(
            [*reference.encode(text or "").ids, 2], "<u4"
        ).tobytes()
    assert actual == expected
    assert queries.build_packing_plan(make_documents_df(spark, [])).count() == 0


def test_corpus_splits_and_sequence_count_match_reference(spark, dataset):
    rows = queries.packed_sequences(spark, dataset).collect()
    reference = Tokenizer.from_file(TOKENIZER)
    expected = []
    for doc in queries.table(spark, dataset, "documents").collect():
        token_ids = np.array(
            [*reference.encode(doc.text, add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [
            0,
            *range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024),
        ]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc.doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert validate_and_count_sequences(rows, 1024) == count_single_task_bins(
        [row.length for row in rows], 1024
    )
