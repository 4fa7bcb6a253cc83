"""Test the SentencePiece and byte-level BPE tokenizers against their reference libraries."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from celltide.llm import queries, segment_cache, sentence_pieces
from celltide.llm.byte_tokens import ByteTokenizer
from celltide.llm.corpus import resolve_tokenizer_path
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
)

PIECES = resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
BYTES = resolve_tokenizer_path(queries.BYTE_BPE_FILE)
TEXT_FRAGMENTS = [
    *" \n\t\r▁aeé1'.,!\x00\xa0\x85\u3000🙂𐀀漢",
    "  ",
    " " * 19,
    "the",
    "'s",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def pieces():
    return sentence_pieces.SentencePieceModel.load(PIECES), SentencePieceProcessor(
        model_file=PIECES
    )


@pytest.fixture(scope="module")
def byte_pairs():
    return ByteTokenizer(BYTES), Tokenizer.from_file(BYTES)


def as_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def assert_same_pieces(pieces, texts):
    model, reference = pieces
    encoded = model.encode(pa.array(texts))
    expected = reference.encode(texts, add_bos=True, add_eos=True)
    assert list(map(as_ids, encoded.to_pylist())) == expected
    assert model.decode(encoded) == reference.decode(expected)


@settings(deadline=None, max_examples=200, database=None)
@given(TEXTS)
def test_sentencepiece_matches_reference(pieces, texts):
    assert_same_pieces(pieces, texts)


def test_sentencepiece_matches_reference_on_very_long_words(pieces):
    assert_same_pieces(
        pieces, ["a" * 30_001, " " * 2_003 + "x", "international漢🙂" * 900, "ab" * 256]
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([0, 1, 2, 198, 172, 28705])),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_reference(pieces, id_lists):
    model, reference = pieces
    encoded = pa.array([np.array(ids, "<u4").tobytes() for ids in id_lists])
    assert model.decode(encoded) == [reference.decode(ids) for ids in id_lists]


@settings(deadline=None, max_examples=200, database=None)
@given(TEXTS)
def test_byte_level_bpe_matches_reference(byte_pairs, texts):
    tokenizer, reference = byte_pairs
    ids, offsets = tokenizer.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_full_cache_and_slot_collisions_do_not_change_ids(byte_pairs, monkeypatch):
    monkeypatch.setattr(segment_cache, "CACHE_BYTES", 5_000)
    monkeypatch.setattr(segment_cache, "_SLOT_BITS", 3)
    tokenizer = ByteTokenizer(BYTES)
    reference = byte_pairs[1]
    for seed in [0, 0, 1, 0, 2, 2]:
        text = " ".join(random_words(seed, 100))
        assert (
            tokenizer.encode(pa.array([text]))[0].tolist() == reference.encode(text).ids
        )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


def test_encodes_and_decodes_edge_case_rows(spark):
    encoded_df = sentence_pieces.encode(
        make_documents_df(spark, EDGE_CASE_TEXTS), PIECES
    )
    decoded = collect_by_id(sentence_pieces.decode(encoded_df, PIECES))
    assert [decoded[n].text for n in range(len(EDGE_CASE_TEXTS))] == [
        (t or "").replace("▁", " ") for t in EDGE_CASE_TEXTS
    ]
    assert as_ids(collect_by_id(encoded_df)[0].ids) == [1, 2]
    assert sentence_pieces.round_trip(make_documents_df(spark, []), PIECES).count() == 0


def test_corpus_round_trip_matches_reference(spark, dataset, pieces):
    actual = collect_by_id(queries.sentence_piece_round_trip(spark, dataset))
    for doc in queries.table(spark, dataset, "documents").collect():
        ids = pieces[1].encode(doc.text, add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), pieces[1].decode(ids).encode()
        assert actual[doc.doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(p).hexdigest() for p in payloads),
        )


def test_long_unsegmented_text_is_merged_in_bounded_windows(pieces, monkeypatch):
    original_merge = sentence_pieces.SentencePieceModel._merge_in_rounds
    segment_lengths = []

    def merge_spy(model, symbols, lengths):
        segment_lengths.extend(lengths.tolist())
        return original_merge(model, symbols, lengths)

    monkeypatch.setattr(
        sentence_pieces.SentencePieceModel, "_merge_in_rounds", merge_spy
    )
    sentence = (
        "Theriverroseforthreedays,andthetownmovedupstairs.BySundaythewaterhadgone."
    )
    texts = [
        sentence * 500,
        "川の水は増え続けた。" * 3_000,
        "".join(random_words(1, 9_000)),
    ]
    texts += ["b" + "a" * 20_000, "x" + " " * 20_000 + "y", "-" * 20_000, "ha" * 10_000]
    assert_same_pieces(pieces, texts)
    assert sum(segment_lengths) >= sum(map(len, texts))
    assert max(segment_lengths) <= 2 * sentence_pieces.WINDOW


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.tuples(st.text("ahet -=*/.漢", min_size=1, max_size=4), st.integers(1, 40))
    ),
    st.sampled_from([(3, 1), (8, 2), (20, 7), (128, 48)]),
)
def test_ids_do_not_depend_on_window_boundaries(pieces, fragment_counts, window_config):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sentence_pieces, "WINDOW", window_config[0])
        patch.setattr(sentence_pieces, "OVERLAP", window_config[1])
        assert_same_pieces(
            pieces, ["".join(fragment * count for fragment, count in fragment_counts)]
        )


def test_preserves_rows_with_null_or_duplicate_doc_ids(spark):
    result_df = sentence_pieces.round_trip(
        make_documents_df(spark, ["a", "b", None], [None, 1, 1]), PIECES
    )
    assert {*map(tuple, result_df.drop("ids").collect())} == {
        (None, "a"),
        (1, "b"),
        (1, ""),
    }
