"""Tests that token IDs match the SentencePiece library's encoder and round-trip exactly. The texts are synthetic."""

import os
import struct
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kinrate.llm import pieces
from kinrate.llm.pieces import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from kinrate.llm.queries import sentence_pieces
from tests.llm.corpus import (
    to_document_rows,
    make_documents_df,
    make_edge_case_texts,
    read_dataset_table,
    write_corpus,
)
from tests.support import assert_same_rows, create_dataframe

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)

# Hand-written vocabulary. Each score is offset by a distinct power of two, so no two segmentations tie.
SMALL_VOCABULARY = [
    "▁",
    "a",
    "b",
    "c",
    "ab",
    "bc",
    "▁a",
    "ca",
    "abc",
    "▁ab",
    "cab",
    "▁bc",
]


def build_small_model(model_type, byte_fallback, extra_entries=()):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), *extra_entries]
    entries += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    entries += [
        (piece, -len(piece) ** 0.8 - 2.0**-n, NORMAL)
        for n, piece in enumerate(SMALL_VOCABULARY)
    ]
    serialized_entries = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in entries
    )
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, byte_fallback])
    return b"".join(
        encode_field(1, entry) for entry in serialized_entries
    ) + encode_field(2, trainer_spec)


@pytest.fixture(scope="module")
def public():
    serialized = Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()
    return PieceModel(serialized), SentencePieceProcessor(model_proto=serialized)


def test_token_ids_match_sentencepiece_and_round_trip(spark, public, tmp_path):
    texts = (
        list(enumerate(read_dataset_table("documents", "sf0.001").text))
        + make_edge_case_texts()
    )
    encoded_df = sentence_pieces(
        spark, write_corpus(tmp_path, documents=to_document_rows(texts))
    )
    expected_ids = [(doc_id, public[1].encode(text or "")) for doc_id, text in texts]
    assert_same_rows(
        encoded_df,
        [(doc_id, tokens, len(tokens), True) for doc_id, tokens in expected_ids],
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text() | st.text("aet-=. \n\t▁é世"), max_size=5))
def test_bpe_encoding_matches_sentencepiece_on_arbitrary_text(public, texts):
    model, reference = public
    assert model.encode(texts).to_pylist() == [reference.encode(text) for text in texts]


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize("byte_fallback", [False, True])
@HYPOTHESIS_SETTINGS
@given(texts=st.lists(st.text("abc abc?é\n"), max_size=4))
def test_unigram_and_bpe_match_sentencepiece_with_and_without_byte_fallback(
    kind, byte_fallback, texts
):
    serialized = build_small_model(kind, byte_fallback)
    model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    ids = model.encode(texts)
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert [text.decode() for text in model.decode(ids)] == [
        reference.decode(tokens) for tokens in ids.to_pylist()
    ]


def test_shared_prefix_is_scored_once():
    model = PieceModel(build_small_model(UNIGRAM, False))
    words = ["▁abcab", "▁b", "▁abc", "▁abca", "▁abb"]
    with patch.object(model, "_column", wraps=model._column) as column_spy:
        batch_result = dict(model.walk_trie(words))
    assert column_spy.call_count == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )
    assert batch_result == dict(next(model.walk_trie([word])) for word in words)


def test_rejects_model_with_unsupported_pieces():
    for entry in (("a▁b", -1, NORMAL), ("<sep>", 0, USER_DEFINED)):
        with pytest.raises(ValueError, match="supported"):
            PieceModel(build_small_model(UNIGRAM, False, [entry]))


def test_encoded_dataframe_decodes_to_original_texts(spark, public):
    encoded_df = pieces.encode_texts(
        make_documents_df(spark, make_edge_case_texts()), public[0]
    ).select("doc_id", "token_ids")
    decoded_df = pieces.decode_tokens(encoded_df, public[0]).select("doc_id", "text")
    assert_same_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text in make_edge_case_texts()]
    )


def test_decodes_null_special_and_invalid_token_ids(spark, public):
    hello_id = public[1].piece_to_id("▁Hello")
    invalid_byte_id = public[1].piece_to_id("<0xFF>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, hello_id, 2], "Hello"),
        ([hello_id, invalid_byte_id], "Hello\ufffd"),
    ]
    cases += [
        ([hello_id, unknown_id], "Hello ⁇ ") for unknown_id in (0, None, -5, 10**6)
    ]
    tokens_df = create_dataframe(
        spark, [(ids,) for ids, _ in cases], "token_ids array<int>"
    )
    assert_same_rows(pieces.decode_tokens(tokens_df, public[0]), cases)
