"""Test word hashing against Python's built-in whitespace tokenization."""

from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kinrate.llm.word_hashes import lower_case_word_hashes

BYTE_FRAGMENTS = [
    b"a",
    b"A",
    b"abcdefg",
    b"abcdefgh" * 2,
    b"\0",
    b"\x08",
    b"\x0e",
    "É".encode(),
    b" ",
    b"\t",
    b"\x0b",
    b"\r",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=40).map(b"".join),
        max_size=12,
    )
)
def test_hashes_are_equal_iff_lowercased_words_are_equal(texts):
    hashes, end_offsets = lower_case_word_hashes(pa.array([b"sliced off", *texts])[1:])
    words_by_text = [text.lower().split() for text in texts]
    words = [word for text_words in words_by_text for word in text_words]
    assert end_offsets.tolist() == list(accumulate(map(len, words_by_text)))
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
