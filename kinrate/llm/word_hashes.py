"""Vectorized 64-bit word hashing for batches of text, without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kinrate.llm.parcels import combined

BLOCK_BYTES = 8
BLOCK_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(BLOCK_BYTES + 1)], np.uint64
)

# Words up to this many bytes use vectorized block-wise hashing. Longer words are rare and are hashed individually.
MAX_MIXED_BYTES = 4 * BLOCK_BYTES


def lower_case_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words in order, and the cumulative word count after each text.

    ``texts`` must contain non-null binary values. Words are split on ASCII whitespace.
    """
    padded = pa.concat_arrays(
        [pa.array([b""]), texts.cast(pa.binary()), pa.array([b" " * BLOCK_BYTES])]
    )
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), b" ")
    content = np.frombuffer(
        pc.ascii_lower(joined.view(pa.string()))[0].as_buffer(), np.uint8
    )
    is_word_byte = (content != 0x20) & (content - np.uint8(0x09) > 0x0D - 0x09)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    return _hash_words(content, starts, lengths), np.searchsorted(starts, text_ends)


def _hash_words(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    block_view = np.ndarray(
        len(content) - BLOCK_BYTES + 1, "<u8", content, strides=(1,)
    )
    hashes = combined(
        lengths.view(np.uint64),
        block_view[starts] & BLOCK_MASKS[np.minimum(lengths, BLOCK_BYTES)],
    )
    pending_indices = np.flatnonzero(lengths > BLOCK_BYTES)
    for offset in range(BLOCK_BYTES, MAX_MIXED_BYTES, BLOCK_BYTES):
        remaining_bytes = lengths[pending_indices] - offset
        blocks = (
            block_view[starts[pending_indices] + offset]
            & BLOCK_MASKS[np.minimum(remaining_bytes, BLOCK_BYTES)]
        )
        hashes[pending_indices] = combined(hashes[pending_indices], blocks)
        pending_indices = pending_indices[remaining_bytes > BLOCK_BYTES]
    for index in pending_indices:
        hashes[index] = xxhash.xxh3_64_intdigest(
            content[starts[index] : starts[index] + lengths[index]]
        )
    return hashes.view(np.int64)
