"""Encode text as SentencePiece token ids using shared-prefix Viterbi, and decode ids back to text.

Normalized text is pre-tokenized into *marked words*, which start at a space marker. No piece crosses a word
boundary, so each task encodes each distinct word once. Visiting the words in sorted order is a depth-first
traversal of their trie, so the forward pass keeps a single stack of lattice columns and computes only those
beyond the prefix shared with the previous word.

A unigram model scores a path by its pieces' log-probabilities. BPE scores are merge ranks and cannot be
meaningfully summed. Instead, a BPE transition scores zero if applying the merges to a piece and its
predecessor reproduces that pair, and negative infinity otherwise. Exactly one path is valid, and it matches
the standard BPE segmentation (Berglund and van der Merwe 2023). The ids therefore match SentencePiece's
for both model types.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.llm.batches import map_text_slices, slice_by_size, with_fields

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0
UNKNOWN_SURFACE = " ⁇ "

# Size limits for the per-task caches of encoded words and checked piece pairs.
MAX_CACHE_BYTES = 128 << 20
BYTES_PER_ENTRY = 200
MAX_CACHED_PAIRS = 500_000

# Protobuf field numbers and enum values of the SentencePiece model format.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TYPE, MODEL_TYPE, ADD_DUMMY_PREFIX = 3, 3, 3
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# A lattice column: the best score of a prefix, the last piece on that path, and the packed ids of that piece.
LatticeColumn = tuple[float, str, bytes]


def encode_texts(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``n_tokens``.

    No BOS or EOS ids are added. Each row is encoded independently and without truncation, and a null or
    empty text has no tokens. Existing columns with the same names are replaced, all others pass through,
    and an empty table stays empty.

    With ``verify``, also add ``round_trip``, which is true if the ids decode to the original text. It is
    false when encoding is lossy because of normalization, an unknown character or a literal space marker.
    """

    def encode(texts: list[bytes]) -> pa.Array:
        ids = model.encode([text.decode(errors="replace") for text in texts])
        fields = {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}
        if verify:
            fields["round_trip"] = pc.equal(
                pa.array(model.decode(ids), pa.binary()), pa.array(texts, pa.binary())
            )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "token_ids array<int>, n_tokens long" + ", round_trip boolean" * verify
    return with_fields(docs, map_text_slices(encode, schema))


def decode_tokens(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``text``, replacing that column if it exists.

    A null list decodes to an empty string, control ids are skipped, null and out-of-vocabulary ids decode
    as the unknown piece, and byte pieces that form invalid UTF-8 become U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for ids in slice_by_size(batch, batch.value_lengths()):
                yield pa.array(
                    [text.decode(errors="replace") for text in model.decode(ids)],
                    pa.string(),
                )

    return df.withColumn("text", F.arrow_udf(decode, "string")("token_ids"))


def load_model(path: str | os.PathLike | None = None) -> PieceModel:
    """Load a model file, by default ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``. Only the driver needs the file."""
    return PieceModel(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


class PieceModel:
    """A unigram or BPE model. It is pickled as the model file's bytes, and each task keeps its own bounded caches.

    The ``sentencepiece`` library supplies the vocabulary and the normalization rules, not the segmentation.
    Models with user-defined pieces, or with pieces that cross word boundaries, are rejected.
    """

    def __init__(self, serialized: bytes) -> None:
        self._serialized = serialized
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=serialized
        )
        fields = list(_iter_protobuf_fields(serialized))
        self._types = [
            dict(_iter_protobuf_fields(piece)).get(PIECE_TYPE, NORMAL)
            for number, piece in fields
            if number == PIECES
        ]
        model_type = dict(
            _iter_protobuf_fields(dict(fields).get(TRAINER_SPEC, b""))
        ).get(MODEL_TYPE, UNIGRAM)
        self._has_dummy_prefix = dict(
            _iter_protobuf_fields(dict(fields).get(NORMALIZER_SPEC, b""))
        ).get(ADD_DUMMY_PREFIX, 1)

        vocab = {
            processor.id_to_piece(i): i
            for i, piece_type in enumerate(self._types)
            if piece_type == NORMAL
        }
        if (
            model_type not in (UNIGRAM, BPE)
            or USER_DEFINED in self._types
            or any(SPACE_MARKER in p.lstrip(SPACE_MARKER) for p in vocab)
        ):
            raise ValueError(
                "only unigram and BPE models whose learned pieces lie within words are supported"
            )
        self._column = (
            self._likeliest_column if model_type == UNIGRAM else self._merged_column
        )
        self._scores = {piece: processor.get_score(i) for piece, i in vocab.items()}
        self._ids = {piece: _pack_token_id(i) for piece, i in vocab.items()}
        self._endings = {
            piece[start:] for piece in vocab for start in range(len(piece))
        }
        self._unknown_score = min(self._scores.values(), default=0) - UNKNOWN_PENALTY
        self._byte_ids = [
            _pack_token_id(i)
            for i, piece_type in enumerate(self._types)
            if piece_type == BYTE
        ]
        self._parts_words = _splittable_byte_pairs(vocab)
        self._encoded: dict[str, bytes] = {}
        self._encoded_bytes = 0
        self._apart: dict[tuple[str, str], bool] = {}

    def __reduce__(self) -> tuple:
        return PieceModel, (self._serialized,)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if self._encoded_bytes > MAX_CACHE_BYTES:
            self._encoded, self._encoded_bytes = {}, 0
        words = self._marked_words(texts)
        dict_encoded = words.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        uncached_words = [word for word in distinct_words if word not in self._encoded]
        self._encoded.update(self.walk_trie(uncached_words))
        self._encoded_bytes += BYTES_PER_ENTRY * len(uncached_words) + 4 * sum(
            map(len, uncached_words)
        )
        word_ids = pa.array(
            [self._encoded[word] for word in distinct_words], pa.binary()
        ).take(dict_encoded.indices)
        packed = pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, word_ids), b""
        ).to_pylist()
        if not self._byte_ids:
            packed = [self._with_unknowns_merged(ids) for ids in packed]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids to UTF-8 bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._types)),
            flat_ids,
            self._library.unk_id(),
        )
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids)), b""
        ).to_pylist()
        return (
            [text.removeprefix(b" ") for text in texts]
            if self._has_dummy_prefix
            else texts
        )

    def walk_trie(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each distinct marked word with its packed ids, computing one lattice column per trie node."""
        lattice: list[LatticeColumn] = [(0.0, "", b"")]
        previous_word, compute_column = "", self._column
        for word in sorted(words):
            prefix_length = 0
            for char, previous_char in zip(word, previous_word):
                if char != previous_char:
                    break
                prefix_length += 1
            del lattice[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                lattice.append(compute_column(lattice, word, end))
            path, end = [], len(word)
            while end:
                _, piece, ids = lattice[end]
                path.append(ids)
                end -= len(piece)
            yield word, b"".join(reversed(path))
            previous_word = word

    def _marked_words(self, texts: list[str]) -> pa.ListArray:
        """Normalize the texts and split before each run of space markers and wherever no piece joins two characters."""
        normalized = [self._library.normalize(text).encode() for text in texts]
        text_offsets = np.cumsum([0, *map(len, normalized)])
        buffer = b"".join(normalized)
        byte_windows = np.ndarray(len(buffer) + 1, "<u4", buffer + bytes(4), strides=1)
        marker = SPACE_MARKER.encode()
        is_start = byte_windows & 0xFFFFFF == int.from_bytes(marker, "little")
        is_start[len(marker) :] &= ~is_start[: -len(marker)]
        is_start[1:] |= self._parts_words[byte_windows[:-1].astype(np.uint16)]
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(buffer)
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, text_offsets), words)

    def _likeliest_column(
        self, lattice: list[LatticeColumn], word: str, end: int
    ) -> LatticeColumn:
        best_piece = word[end - 1]
        best_score = lattice[end - 1][0] + self._scores.get(
            best_piece, self._unknown_score
        )
        for start in range(end - 2, -1, -1):
            if (piece := word[start:end]) not in self._endings:
                break
            if (
                piece in self._scores
                and (score := lattice[start][0] + self._scores[piece]) >= best_score
            ):
                best_score, best_piece = score, piece
        return (
            best_score,
            best_piece,
            self._ids.get(best_piece) or self._spelled_out(best_piece),
        )

    def _merged_column(
        self, lattice: list[LatticeColumn], word: str, end: int
    ) -> LatticeColumn:
        ids = self._ids
        suffixes = self._endings
        pair_cache = self._apart
        for start in range(end - 2, -1, -1):
            if (piece := word[start:end]) not in suffixes:
                break
            if piece in ids:
                is_valid_pair = pair_cache.get(pair := (lattice[start][1], piece))
                if is_valid_pair or is_valid_pair is None and self._stay_apart(pair):
                    return 0.0, piece, ids[piece]
        # Exactly one piece ends the valid path, so if no longer piece matches, it must be the last character.
        piece = word[end - 1]
        return 0.0, piece, ids.get(piece) or self._spelled_out(piece)

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether applying BPE merges to the characters of two adjacent pieces reproduces those pieces."""
        symbols = list("".join(pair))
        no_merge_score = -np.inf
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, no_merge_score)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == no_merge_score:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        if len(self._apart) > MAX_CACHED_PAIRS:
            self._apart.clear()
        is_valid_pair = self._apart[pair] = symbols == [
            piece for piece in pair if piece
        ]
        return is_valid_pair

    def _spelled_out(self, character: str) -> bytes:
        """Encode an out-of-vocabulary character using byte fallback if available, otherwise as the unknown piece."""
        if self._byte_ids:
            return b"".join(self._byte_ids[byte] for byte in character.encode())
        return _pack_token_id(self._library.unk_id())

    def _with_unknowns_merged(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, np.int32)
        return ids[
            (ids != self._library.unk_id()) | (np.diff(ids, prepend=-1) != 0)
        ].tobytes()

    @cached_property
    def _surfaces(self) -> pa.Array:
        def decode_piece(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes.fromhex(piece[3:5])
            return (
                {CONTROL: "", UNKNOWN: UNKNOWN_SURFACE}
                .get(piece_type, piece.replace(SPACE_MARKER, " "))
                .encode()
            )

        return pa.array(
            [
                decode_piece(self._library.id_to_piece(i), kind)
                for i, kind in enumerate(self._types)
            ]
        )


def _splittable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of safe split points, indexed by little-endian byte pair.

    A pair is splittable if its second byte starts a character and no piece contains the pair. Splitting
    there (e.g. before punctuation) leaves the ids unchanged and greatly reduces the number of distinct words.
    """
    is_splittable = np.arange(1 << 16) >> 14 != 0b10
    is_splittable[
        [
            left | right << 8
            for piece in pieces
            for left, right in pairwise(piece.encode())
        ]
    ] = False
    return is_splittable


def _pack_token_id(token_id: int) -> bytes:
    return array("i", [token_id]).tobytes()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs, to read settings that the library does not expose."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value, shift, has_more = 0, 0, True
        while has_more:
            value, has_more = (
                value | (message[offset] & 0x7F) << shift,
                message[offset] & 0x80,
            )
            offset, shift = offset + 1, shift + 7
        return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
