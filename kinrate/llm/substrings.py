"""Substring deduplication: remove every passage that occurs more than once in a corpus, using prefix doubling.

A window of words can repeat only if both of its halves do. Short windows are therefore counted first, and
only the repeated ones are doubled in length, until the target length is reached or no candidates
remain. As in Karp, Miller and Rosenberg (1972), a longer window's hash is derived from the hashes
of its halves, so only the first level reads the text.

Texts are concatenated into *chunks* of a few megabytes. Each window has a hash (``names``) and a position in
its chunk (``places``). Windows are shuffled in packed messages (``parcels``), one row per chunk and hash range.
When a hash repeats within a chunk, only one representative is sent to its range and the rest stay with the
chunk. This limits skew: even the most frequent passage adds just one entry per chunk to its range.

Hashes are 64 bits, and a window of the target length is identified by the hashes of both its halves.
Words are never compared, so two windows match falsely if every half in which they differ has a hash collision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import ArrayLike
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrate.llm.batches import (
    slice_by_size,
    text_bytes,
    unique_column_name,
    with_fields,
)
from kinrate.llm.parcels import combined, pack_rows, unpack_rows
from kinrate.operators.joins import lookup_join
from kinrate.runtime.scratch import (
    discard,
    materialize,
    materialize_observed,
    shuffles_released,
)
from kinrate.runtime.settings import compute_bound_partition_count

TYPICAL_WORD_BYTES = 6
KEY_BYTES = 16

# Message kinds: unchecked candidate windows, windows known to repeat, or the keys and start offsets of a chunk's texts.
OPEN, REPEATED, DIRECTORY = range(3)
PARCEL = "name_range long, chunk long, kind int, names binary, places binary"
PARCEL_ARROW = pa.schema(
    {
        "name_range": pa.int64(),
        "chunk": pa.int64(),
        "kind": pa.int32(),
        "names": pa.binary(),
        "places": pa.binary(),
    }
)
SPANS = "array<struct<start: long, end: long>>"
SPANS_ARROW = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class SubstringSettings:
    """``window`` is the minimum length, in words, of a repeat to remove. The other settings only tune performance."""

    window: int = 35
    longest_seed: int = 12
    chunk_bytes: int = 4 << 20
    windows_per_range: int = 1 << 20
    ranges_per_task: int = 16

    def lengths(self) -> list[int]:
        """Return each level's window length, shortest first, by repeatedly halving ``window`` and rounding up."""
        if self.window < 1:
            raise ValueError("a window holds at least one word")
        lengths = [(self.window + 1) // 2, self.window]
        while lengths[0] > max(self.longest_seed, 1):
            lengths.insert(0, (lengths[0] + 1) // 2)
        return lengths

    def spread(self, n_bytes: int, least_tasks: int) -> tuple[int, int]:
        """Return the hash range and task counts. Both scale with input size to keep the work per task bounded."""
        n_ranges = max(
            least_tasks, n_bytes // TYPICAL_WORD_BYTES // self.windows_per_range
        )
        return n_ranges, max(least_tasks, n_ranges // self.ranges_per_task)


def remove_repeated_passages(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Remove every word covered by a window that also occurs elsewhere, in the same text or another.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word offsets, end exclusive) and
    ``kept_text`` (the remaining words joined by single spaces). All occurrences are removed, including the first.

    Each row is a separate document regardless of its id, so duplicate rows count as repeats of each other and
    are all returned. A null text has no words, and a text shorter than the window loses none. A very long text
    is processed in full, in one chunk. Existing columns with the same names are overwritten, all others pass
    through, and empty input produces empty output.
    """
    key_col = unique_column_name(docs, "text_key")
    spans_col = unique_column_name(docs, "spans")
    with shuffles_released(docs.sparkSession):
        repeats = _find_repeated_spans(
            docs.select(_text_key().alias("key"), text_bytes().alias("text")), settings
        )
    joined = lookup_join(
        docs.withColumn(key_col, _text_key()), repeats.toDF(key_col, spans_col), key_col
    )
    joined = joined.withColumn(
        "removed_spans", F.coalesce(spans_col, F.array().cast(SPANS))
    ).drop(key_col, spans_col)
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_batches, "n_words long, n_removed long, kept_text string"
    )
    return with_fields(joined, remove_spans_udf(text_bytes(), "removed_spans"))


def _text_key() -> Column:
    """Build the join key. Equal keys imply equal spans; the id salts the key to avoid skew from duplicate texts."""
    return F.unhex(
        F.md5(F.concat(F.format_string("%s:", "doc_id").cast("binary"), text_bytes()))
    )


def _find_repeated_spans(texts: DataFrame, settings: SubstringSettings) -> DataFrame:
    """Return the ``key`` and ``spans`` of every text with at least one repeated span."""
    lengths = settings.lengths()
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_ranges, n_partitions = settings.spread(
        n_bytes, compute_bound_partition_count(texts.sparkSession)
    )

    def seed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_chunk = TaskContext.get().partitionId() << 32
        for chunk, (keys, chunk_texts) in enumerate(
            _iter_chunks(batches, settings.chunk_bytes), first_chunk
        ):
            yield from _build_seed_messages(
                chunk, keys, chunk_texts, lengths, n_ranges
            ).to_batches()

    def apply_per_chunk(
        repeats: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            repeats.repartition(n_partitions, "chunk")
            .groupBy("chunk")
            .applyInArrow(func, schema)
        )

    def filter_repeated(parcels: DataFrame) -> tuple[DataFrame, int]:
        repeats, metrics = materialize_observed(
            parcels.repartition(n_partitions, "name_range")
            .groupBy("name_range")
            .applyInArrow(_keep_repeated, PARCEL),
            n_parcels=F.count_if(F.col("kind") == REPEATED),
        )
        return repeats, metrics["n_parcels"]

    def extend_repeats(repeats: DataFrame, step: int, is_last: bool) -> DataFrame:
        return apply_per_chunk(
            repeats,
            lambda chunk: _extend_windows(chunk, step, is_last, n_ranges),
            PARCEL,
        )

    # Sort so that a retried task builds the same chunks regardless of input row order.
    repeats, n_messages = filter_repeated(
        texts.sortWithinPartitions("key").mapInArrow(seed_partition, PARCEL)
    )
    for length, next_length in zip(lengths, lengths[1:]):
        if not n_messages:
            break
        prev_repeats = repeats
        repeats, n_messages = filter_repeated(
            extend_repeats(
                prev_repeats, next_length - length, next_length == settings.window
            )
        )
        discard(prev_repeats)
    spans = apply_per_chunk(
        repeats,
        lambda chunk: _merge_windows_into_spans(chunk, settings.window),
        f"key binary, spans {SPANS}",
    )
    spans = materialize(spans.distinct())
    discard(repeats)
    return spans


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[list[bytes], list[bytes]]]:
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            keys.append(key.as_py())
            texts.append(text.as_py())
            size += KEY_BYTES + len(texts[-1])
            if size >= chunk_bytes:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def _build_seed_messages(
    chunk: int, keys: list[bytes], texts: list[bytes], lengths: list[int], n_ranges: int
) -> pa.Table:
    """Build a chunk's directory and first-level windows. Texts shorter than the target length produce no windows."""
    # One padding position follows each text so that windows never extend across text boundaries.
    word_hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, [*text.split(), b""]), np.uint64)
        for text in texts
    ]
    sizes = np.array([len(words) for words in word_hashes])
    text_starts = np.cumsum(sizes) - sizes
    n_windows = np.where(sizes > lengths[-1], sizes - lengths[0], 0)
    positions = np.arange(n_windows.sum()) + np.repeat(
        text_starts - (np.cumsum(n_windows) - n_windows), n_windows
    )

    hashes, length = np.concatenate(word_hashes), 1
    while length < lengths[0]:
        step = min(length, lengths[0] - length)
        hashes = combined(hashes[:-step], hashes[step:])
        length = length + step
    directory = {
        "name_range": _passthrough_range_id(chunk),
        "chunk": chunk,
        "kind": DIRECTORY,
    }
    directory |= {
        "names": b"".join(keys),
        "places": text_starts.astype(np.int64).tobytes(),
    }
    windows = _route_windows(
        chunk, hashes[positions, None], positions.astype(np.uint32), n_ranges
    )
    return pa.concat_tables([pa.Table.from_pylist([directory], PARCEL_ARROW), *windows])


def _extend_windows(
    repeats: pa.Table, step: int, is_last: bool, n_ranges: int
) -> pa.Table:
    """Build a chunk's next-level windows from pairs of repeated windows that are ``step`` positions apart."""
    directory, hashes, positions = _gather_chunk_windows(repeats)
    right_idx = np.minimum(
        np.searchsorted(positions, positions + step), len(positions) - 1
    )
    left_idx = np.flatnonzero(positions[right_idx] == positions + step)
    left = hashes[left_idx, 0]
    right = hashes[right_idx[left_idx], 0]
    next_hashes = np.stack(
        [combined(left, right), right] if is_last else [combined(left, right)], axis=1
    )
    return pa.concat_tables(
        [
            directory,
            *_route_windows(
                directory["chunk"][0].as_py(),
                next_hashes,
                positions[left_idx],
                n_ranges,
            ),
        ]
    )


def _route_windows(
    chunk: int, names: np.ndarray, places: np.ndarray, n_ranges: int
) -> Iterator[pa.Table]:
    """Route each distinct hash to its range once, and also emit duplicates within the chunk as ``REPEATED``."""
    order, is_run_start, is_repeated = _sorted_runs(names)
    repeat_idx = np.sort(order[is_repeated])
    distinct_idx = order[is_run_start]
    yield _pack_windows(
        _passthrough_range_id(chunk),
        chunk,
        REPEATED,
        np.array([len(repeat_idx)]),
        names[repeat_idx],
        places[repeat_idx],
    )
    range_ids = ((names[distinct_idx, 0] >> 32) * n_ranges >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    counts = np.diff(starts, append=len(range_ids))
    yield _pack_windows(
        range_ids[starts],
        chunk,
        OPEN,
        counts,
        names[distinct_idx],
        places[distinct_idx],
    )


def _keep_repeated(parcels: pa.Table) -> pa.Table:
    """Filter one range's ``OPEN`` messages to windows with a duplicate hash. Other message kinds pass through."""
    if parcels["kind"][0].as_py() != OPEN:
        return parcels
    counts, hashes, positions = _unpack_windows(parcels)
    order, _, is_repeated = _sorted_runs(hashes)
    keep_mask = np.zeros(len(order), bool)
    keep_mask[order[is_repeated]] = True
    range_ids = parcels["name_range"].to_numpy()
    chunk_ids = parcels["chunk"].to_numpy()
    n_repeated = np.add.reduceat(keep_mask, np.cumsum(counts) - counts, dtype=np.int64)
    return _pack_windows(
        range_ids,
        chunk_ids,
        REPEATED,
        n_repeated,
        hashes[keep_mask],
        positions[keep_mask],
    )


def _merge_windows_into_spans(repeats: pa.Table, window: int) -> pa.Table:
    """Merge a chunk's repeated windows into spans and group the spans by text."""
    directory, _, positions = _gather_chunk_windows(repeats)
    positions = positions.astype(np.int64)
    start_idx = np.flatnonzero(np.diff(positions, prepend=-window - 1) > window)
    starts = positions[start_idx]
    ends = positions[np.roll(start_idx, -1) - 1] + window
    packed_keys = directory["names"][0].as_py()
    text_starts = np.frombuffer(directory["places"][0].as_py(), np.int64)
    text_idx = np.searchsorted(text_starts, starts, "right") - 1
    distinct_text_idx, offsets = np.unique(text_idx, return_index=True)
    spans = pa.StructArray.from_arrays(
        [starts - text_starts[text_idx], ends - text_starts[text_idx]], ["start", "end"]
    )
    keys = [packed_keys[i * KEY_BYTES : (i + 1) * KEY_BYTES] for i in distinct_text_idx]
    spans_per_text = pa.ListArray.from_arrays(
        [*offsets, len(text_idx)], spans, SPANS_ARROW
    )
    return pa.table({"key": pa.array(keys, pa.binary()), "spans": spans_per_text})


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    result_type = pa.struct(
        {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}
    )
    for texts, spans in batches:
        for rows in slice_by_size(
            pa.StructArray.from_arrays([texts, spans], ["text", "spans"]),
            pc.binary_length(texts),
        ):
            yield pa.array(
                [_remove_spans(**row) for row in rows.to_pylist()], result_type
            )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> tuple[int, int, str]:
    words, kept_words, cursor = text.split(), [], 0
    for span in spans:
        kept_words += words[cursor : span["start"]]
        cursor = span["end"]
    kept_words += words[cursor:]
    return (
        len(words),
        len(words) - len(kept_words),
        b" ".join(kept_words).decode(errors="replace"),
    )


def _gather_chunk_windows(repeats: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a chunk's directory message and the hashes and positions of its repeated windows, sorted by position."""
    directory, windows = (
        repeats.filter(pc.equal(repeats["kind"], kind))
        for kind in (DIRECTORY, REPEATED)
    )
    _, hashes, positions = _unpack_windows(windows)
    positions, first_idx = np.unique(positions, return_index=True)
    return directory.cast(PARCEL_ARROW), hashes[first_idx], positions


def _sorted_runs(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes, plus masks in sorted order for run starts and duplicate hashes."""
    order = (
        np.argsort(names[:, 0]) if names.shape[1] == 1 else np.lexsort(names.T[::-1])
    )
    sorted_hashes = names[order]
    is_run_start = np.ones(len(names) + 1, bool)
    is_run_start[1:-1] = (sorted_hashes[1:] != sorted_hashes[:-1]).any(axis=1)
    return order, is_run_start[:-1], ~(is_run_start[:-1] & is_run_start[1:])


def _passthrough_range_id(chunk: int) -> int:
    """Return a reserved range id that no hash maps to, for a chunk's messages that skip the duplicate check."""
    return -1 - chunk


def _pack_windows(
    range_ids: ArrayLike,
    chunk_ids: ArrayLike,
    kind: int,
    counts: np.ndarray,
    names: np.ndarray,
    places: np.ndarray,
) -> pa.Table:
    """Pack consecutive windows into messages of the sizes given by ``counts``, omitting empty messages."""
    headers = (
        np.broadcast_to(column, len(counts))[counts > 0]
        for column in (range_ids, chunk_ids, kind)
    )
    payloads = (
        pack_rows(values, counts[counts > 0]) for values in (names, places[:, None])
    )
    return pa.table([*headers, *payloads], schema=PARCEL_ARROW)


def _unpack_windows(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window count of each message and the hashes and positions of all windows."""
    counts = (
        pc.binary_length(parcels["places"]).to_numpy() // np.dtype(np.uint32).itemsize
    )
    return (
        counts,
        unpack_rows(parcels["names"], counts, np.uint64),
        unpack_rows(parcels["places"], counts, np.uint32)[:, 0],
    )
