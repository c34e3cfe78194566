"""Pack numeric matrices into binary blobs (*parcels*), so that Spark shuffles one row instead of thousands."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# By default, Parquet buffers 100 rows before checking the page size and reads thousands of rows per batch.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "spark.sql.parquet.columnarReaderBatchSize": "16",
}


@contextmanager
def small_buffers(spark: SparkSession) -> Iterator[None]:
    """Temporarily read and write Parquet in small batches, since a single blob can be several megabytes."""
    previous_conf = {
        key: spark.conf.get(key, None) for key in LARGE_ROW_PARQUET_OPTIONS
    }
    for key, value in LARGE_ROW_PARQUET_OPTIONS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _byte_planes(counts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the positions of each byte plane within the concatenated blobs.

    A blob stores the first byte of every row, then the second byte and so on, because high-order bytes vary
    little and compress well. This is vectorized across blobs, which hold few windows each in a very large corpus.
    """
    positions = np.arange(counts.sum()) + np.repeat(
        (np.cumsum(counts) - counts) * (width - 1), counts
    )
    strides = np.repeat(counts, counts)
    for _ in range(width):
        yield positions
        positions += strides


def pack_rows(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack consecutive matrix rows into blobs, with ``counts[i]`` rows in blob ``i``."""
    row_bytes = np.ascontiguousarray(values).view(np.uint8)
    buffer = np.empty(row_bytes.size, np.uint8)
    for plane, positions in zip(row_bytes.T, _byte_planes(counts, row_bytes.shape[1])):
        buffer[positions] = plane
    offsets = (np.append(0, np.cumsum(counts)) * row_bytes.shape[1]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(buffer)]
    )


def unpack_rows(blobs: pa.ChunkedArray, counts: np.ndarray, dtype: type) -> np.ndarray:
    """Unpack blobs written by ``pack_rows`` into a single matrix."""
    if not len(counts):
        return np.empty((0, 1), dtype)
    blob_list = pa.ListArray.from_arrays(
        [0, len(blobs)], blobs.cast(pa.binary()).combine_chunks()
    )
    buffer = np.frombuffer(pc.binary_join(blob_list, b"")[0].as_buffer(), np.uint8)
    planes = [
        buffer.take(positions)
        for positions in _byte_planes(counts, len(buffer) // counts.sum())
    ]
    return np.stack(planes, axis=1).view(dtype)


def pack_trimmed_columns(columns: Sequence[np.ndarray], counts: np.ndarray) -> pa.Array:
    """Pack columns of mostly small 64-bit values like ``pack_rows``, omitting high-order bytes that are always zero.

    Each blob starts with a header giving the stored byte width of each column.
    """
    widths = bytes(
        (int(column.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        for column in columns
    )
    column_bytes = (
        np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8) for column in columns
    )
    planes = np.empty((sum(widths), len(columns[0])), np.uint8)
    np.concatenate(
        [values.T[:width] for values, width in zip(column_bytes, widths)], out=planes
    )
    return pa.array(
        [
            widths + planes[:, start:end].copy().tobytes()
            for start, end in _bounds(counts)
        ],
        pa.binary(),
    )


def unpack_trimmed_columns(
    blobs: pa.ChunkedArray, counts: np.ndarray, n_columns: int
) -> np.ndarray:
    """Unpack blobs written by ``pack_trimmed_columns``, concatenating each column across blobs."""
    planes = np.zeros((8 * n_columns, counts.sum()), np.uint8)
    plane_indices = {}
    for blob, (start, end) in zip(blobs.to_numpy(), _bounds(counts)):
        if (widths := blob[:n_columns]) not in plane_indices:
            plane_indices[widths] = np.flatnonzero(
                np.arange(8) < np.frombuffer(widths, np.uint8)[:, None]
            )
        planes[plane_indices[widths], start:end] = np.frombuffer(blob, np.uint8)[
            n_columns:
        ].reshape(-1, end - start)
    columns = np.zeros((n_columns, counts.sum(), 8), np.uint8)
    for plane in set().union(*plane_indices.values()):
        columns[plane // 8, :, plane % 8] = planes[plane]
    return columns.view(np.int64)[:, :, 0]


def _bounds(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise([0, *np.cumsum(counts).tolist()])


def combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash, using the SplitMix64 mixing constants."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    shifted = np.empty_like(mixed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= np.right_shift(mixed, shift, out=shifted)
        mixed *= np.uint64(factor)
    mixed ^= np.right_shift(mixed, 31, out=shifted)
    return mixed
