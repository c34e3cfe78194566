"""Apply Python functions to a text column in size-bounded Arrow batches.

Text is passed to Python as UTF-8 bytes, with nulls as empty bytes. ``bytes.split()`` therefore splits only on
ASCII whitespace (space and U+0009 to U+000D), which is how this package defines word boundaries.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_SIZE = 2 << 20


def text_bytes(text_col: str = "text") -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def slice_by_size(
    values: pa.Array, sizes: pa.Array, limit: int = SLICE_SIZE
) -> Iterator[pa.Array]:
    """Split ``values`` into contiguous slices whose ``sizes`` sum to at most ``limit`` plus the size of one value."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def map_text_slices(
    func: Callable[[list[bytes]], Sequence], result_type: str
) -> Column:
    """Return a column that applies ``func`` to the ``text`` column in slices of a few megabytes."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slice_by_size(batch, pc.binary_length(batch)):
                yield pa.array(func(texts.to_pylist()), arrow_type)

    return F.arrow_udf(process_batches, spark_type)(text_bytes())


def map_texts(func: Callable[[bytes], object], result_type: str) -> Column:
    """Return a column that applies ``func`` to each ``text`` value."""
    return map_text_slices(lambda texts: [func(text) for text in texts], result_type)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of ``struct`` as a column, replacing any column of the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
