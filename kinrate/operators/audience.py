"""Approximate audience sizes from HyperLogLog sketches, which can be merged without the underlying rater ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.functions.validity import has_ids

# 2^14 registers: at most 16 KB per business, with a standard error of about 0.8%.
LOG_REGISTERS = 14


def sketch_audiences(ratings: DataFrame) -> DataFrame:
    """Build one ``sketch`` of distinct raters per ``business_id``."""
    # Sketches ignore empty strings, so hash the id to a number first.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), LOG_REGISTERS)
    return ratings.filter(has_ids()).groupBy("business_id").agg(sketch.alias("sketch"))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the sketches by ``business_id``. A rater who appears in several inputs is counted once."""
    return (
        reduce(DataFrame.unionByName, sketches)
        .groupBy("business_id")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "business_id", F.hll_sketch_estimate("sketch").alias("approx_raters")
    )
