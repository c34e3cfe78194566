"""Validation rules for ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 1.0
MAX_STARS = 5.0

PAIR = ("user_id", "business_id")


def has_ids() -> Column:
    """Return true if both ``user_id`` and ``business_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("business_id").isNotNull()


def has_valid_stars() -> Column:
    """Return true if ``stars`` is within the rating range; false for null and NaN."""
    return F.col("stars").isNotNull() & F.col("stars").between(MIN_STARS, MAX_STARS)


def is_valid_rating() -> Column:
    """Return true if a rating has both IDs and valid stars, and so can be used for training."""
    return has_ids() & has_valid_stars()


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value.cast("double")) < float("inf"))


def clip_to_scale(stars: Column) -> Column:
    """Clip a prediction to the rating range, preserving nulls."""
    return (
        F.when(stars < MIN_STARS, MIN_STARS)
        .when(stars > MAX_STARS, MAX_STARS)
        .otherwise(stars)
    )


def event_order() -> Column:
    """Return a sort key that orders feed events oldest first: by device time (nulls first), then by event ID."""
    return F.struct("rated_at", "event_id")
