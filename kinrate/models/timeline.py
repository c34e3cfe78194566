"""Point-in-time features, computed as of each rating so that future data does not leak into training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrate.functions.validity import PAIR, is_valid_rating
from kinrate.operators.matrix import STARS_DECIMAL_TYPE
from kinrate.operators.ranking import running_totals

LINEAGE_COLUMNS = ("source", "source_id")

# Historical ratings have a null arrival time, so they sort first.
ARRIVAL_ORDER = ("received_at", "source_id")

FEATURES = {
    "user_id": ("user_review_count", "average_stars"),
    "business_id": ("business_review_count", "business_stars"),
}


def build_timeline(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the valid ratings from the history and the deduplicated feed, with ``LINEAGE_COLUMNS`` and ``received_at``."""
    history = ratings.filter(is_valid_rating()).selectExpr(
        "'history' source", "seq source_id", *PAIR, "stars"
    )
    events = feed.filter(is_valid_rating()).selectExpr(
        "'feed' source", "event_id source_id", *PAIR, "stars", "received_at"
    )
    return history.unionByName(events.distinct(), allowMissingColumns=True)


def compute_prior_features(ratings: DataFrame) -> DataFrame:
    """Add the count and mean of the user's and the business's prior ratings to each row from ``build_timeline``.

    The row's own stars become its ``label``. The mean is null if there are no prior ratings. Running totals are
    range-partitioned, so a hot business is split across partitions like any other long run of sorted rows.
    """
    df = ratings.withColumns(
        {"n": F.lit(1), "exact": F.col("stars").cast(STARS_DECIMAL_TYPE)}
    )
    for id_column, (count_column, mean_column) in FEATURES.items():
        totals = running_totals(df, [id_column], ARRIVAL_ORDER, ["n", "exact"])
        features = {
            count_column: _exclusive_running_total("n"),
            mean_column: F.try_divide(
                _exclusive_running_total("exact").cast("double"),
                _exclusive_running_total("n"),
            ),
        }
        df = totals.withColumns(features).select(*df.columns, *features)
    feature_columns = (name for pair in FEATURES.values() for name in pair)
    return df.select(
        *LINEAGE_COLUMNS, *PAIR, *feature_columns, F.col("stars").alias("label")
    )


def _exclusive_running_total(column: str) -> Column:
    return F.col(f"{column}_so_far") - F.col(column)
