"""Test model-based and iterative queries against reference solutions, invariants and held-out ratings."""

import numpy as np
import pandas as pd
import pytest
from kinrate.models.features import FEATURES
from kinrate.plans.features import feature_quantiles
from kinrate.plans.history import dense_rating_core
from tests.support import assert_same_rows, parametrize_datasets

PAIR_COLUMNS = ["user_id", "business_id"]
FEATURE_NAMES = list(FEATURES)


def get_valid_ratings(dataset):
    ratings = dataset.table("ratings").dropna()
    return ratings[ratings.stars.between(1, 5)]


def get_latest_ratings(dataset):
    return (
        get_valid_ratings(dataset)
        .sort_values("seq")
        .drop_duplicates(PAIR_COLUMNS, keep="last")
    )


def with_features(dataset, df):
    for entity in ("user", "business"):
        join_key = f"{entity}_id"
        profiles = (
            dataset.table(f"{entity}_profiles")
            .dropna(subset=join_key)
            .sort_values("seq")
            .drop(columns="seq")
        )
        profiles = profiles.rename(
            columns={name: f"{entity}_{name}" for name in ("review_count", "stars")}
        )
        df = df.merge(
            profiles.drop_duplicates(join_key, keep="last"), on=join_key, how="left"
        )
    return df.assign(is_complete=np.isfinite(df[FEATURE_NAMES]).all(axis=1))


def get_training_rows(dataset):
    df = with_features(dataset, get_valid_ratings(dataset))
    return df[df.is_complete]


def join_requests_to_predictions(dataset, query):
    """Join requests to the query's predictions, asserting a one-to-one match."""
    requests = dataset.table("rating_requests")
    predictions = dataset.frame(query)
    joined = requests.merge(
        predictions, on=["seq", *PAIR_COLUMNS], validate="one_to_one"
    )
    assert len(joined) == len(requests) == len(predictions)
    return joined


def rmse(df, prediction):
    return np.sqrt(((df.stars - prediction)[df.stars.between(1, 5)] ** 2).mean())


@parametrize_datasets(dense_rating_core, on=["stored", "awkward", "empty"])
def test_dense_rating_core_matches_iterative_pruning(dataset):
    core = get_latest_ratings(dataset)
    previous_count = None
    while len(core) != previous_count:
        previous_count = len(core)
        for key in PAIR_COLUMNS:
            core = core[core.groupby(key).seq.transform("size") >= 5]
    assert_same_rows(
        dataset.frame(dense_rating_core).to_numpy(),
        core[[*PAIR_COLUMNS, "stars"]].to_numpy(),
    )


@parametrize_datasets(feature_quantiles)
def test_quantiles_are_training_values_within_rank_tolerance(dataset):
    train = get_training_rows(dataset)
    quantiles = dataset.frame(feature_quantiles)
    for feature in FEATURES:
        values = np.sort(train[feature])
        cut_points = quantiles[quantiles.feature == feature].sort_values("pct")
        assert list(cut_points.pct) == list(range(1, 100))
        assert (
            cut_points.cut_value.is_monotonic_increasing
            and cut_points.cut_value.isin(values).all()
        )
        assert (
            values.searchsorted(cut_points.cut_value, "left")
            <= (cut_points.pct + 0.5) / 100 * len(values) + 1
        ).all()
        assert (
            values.searchsorted(cut_points.cut_value, "right")
            >= (cut_points.pct - 0.5) / 100 * len(values) - 1
        ).all()
