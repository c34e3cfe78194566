"""Test the latent factor model on a synthetic rating matrix that biases alone cannot explain."""

import random

import pytest
from kinrate.models.biases import BiasModel
from kinrate.models.factors import FactorModel
from kinrate.sources.tables import SCHEMAS
from tests.support import assert_same_rows, create_dataframe, create_session

# Ratings are 5 when the user and business IDs have the same parity and 1 otherwise, so every mean is about 3.
PAIRS = random.Random(1).sample(
    [(user, business) for user in range(60) for business in range(40)], 1500
)
ROWS = [
    (seq, f"u{user}", f"b{business}", 5 - 4 * ((user + business) % 2))
    for seq, (user, business) in enumerate(PAIRS)
]
TRAINING, HELD_OUT = ROWS[:1200], ROWS[1200:]


@pytest.fixture(scope="module")
def model(spark):
    return FactorModel.fit(create_dataframe(spark, TRAINING, SCHEMAS["ratings"]))


def test_factor_model_biases_converge(spark, model):
    requests = create_dataframe(spark, HELD_OUT, SCHEMAS["ratings"])
    assert_same_rows(
        model.biases.predict(requests),
        BiasModel.fit(model.biases.matrix).predict(requests).collect(),
    )


def test_predictions_are_independent_of_shuffle_partition_count(spark, model):
    other_session = create_session(spark, {"spark.sql.shuffle.partitions": "11"})
    refitted = FactorModel.fit(
        create_dataframe(other_session, TRAINING[::-1], SCHEMAS["ratings"])
    )
    expected, actual = (
        dict(
            fitted.predict(create_dataframe(session, HELD_OUT, SCHEMAS["ratings"]))
            .select("seq", "prediction")
            .collect()
        )
        for fitted, session in ((model, spark), (refitted, other_session))
    )
    assert actual == pytest.approx(expected, abs=1e-4)
