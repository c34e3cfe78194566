"""Test item-based predictions on synthetic ratings that exceed the per-task row limit."""

import random
from unittest.mock import patch

import pytest

from kinrate.models.neighborhood import ItemNeighborhood
from kinrate.operators import blocks
from kinrate.runtime.settings import HOT_KEY_ROWS, TASK_ROWS
from kinrate.sources.tables import SCHEMAS
from tests.plain import ReferenceItemModel
from tests.support import (
    assert_same_rows,
    create_dataframe,
    recording_writes,
    create_session,
    get_shuffle_schemas,
)

rng = random.Random(3)
PAIRS = [(f"u{rng.randrange(200)}", f"b{rng.randrange(60)}") for _ in range(600)]
PAIRS += [
    (f"u{user}", hot_key)
    for hot_key in ("hot", "hot too")
    for user in rng.sample(range(200), 150)
]
RATINGS = [
    (*pair, rng.choice([1, 2, 3, 4.5, 5])) for pair in [*PAIRS, ("loner", "remote")]
]
REFERENCE_MODEL = ReferenceItemModel(RATINGS)
ASKED = [
    (f"u{user}", business)
    for user in range(0, 210, 5)
    for business in ("hot", f"b{user % 63}")
]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model in a session with two hot business keys, small blocks and automatic broadcast joins disabled."""
    settings = {
        HOT_KEY_ROWS: "120",
        TASK_ROWS: "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    rows = [(seq, *row) for seq, row in enumerate(RATINGS)]
    return ItemNeighborhood.fit(
        create_dataframe(create_session(spark, settings), rows, SCHEMAS["ratings"])
    )


def get_prediction_shuffles(model, request_pairs):
    requests = create_dataframe(
        model.matrix.cells.sparkSession,
        request_pairs,
        "user_id string, business_id string",
    )
    with recording_writes() as written_dfs, patch.object(blocks, "PIECE_ROWS", 20):
        predictions = model.predict(requests)
    assert_same_rows(
        predictions.drop("basis"),
        [(*pair, *REFERENCE_MODEL.answer(*pair)) for pair in request_pairs],
    )
    return get_shuffle_schemas(predictions, *written_dfs)


@pytest.mark.parametrize(
    "asked",
    [ASKED + ASKED[:3], [("loner", "b1"), ("loner", "remote")]],
    ids=["many", "unlinked"],
)
def test_predict_does_not_shuffle_exploded_user_history(model, asked):
    assert not any(
        schema.keys() & {"neighbor", "owner_list"}
        for schema in get_prediction_shuffles(model, asked)
    )


def test_predict_falls_back_to_joins_when_user_exceeds_block_limit(model):
    user = max(
        REFERENCE_MODEL.histories, key=lambda user: len(REFERENCE_MODEL.histories[user])
    )
    assert any(
        "neighbor" in schema
        for schema in get_prediction_shuffles(
            model, [(user, f"b{n}") for n in range(60)]
        )
    )
