"""Test that erasing closed accounts matches a full rebuild and purges their user IDs. All rows are synthetic."""

import pandas as pd
import pytest

from kinrate.cli import main
from kinrate.jobs.erasure import HistoryStore
from kinrate.sources.tables import SCHEMAS
from tests.support import assert_same_rows, create_dataframe, stopping_at

# The users x, y and z have closed their accounts.
RATERS = {
    "parting": "axy",
    "parted": "bxy",
    "joining": "cxz",
    "joined": "cy",
    "emptied": "z",
    "same": "d",
    "twin": "d",
}
RATINGS = [
    (user, business, 5.0 if user in "xyz" else 2.0)
    for business, users in RATERS.items()
    for user in users
]
RATINGS += [("x", None, None), (None, "same", 4.0)]


@pytest.fixture
def store(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "store"))
    store.rebuild(
        create_dataframe(
            spark,
            [(seq, *rating) for seq, rating in enumerate(RATINGS)],
            SCHEMAS["ratings"],
        )
    )
    return store


@pytest.fixture
def profiles(spark):
    return create_dataframe(
        spark, [(user,) for user in [*"aabcd", "X", None]], "user_id string"
    )


def read_stored_user_ids(store_dir):
    tables = (pd.read_parquet(path) for path in store_dir.rglob("*.parquet"))
    return {
        user
        for table in tables
        if "user_id" in table
        for user in table.user_id.dropna()
    }


def test_erasure_recovers_from_failure_and_is_idempotent(store, profiles, tmp_path):
    with stopping_at(store.ratings):
        store.erase_all_but(profiles)
    for n_erased in (8, 0):
        assert (
            sum(row.n_erased for row in store.erase_all_but(profiles).collect())
            == n_erased
        )
        assert_same_rows(
            store.ratings.read().drop("seq"),
            [row for row in RATINGS if row[0] not in set("xyz")],
        )
        assert_same_rows(
            store.pairs.read(), [("joined", "joining", 1.0), ("same", "twin", 1.0)]
        )
        assert_same_rows(
            store.business_means.read(),
            [(name, 1, 1, 2.0) for name in RATERS if name != "emptied"],
        )
        assert (
            read_stored_user_ids(tmp_path / "store") == set("abcd")
            and not store.leftovers()
        )


def test_cli_fails_and_reports_stale_versions_from_previous_run(
    store, profiles, tmp_path
):
    profiles.write.parquet(str(tmp_path / "profiles"))
    stale_paths = [
        str(path)
        for name in ("ratings", "user_means")
        for path in (tmp_path / "store" / name).glob("data-*")
    ]
    with pytest.raises(SystemExit, match="To complete the erasure"):
        main(
            [
                "erase-accounts",
                *(str(tmp_path / name) for name in ("store", "profiles", "report")),
            ]
        )
    assert [path for path in store.leftovers() if "_commits" not in path] == stale_paths
    assert {row.user_id for row in store.user_means.read().collect()} == set("abcd")


def test_cli_initializes_new_store_only_when_history_is_provided(
    spark, profiles, tmp_path
):
    history_df = create_dataframe(
        spark,
        [(seq, *rating) for seq, rating in enumerate(RATINGS)],
        SCHEMAS["ratings"],
    )
    history_df.write.parquet(str(tmp_path / "ratings.parquet"))
    profiles.write.parquet(str(tmp_path / "profiles"))
    command = [
        "erase-accounts",
        *(str(tmp_path / name) for name in ("store", "profiles", "report")),
    ]
    with pytest.raises(SystemExit, match="holds no history"):
        main(command)
    main([*command, "--tables", str(tmp_path)])
    assert read_stored_user_ids(tmp_path / "store") == set("abcd")
    assert pd.read_parquet(tmp_path / "report").n_erased.sum() == 8
