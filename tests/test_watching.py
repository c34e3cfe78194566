"""Tests for batch loading and watching directories of rating files. All file contents are synthetic."""

from unittest.mock import patch

import pytest

from kinrate.jobs import loading
from kinrate.jobs.loading import LoadPolicy
from kinrate.sources.lines import iter_filename_batches, stream_files
from kinrate.streaming.files import RatingFileLoader
from tests.support import create_dataframe


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes rating files with one row per star value and returns their directory."""
    input_dir = tmp_path / "in box"
    input_dir.mkdir()

    def write_rating_files(**stars_by_filename):
        for filename, stars in stars_by_filename.items():
            (input_dir / filename).write_text(
                "user,business,stars\n"
                + "".join(f"u,{filename},{value}\n" for value in stars)
            )
        return str(input_dir)

    return write_rating_files


def read_loaded_ratings(archive):
    return [
        (row.business_id, row.stars, row.edition)
        for row in sorted(archive.ratings.read().collect())
    ]


def get_opened_filenames(read_spy):
    return [
        [path.rsplit("/", 1)[1] for path in call.args[1]]
        for call in read_spy.call_args_list
    ]


def test_watch_reads_only_changed_files_without_searching_archive(
    spark, deliver, tmp_path
):
    loader = RatingFileLoader(spark, str(tmp_path / "state"))
    loader.watch(deliver(grown=[1], replaced=[2], same=[3]))
    with (
        patch.object(loading, "read_ratings", wraps=loading.read_ratings) as read_spy,
        patch.object(
            loading,
            "_lacking_in",
            side_effect=AssertionError("the archive is searched"),
        ),
    ):
        loader.watch(deliver(grown=[1, 4, "bad"], replaced=[4.5]))
    assert get_opened_filenames(read_spy) == [["grown", "replaced"]]
    initial_ratings = [("grown", 1, 1), ("replaced", 2, 1), ("same", 3, 1)]
    assert read_loaded_ratings(loader.archive) == [
        *initial_ratings,
        ("grown", 4, 1),
        ("replaced", 4.5, 2),
    ]
    assert [
        (row.line_no, row.edition) for row in loader.archive.quarantine.read().collect()
    ] == [(4, 1)]


def test_stream_does_not_miss_files_after_manual_load(spark, deliver, tmp_path):
    loader = RatingFileLoader(spark, str(tmp_path / "state"))
    loader.archive.load(deliver(a=[1]))
    loader.catch_up(stream_files(spark, deliver(b=[2])))
    assert read_loaded_ratings(loader.archive) == [("a", 1, 1), ("b", 2, 1)]


def test_batches_contain_each_filename_once_in_sorted_order(spark):
    listing_df = create_dataframe(
        spark, [(filename,) for filename in "dbca"], "source string"
    )
    assert list(iter_filename_batches(listing_df, 2)) == [["a", "b"], ["c", "d"]]
    assert list(iter_filename_batches(listing_df, 3)) == [["a", "b", "c"], ["d"]]
    with pytest.raises(ValueError, match="at least one file"):
        LoadPolicy(files_per_batch=0)
