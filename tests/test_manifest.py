"""Test ingestion of rating files redelivered under the same name. All file contents are synthetic."""

import os

import pytest

from kinrate.jobs.loading import RatingArchive
from tests.support import assert_same_rows, stopping_at

MONDAY_LINES = ["user,business,stars", "u1,A,1", "broken", "u2,A,2"]
TUESDAY_LINES = ["user,business,stars", "u1,A,3", "bad,A,", "u3,B,4"]


@pytest.fixture
def archive(spark, tmp_path):
    return RatingArchive(spark, str(tmp_path / "archive"))


@pytest.fixture
def deliver(tmp_path):
    """Return a function that overwrites the input file and advances its mtime by a minute unless `keep_mtime` is set."""
    path = tmp_path / "new ratings [1].csv"
    mtimes = [1_700_000_000]

    def write_file(lines, keep_mtime=False):
        path.write_text("".join(f"{line}\n" for line in lines))
        mtimes.append(mtimes[-1] + (0 if keep_mtime else 60))
        os.utime(path, (mtimes[-1], mtimes[-1]))
        return str(tmp_path / "new*")

    return write_file


def outcome(report):
    (row,) = report.collect()
    return row.outcome, row.edition, row.n_lines


def collect_ordered_stars(ratings):
    return [row.stars for row in ratings.orderBy("seq").collect()]


def test_replaced_file_creates_new_version_and_replay_is_idempotent(archive, deliver):
    assert outcome(archive.load(deliver(MONDAY_LINES))) == ("new", 1, 4)
    input_glob = deliver(TUESDAY_LINES)
    assert outcome(archive.load(input_glob)) == ("replaced", 2, 4)
    assert outcome(archive.load(input_glob)) == ("untouched", 2, 4)
    assert outcome(archive.load(deliver(MONDAY_LINES))) == ("replayed", 1, 4)
    assert collect_ordered_stars(archive.ratings.read()) == [1, 2, 3, 4]
    assert collect_ordered_stars(
        archive.without_superseded(archive.ratings.read())
    ) == [3, 4]
    assert_same_rows(
        archive.quarantine.read().select("edition", "line"),
        [(1, "broken"), (2, "bad,A,")],
    )


def test_appended_file_loads_only_new_lines_after_interrupted_load(archive, deliver):
    with stopping_at(archive.headers):
        archive.load(deliver(MONDAY_LINES))
    assert outcome(archive.load(deliver([*MONDAY_LINES, "u2,A,2", "u4,C,5"]))) == (
        "grown",
        1,
        6,
    )
    assert collect_ordered_stars(archive.ratings.read()) == [1, 2, 2, 5]
    assert sorted(row.line_no for row in archive.outcomes().collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_empty_file_or_empty_file_list_loads_nothing(archive, deliver):
    assert (
        archive.load(deliver([])).isEmpty()
        and archive.load([]).isEmpty()
        and archive.ratings.is_new()
    )
