"""Test optional deduplication of rating files redelivered under different names. All ratings are synthetic."""

from kinrate.jobs.loading import LoadPolicy, RatingArchive
from tests.support import stopping_at

FIRST_CSV = "user,business,stars\nu,A,4\nu,B,five\nv,A,2\n"
SECOND_CSV = "user,business,stars\nw,A,1\n"
REORDERED_CSV = "user,business,stars\nv,A,2\nu,B,five\nu,A,4\n"
SKIP_COPIES_POLICY = LoadPolicy(skip_copies=True)


def write_and_load_files(archive, input_dir, policy, **contents):
    input_dir.mkdir(exist_ok=True)
    for name, content in contents.items():
        (input_dir / name).write_text(content)
    return {
        row.source.rsplit("/", 1)[1]: row.outcome
        for row in archive.load(str(input_dir), policy).collect()
    }


def read_stars(archive):
    return [row.stars for row in sorted(archive.ratings.read().collect())]


def test_skips_duplicate_files_within_and_across_batches(spark, tmp_path):
    archive = RatingArchive(spark, str(tmp_path / "archive"))
    assert write_and_load_files(
        archive, tmp_path / "monday", SKIP_COPIES_POLICY, a=FIRST_CSV, b=FIRST_CSV
    ) == {"a": "new", "b": "copied"}
    outcomes = write_and_load_files(
        archive,
        tmp_path / "friday",
        SKIP_COPIES_POLICY,
        a=FIRST_CSV,
        b=SECOND_CSV,
        c=REORDERED_CSV,
    )
    assert outcomes == {"a": "copied", "b": "new", "c": "new"}
    assert (
        read_stars(archive) == [4, 2, 1, 2, 4]
        and archive.quarantine.read().count() == 2
    )
    assert write_and_load_files(archive, tmp_path / "monday", SKIP_COPIES_POLICY) == {
        "a": "untouched",
        "b": "copied",
    }
    assert write_and_load_files(archive, tmp_path / "monday", LoadPolicy()) == {
        "a": "untouched",
        "b": "new",
    }
    assert read_stars(archive) == [4, 2, 1, 2, 4, 4, 2]


def test_deduplication_ignores_files_from_failed_loads(spark, tmp_path):
    archive = RatingArchive(spark, str(tmp_path / "archive"))
    with stopping_at(archive.ratings):
        write_and_load_files(
            archive, tmp_path / "incoming", SKIP_COPIES_POLICY, a=FIRST_CSV
        )
    assert write_and_load_files(
        archive, tmp_path / "retried", SKIP_COPIES_POLICY, a=FIRST_CSV
    ) == {"a": "new"}
    assert read_stars(archive) == [4, 2]
