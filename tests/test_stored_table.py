"""Tests that StoredTable commits are atomic, idempotent and efficient."""

import pytest
from pyspark.sql import functions as F

from kinrate.sources import stored
from kinrate.sources.stored import StoredTable, superseded_paths
from tests.support import (
    assert_same_rows,
    count_scanned_bytes,
    create_dataframe,
    recording_scans,
)

SCHEMA = "key bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), SCHEMA, ["key"])


def rows(spark, *pairs):
    return create_dataframe(spark, pairs, SCHEMA)


def test_upserts_insert_update_and_delete(spark, table):
    assert table.is_new() and table.read().isEmpty()
    table.replace(rows(spark, (1, "a"), (2, "b"), (3, "c")))
    snapshot_df = table.read()
    table.upsert(
        rows(spark, (2, None), (4, "d")), delete=rows(spark, (1, None), (3, None))
    )
    table.upsert(rows(spark, (3, "back"), (4, "e")))
    assert_same_rows(table.read(), [(2, None), (3, "back"), (4, "e")])
    assert_same_rows(snapshot_df, [(1, "a"), (2, "b"), (3, "c")])
    table.replace(rows(spark, (9, "only")))
    assert_same_rows(table.read(), [(9, "only")])


def test_append_skips_duplicate_and_stale_versions(spark, tmp_path):
    log_table = StoredTable(spark, str(tmp_path), SCHEMA)
    for version in (1, 1, 3, 2, 3):
        log_table.append(rows(spark, (version, "row")), version)
    assert_same_rows(log_table.read(), [(1, "row"), (3, "row")])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(rows(spark, (1, "a")))
    failing_df = spark.range(6).select(
        F.col("id").alias("key"), F.expr("if(id = 5, raise_error('lost'), 'new') value")
    )
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert_same_rows(table.read(), [(1, "a")])


@pytest.mark.parametrize("n_base_rows", [5, 20_000])
def test_compaction_preserves_rows_and_retains_files_from_other_runs(
    spark, table, tmp_path, monkeypatch, n_base_rows
):
    monkeypatch.setattr(stored, "MAX_SEGMENTS", 2)
    table.replace(
        spark.range(n_base_rows).selectExpr("id as key", "md5(string(id)) as value")
    )
    (base_segment,) = tmp_path.glob("data-*")
    later_run_table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
    for step in range(1, 5):
        later_run_table.upsert(
            rows(spark, (0, f"step {step}")), delete=rows(spark, (step, None))
        )
    assert_same_rows(table.read().filter("key < 5"), [(0, "step 4")])
    assert table.read().count() == n_base_rows - 4
    assert base_segment.exists() and len(list(tmp_path.glob("data-*"))) <= 5
    still_reads_base = any(
        base_segment.name in file_path for file_path in table.read().inputFiles()
    )
    assert still_reads_base == (n_base_rows > 5)


def test_superseded_paths_lists_obsolete_files_from_earlier_runs(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_SEGMENTS", 2)
    for step in range(4):
        StoredTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(
            rows(spark, (step, "row"))
        )
    (tmp_path / "data-stopped").mkdir()
    obsolete_paths = superseded_paths(spark, str(tmp_path))
    active_segments = {
        file_path.split("/")[-2] for file_path in table.read().inputFiles()
    }
    paths = [*tmp_path.glob("data-*"), *tmp_path.glob("_commits/0*")]
    assert sorted(obsolete_paths) == sorted(
        str(path) for path in paths if path.name.split(".")[-1] not in active_segments
    )
    assert len(obsolete_paths) == 2 * 3 + 1
    with pytest.raises(FileNotFoundError):
        superseded_paths(spark, str(tmp_path / "data-stopped"))


def test_lookup_prunes_partitions_across_commits_of_different_sizes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], spread_by="key")
    table.replace(spark.range(20_000).selectExpr("id AS key", "'first' AS value"))
    table.upsert(
        spark.range(2, 5000).selectExpr("id AS key", "'second' AS value"),
        delete=rows(spark, (1, None)),
    )
    table.upsert(rows(spark, (3, "third")), delete=rows(spark, (4, None)))
    assert sorted(
        len(list(segment.glob("part=*"))) for segment in tmp_path.glob("data-*")
    ) == [0, 32, 64]
    with recording_scans() as scans:
        matched_df = table.matching(
            create_dataframe(
                spark, [(key,) for key in (0, 0, 1, 2, 3, 4, None)], "key int"
            )
        )
    assert_same_rows(matched_df, [(0, "first"), (2, "second"), (3, "third")])
    assert count_scanned_bytes(scans) < 0.15 * sum(
        path.stat().st_size for path in tmp_path.rglob("*.parquet")
    )
    assert sum(len(scan.inputFiles()) for scan in scans) < 0.2 * len(
        list(tmp_path.rglob("*.parquet"))
    )
    assert table.matching(rows(spark)).isEmpty() and table.read().count() == 20_000 - 2
