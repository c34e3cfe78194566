"""Test shuffle cleanup, which limits long jobs to one step's files on disk at a time. All data is synthetic."""

import time
from pathlib import Path
from kinrate.runtime.scratch import SHUFFLE_CLEANUP, materialize, shuffles_released


def test_materialize_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    materialize(spark.range(100).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before


def test_overlapping_cleanup_contexts_restore_config_on_last_exit(spark):
    session = spark.newSession()
    first_context = shuffles_released(session)
    second_context = shuffles_released(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(SHUFFLE_CLEANUP) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP) == "false"
