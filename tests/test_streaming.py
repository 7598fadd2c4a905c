"""Tests that streaming output is unaffected by micro-batch boundaries, arrival order, failures and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from riskframe.plans import features_sql
from riskframe.plans.features import build_history_rollups
from riskframe.streaming import applications, monitors, results_sql
from riskframe.streaming.runner import STATE_STORE_SETTINGS, Pace
from tests.support import assert_matches_sql, get_file_mtimes

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
EVERY_SECOND = Pace(interval="1 second")

STREAMS = {
    monitors.stream_bureau_rollup: ("bureau", features_sql.BUREAU_ROLLUP),
    monitors.stream_tier_monitor: ("prior_scores", results_sql.TIER_SUMMARY),
    monitors.stream_daily_quality: ("application_feed", results_sql.DAILY_QUALITY),
    applications.stream_clean_applications: (
        "application_feed",
        results_sql.FEATURE_LOG,
    ),
}


def run_with_crash_recovery(
    job, spark, tables_dir: str, source_table: str, folder: Path, **options
):
    """Stream a table's last file, clear the commit log to simulate a crash, and restart with the remaining files."""
    source = folder / "source"
    destination = folder / "destination"
    shutil.copytree(
        tables_dir, source, ignore=shutil.ignore_patterns(f"{source_table}.parquet")
    )
    input_dir = source / f"{source_table}.parquet"
    input_dir.mkdir()
    *remaining_files, initial_file = sorted(Path(tables_dir, input_dir.name).iterdir())

    shutil.copy(initial_file, input_dir)
    job(spark, str(source), str(destination), ONE_FILE_PER_BATCH, **options)
    [commits_dir] = destination.glob("*/_progress/commits")
    for commit_file in commits_dir.iterdir():
        commit_file.unlink()

    for file in remaining_files:
        shutil.copy(file, input_dir)
    return job(spark, str(source), str(destination), ONE_FILE_PER_BATCH, **options)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_restart_preserves_exactly_once_semantics(spark, awkward, tmp_path, check_job):
    def check(job):
        source_table, expected_sql = STREAMS[job]
        result_df = run_with_crash_recovery(
            job, spark, awkward, source_table, tmp_path / job.__name__
        )
        assert_matches_sql(result_df, expected_sql, awkward)

    check_job(check)


def test_restart_recomputes_only_changed_history_rollups(spark, awkward, tmp_path):
    source = shutil.copytree(awkward, tmp_path / "source")
    history_dir = tmp_path / "live" / "history"

    def run_and_get_mtimes() -> list[dict]:
        applications.stream_clean_applications(
            spark, str(source), str(history_dir.parent)
        )
        return [
            get_file_mtimes(history_dir / f"{prefix}_has_history.parquet")
            for prefix in ("bur", "prev")
        ]

    initial_mtimes = run_and_get_mtimes()
    assert all(initial_mtimes) and run_and_get_mtimes() == initial_mtimes
    bureau_dir = source / "bureau.parquet"
    shutil.copy(min(bureau_dir.iterdir()), bureau_dir / "later.parquet")
    assert [
        current == initial
        for current, initial in zip(run_and_get_mtimes(), initial_mtimes)
    ] == [False, True]


def test_uses_off_heap_state_store_without_changing_session_config(
    spark, awkward, tmp_path
):
    monitors.stream_daily_quality(spark, awkward, str(tmp_path))
    assert list(tmp_path.rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_stream_without_input_returns_empty_table(spark, awkward, tmp_path):
    shutil.copytree(
        awkward,
        tmp_path,
        ignore=shutil.ignore_patterns("*_feed.parquet"),
        dirs_exist_ok=True,
    )
    (tmp_path / "application_feed.parquet").mkdir()
    assert monitors.stream_daily_quality(spark, str(tmp_path)).isEmpty()
    assert applications.stream_clean_applications(spark, str(tmp_path)).isEmpty()


def test_running_stream_picks_up_new_files(spark, awkward, tmp_path):
    input_dir = tmp_path / "bureau.parquet"
    input_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitors.stream_bureau_rollup, spark, str(tmp_path), pace=EVERY_SECOND
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            for file in Path(awkward, input_dir.name).iterdir():
                (input_dir / file.name).hardlink_to(file)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), features_sql.BUREAU_ROLLUP, awkward)
