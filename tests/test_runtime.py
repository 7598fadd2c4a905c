from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from riskframe import runtime
from riskframe.sources.scratch import Scratch
from riskframe.sources.tables import materialize, replace_table


def make_stub_session(master: str, checkpoint_dir: str | None):
    """Return a stub session and a list recording its setCheckpointDir calls.

    A stub is needed because the checkpoint directory config cannot be changed on a running session.
    """
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={runtime.CHECKPOINT_DIR_KEY: checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_stub_session("yarn", "hdfs:///shared/")
    assert runtime.new_scratch_folder(session).startswith("hdfs:///shared/riskframe-")
    assert recorded_dirs == ["hdfs:///shared/"]


def test_checkpoint_dir_is_required_outside_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_stub_session("yarn", None)[0])
    assert Path(
        runtime.get_shared_folder(make_stub_session("local[2]", None)[0])
    ).is_dir()


def test_job_with_stored_result_cleans_up_only_its_own_intermediates(spark, tmp_path):
    unrelated_df = runtime.checkpoint(spark.range(3))
    shared_dir = Path(urlsplit(runtime.get_shared_folder(spark)).path)
    files_before = set(shared_dir.rglob("part-*"))

    @runtime.releases_intermediates
    def job(spark):
        steps = (
            lambda: runtime.checkpoint(spark.range(2)),
            lambda: materialize(spark.range(3)),
        )
        checkpointed_df, materialized_df = runtime.run_concurrently(spark, *steps)
        with Scratch(spark) as scratch:
            union_df = scratch.store(
                checkpointed_df.union(materialized_df), bucket_by="id"
            )
            assert (
                len(
                    {
                        path.parent
                        for path in set(shared_dir.rglob("part-*")) - files_before
                    }
                )
                == 3
            )
            return replace_table(union_df, str(tmp_path))

    assert job(spark).count() == 5
    assert set(shared_dir.rglob("part-*")) == files_before
    assert unrelated_df.count() == 3


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "ids")) == 5
    with pytest.raises(ValueError, match="at most 4 ids"):
        runtime.collect_bounded(spark.range(5), 4, "ids")


def test_concurrent_steps_preserve_order_and_inherit_scheduler_pool(spark):
    context = spark.sparkContext
    pool_key = "spark.scheduler.pool"
    context.setLocalProperty(pool_key, "nightly")
    try:
        results = runtime.map_concurrently(
            spark, lambda item: (item, context.getLocalProperty(pool_key)), "ab"
        )
    finally:
        context.setLocalProperty(pool_key, None)
    assert results == [("a", "nightly"), ("b", "nightly")]


def test_failed_step_propagates_error_and_cancels_other_steps(spark):
    long_running_df = spark.range(0, 10**15, 1, 1).selectExpr("max(hash(id))")
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, long_running_df.collect, lambda: 1 / 0)
