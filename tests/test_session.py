import threading
from pathlib import Path
from unittest import mock

import pytest

from skyledger import session
from tests.settings import settings


def make_stub_session(master: str, checkpoint_dir: str | None):
    """A session that knows only where it runs and what `spark.checkpoint.dir` is."""
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_work_paths_are_unique_and_under_configured_checkpoint_dir():
    spark = make_stub_session("yarn", "hdfs:///scratch/")
    first_path, second_path = (session.new_work_path(spark, "trial") for _ in range(2))
    assert first_path.startswith("hdfs:///scratch/trial-") and first_path != second_path


def test_temp_dir_fallback_requires_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(make_stub_session("yarn", None))

    local_spark = make_stub_session("local[2]", None)
    session.shared_folder(local_spark)
    assert Path(*local_spark.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_configure_preserves_explicit_session_settings(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {key: "false"}):
        assert session.configure(spark).conf.get(key) == "false"
    assert session.configure(spark).conf.get(key) == "true"


def test_steps_run_concurrently_and_propagate_exceptions(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(session.run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
