from pathlib import Path
from unittest.mock import Mock

import pytest

from ridecast.session import (
    materialize,
    materialized,
    run_concurrently,
    create_scratch_folder,
)
from ridecast.sources.files import Folder


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (data_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(Folder(spark, data_file).absolute_path()).is_relative_to(
        Folder(spark, checkpoint_dir).absolute_path()
    )


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "step")


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3, numPartitions=1)) as df:
        (data_file,) = df.inputFiles()
        assert df.count() == 3
    assert not Folder(spark, data_file).exists()


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
