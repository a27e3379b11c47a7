"""Test published tables, the run log and scratch space."""

from itertools import count
from types import SimpleNamespace

import pytest

from tallyhouse.errors import ParameterError
from tallyhouse.session import default_settings
from tallyhouse.sources.scratch import shared_folder
from tallyhouse.sources.tables import local_table


def create_batches_df(spark, *batch_dates):
    return local_table(spark, enumerate(batch_dates), "id int, batch_date date")


def test_shared_folder_requires_configured_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ParameterError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_settings_preserve_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "1", unset_key: "1"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "1")
    assert spark.conf.get(unset_key, None) is None
