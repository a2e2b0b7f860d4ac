"""Tests for how the library modifies the caller's SparkSession configuration."""

from contextlib import ExitStack

import pytest

from gridrisk.session import TUNING_CONFIG, TUNING_ENABLED_KEY, use_small_splits
from gridrisk.sources.tables import read_table

MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def test_small_splits_stay_enabled_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_job:
        first_job.enter_context(use_small_splits(spark))
        with use_small_splits(spark):
            first_job.close()
            assert spark.conf.get(MIN_PARTITION_NUM_KEY, None) is not None
    assert spark.conf.get(MIN_PARTITION_NUM_KEY, None) is None


def test_small_splits_config_is_unset_on_failure(spark):
    with pytest.raises(ValueError), use_small_splits(spark):
        raise ValueError
    assert spark.conf.get(MIN_PARTITION_NUM_KEY, None) is None


def test_small_splits_preserve_user_min_partition_num(spark, configure):
    configure({MIN_PARTITION_NUM_KEY: "3"})
    with use_small_splits(spark):
        assert spark.conf.get(MIN_PARTITION_NUM_KEY) == "3"
    assert spark.conf.get(MIN_PARTITION_NUM_KEY) == "3"


@pytest.mark.parametrize("is_enabled", [True, False])
def test_tuning_is_applied_only_when_enabled(spark, small_data, is_enabled):
    session = spark.newSession()
    session.conf.set(TUNING_ENABLED_KEY, is_enabled)
    read_table(session, small_data, "zone_weather")
    with use_small_splits(session):
        assert {
            session.conf.get(key, None) is not None
            for key in (*TUNING_CONFIG, MIN_PARTITION_NUM_KEY)
        } == {is_enabled}
