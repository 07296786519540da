"""Test the helpers for running jobs on an externally managed SparkSession."""

import pytest

from lapledger.session import (
    SHUFFLE_PARTITIONS_KEY,
    fallback_settings,
    get_static_partition_count,
    run_concurrently,
)


def test_fallback_settings_respect_existing_config_and_are_unset_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with pytest.raises(OSError), fallback_settings(
        spark, {unset_key: "7", SHUFFLE_PARTITIONS_KEY: "99"}
    ):
        assert (spark.conf.get(unset_key), spark.conf.get(SHUFFLE_PARTITIONS_KEY)) == (
            "7",
            "8",
        )
        raise OSError("made-up outage")
    assert spark.conf.get(unset_key, None) is None


def test_static_partition_count_uses_config_or_default_parallelism(spark, configure):
    configure({SHUFFLE_PARTITIONS_KEY: "200"})
    assert get_static_partition_count(spark) == 200
    spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
    assert get_static_partition_count(spark) == spark.sparkContext.defaultParallelism


def test_run_concurrently_preserves_order_and_propagates_job_description_and_errors(
    spark,
):
    sc = spark.sparkContext

    def run_job(divisor):
        return spark.range(10 // divisor).count(), sc.getLocalProperty(
            "spark.job.description"
        )

    sc.setJobDescription("nightly")
    try:
        assert run_concurrently(spark, run_job, [1, 5, 2]) == [
            (10, "nightly"),
            (2, "nightly"),
            (5, "nightly"),
        ]
    finally:
        sc.setJobDescription(None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_job, [1, 0])
