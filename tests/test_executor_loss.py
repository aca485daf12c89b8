"""Test that jobs return correct results under repeated executor loss."""

import pytest

from haulbook.catalog import get_equivalent_sql, get_jobs
from tests.support import assert_same_rows, simulate_executor_loss, run_sql


def test_simulated_executor_loss_forces_recomputation(spark):
    rows_processed = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.range(10, numSlices=1).map(
        lambda n: (n, rows_processed.add(1))
    )
    shuffled_rdd = rdd.partitionBy(1).cache()
    shuffled_rdd.count()

    simulate_executor_loss(spark)

    assert (shuffled_rdd.count(), rows_processed.value) == (10, 20)
    shuffled_rdd.unpersist()


@pytest.mark.parametrize("name", ["delivery_job", "material_abc", "stream_bonus_match"])
def test_job_recovers_from_repeated_executor_loss(
    cramped_spark, awkward_dir, repeated_losses, name
):
    job = get_jobs()[name]
    assert_same_rows(
        job(cramped_spark, awkward_dir), run_sql(awkward_dir, get_equivalent_sql(job))
    )
