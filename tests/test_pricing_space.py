"""Test disk usage of cost-based model selection, which ranks one model's scores at a time."""

from offblock.operators.curves import ThresholdSweep
from tests.test_scratch_space import measure_leftover_bytes


def test_threshold_sweep_leaves_no_shuffle_files(spark):
    scored_df = spark.range(5000).selectExpr("sin(id) AS score", "int(id % 2) AS label")
    sweep, shuffle_bytes, _ = measure_leftover_bytes(
        spark, lambda: ThresholdSweep(scored_df)
    )
    assert shuffle_bytes == 0 and sweep.decisions().count() == 5001
