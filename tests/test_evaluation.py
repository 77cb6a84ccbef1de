"""Test metrics, curves and sketches against hand-computed and brute-force results."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from offblock.functions.metrics import ErrorCosts
from offblock.functions.numeric import binarize
from offblock.operators import sketches
from offblock.operators.classification import class_report, confusion_totals
from offblock.operators.curves import ThresholdSweep
from offblock.plans.forecasts import build_metric_columns
from offblock.plans.rules import FORECAST_COSTS
from offblock.queries import evaluation, exploration, patterns
from offblock.sources.tables import create_local_dataframe
from tests.support import (
    pair_counting_auc,
    physical_plan,
    read_pandas_table,
    sample_dir,
)

TEN_LABELS = [1, 1, 0, 1, 1, 0, 0, 0, 0, 0]
TEN_SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.5, 0.3, 0.2, 0.1, 0.0]


@pytest.fixture(scope="module")
def ten_rows(spark):
    df = create_local_dataframe(
        spark, zip(TEN_LABELS, TEN_SCORES), "label int, score double"
    )
    return df.withColumn("prediction", binarize(col("score"), 0.5))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def assert_is_quantile(estimate, values, probability, rank_error=0.001):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def test_metrics_match_hand_computed_values(ten_rows):
    totals_df = confusion_totals(ten_rows)
    assert totals_df.withColumns(
        build_metric_columns()
    ).first().asDict() == pytest.approx(
        {
            **{
                "tp": 3,
                "fn": 1,
                "fp": 1,
                "tn": 5,
                "scored_rows": 10,
                "delayed_rows": 4,
            },
            **{"f1": 0.75, "balanced_accuracy": 19 / 24},
            **{"expected_cost": 13.16, "flag_none_cost": 32.52, "flag_all_cost": 6.94},
        }
    )
    assert class_report(totals_df).where(
        "line = 'weighted'"
    ).first().f1 == pytest.approx(0.8)


def test_curves_match_hand_computed_values(ten_rows):
    sweep = ThresholdSweep(ten_rows)
    assert sweep.roc_area().first() == (4, 6, 0.875)
    [cheapest] = sweep.cost_curve(FORECAST_COSTS).where("is_cheapest").collect()
    assert (cheapest.threshold, cheapest.expected_cost) == pytest.approx((0.3, 6.74))


def test_min_cost_thresholds_match_brute_force_for_many_scenarios(ten_rows):
    scenarios = {
        str(tenths): ErrorCosts(fn=Decimal(tenths) / 10, fp=Decimal("0.7"))
        for tenths in range(35)
    }

    def compute_cost(costs, threshold):
        outcomes = [
            (label, score > threshold) for label, score in zip(TEN_LABELS, TEN_SCORES)
        ]
        return costs.fn * outcomes.count((1, False)) + costs.fp * outcomes.count(
            (0, True)
        )

    result_df = ThresholdSweep(ten_rows).cheapest_by_scenario(scenarios.items())
    assert dict(result_df.select("scenario", "threshold").collect()) == {
        name: min(
            [*TEN_SCORES, -1.0], key=lambda threshold: compute_cost(costs, threshold)
        )
        for name, costs in scenarios.items()
    }


def test_approx_roc_auc_handles_clustered_tied_and_extreme_scores(spark):
    rng = np.random.default_rng(3)
    label = (rng.random(40_000) < 0.1).astype(int)
    signal = rng.normal(size=len(label)) + label
    distributions = {
        "crowded": 0.5 + signal * 1e-13,
        "tied": signal // 1,
        "huge": np.exp(signal * 90),
    }
    frames = [
        pd.DataFrame({"shape": key, "label": label, "score": distributions[key]})
        for key in distributions
    ]
    df = spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(frames, ignore_index=True))
    )
    for row in sketches.approx_roc_auc_by_group(df, ["shape"]).collect():
        assert row.roc_auc == pytest.approx(
            pair_counting_auc(label, distributions[row.shape]), abs=0.002
        )


def test_approx_roc_auc_per_month(spark, data_dir):
    scores = read_pandas_table(data_dir, "flight_scores").dropna(
        subset=["label", "score"]
    )
    monthly_groups = scores.groupby(
        ["model", scores.scored_at.dt.to_period("M").dt.start_time.dt.date]
    )
    actual = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert len(actual) == monthly_groups.ngroups
    for row in actual:
        group = monthly_groups.get_group((row.model, row.month_start))
        assert (row.delayed_rows, row.punctual_rows) == (
            group.label.sum(),
            (1 - group.label).sum(),
        )
        assert row.roc_auc == pytest.approx(
            pair_counting_auc(group.label, group.score), abs=0.002
        )


def test_approx_cost_curve_is_exact_at_its_thresholds(spark, data_dir):
    scores = read_pandas_table(data_dir, "flight_scores").dropna(
        subset=["label", "score"]
    )
    actual = (
        evaluation.approx_cost_curve(spark, data_dir).toPandas().sort_values("percent")
    )
    assert set(actual.model) == set(scores.model)
    for model, group in scores.groupby("model"):
        curve = actual[actual.model == model]
        values = group.score.to_numpy()
        assert curve.percent.tolist() == list(range(101))
        assert curve.threshold.is_monotonic_increasing
        assert curve.threshold.iloc[[0, -1]].tolist() == [
            values.min() - 1,
            values.max(),
        ]
        for row in curve.itertuples():
            flagged = values > row.threshold
            delayed = group.label.to_numpy() == 1
            confusion_counts = [
                sum(flagged & delayed),
                sum(~flagged & delayed),
                sum(flagged & ~delayed),
            ]
            assert [row.tp, row.fn, row.fp, row.scored_rows] == [
                *confusion_counts,
                len(group),
            ]
            assert row.expected_cost == pytest.approx(
                np.dot(confusion_counts, [16.6, 81.3, 0.5]) / len(group)
            )
            if row.percent:
                assert_is_quantile(row.threshold, values, row.percent / 100)


def test_approx_table_profile(spark, data_dir):
    flights = read_pandas_table(data_dir, "flights").drop(columns="flight_id")
    actual = exploration.approx_table_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(flights.columns)
    for name, count, distinct_count, *quartiles in actual:
        values = flights[name].dropna()
        assert count == len(values)
        assert distinct_count == pytest.approx(values.nunique(), rel=0.03)
        if values.dtype == object or values.empty:
            assert quartiles == [None] * 3
        else:
            for estimate, probability in zip(quartiles, [0.25, 0.5, 0.75]):
                assert_is_quantile(estimate, values, probability)


def test_profile_merges_in_two_stages_within_error_bounds(spark):
    num_rows = 600_000
    df = spark.range(num_rows, numPartitions=40).selectExpr(
        "id",
        "pow(id % 1000, 3) AS skewed",
        "string(id % 50000) AS code",
        "double(NULL) AS unknown",
    )
    profile_df = sketches.approx_profile(df, sketch_size=1024, tasks_per_merge=6)
    plan = physical_plan(profile_df)
    assert "SinglePartition" not in plan
    assert "hashpartitioning(_bundle" in plan and "hashpartitioning(column_name" in plan

    actual = {row.column_name: row for row in profile_df.collect()}
    assert actual["unknown"][1:] == (0, 0, None, None, None)
    for name, distinct_count in {
        "id": num_rows,
        "skewed": 1000,
        "code": 50_000,
    }.items():
        assert actual[name].value_count == num_rows
        assert actual[name].distinct_values == pytest.approx(distinct_count, rel=0.03)
    expected_ranks = pytest.approx([0.25, 0.5, 0.75], abs=0.005)
    assert [value / num_rows for value in actual["id"][3:]] == expected_ranks
    assert [value ** (1 / 3) / 1000 for value in actual["skewed"][3:]] == expected_ranks


def test_hot_key_sketches_merge_in_two_stages(spark):
    df = spark.range(300_000, numPartitions=40).selectExpr("id % 3 = 0 AS hot", "id")
    summary_df = sketches.sketch_groups(
        df, ["hot"], "id", [0.1, 0.9], ["id"], tasks_per_merge=6
    )
    assert physical_plan(summary_df).count("Exchange hashpartitioning") == 2
    hot_group = summary_df.where("hot").first()
    assert (hot_group.value_count, hot_group.minimum, hot_group.maximum) == (
        100_000,
        0,
        299_997,
    )
    assert hot_group.quantiles == pytest.approx([30_000, 270_000], abs=300)
    assert hot_group.distinct_id == pytest.approx(100_000, rel=0.03)


def test_approx_delay_quantiles_per_origin(spark, data_dir):
    flights_by_origin = read_pandas_table(data_dir, "flights").groupby("origin")
    actual = patterns.approx_origin_delay_quantiles(spark, data_dir).collect()
    assert len(actual) == flights_by_origin.ngroups
    for origin, count, *quantiles, aircraft_count in actual:
        flights = flights_by_origin.get_group(origin)
        delays = flights.dep_delay.dropna()
        assert count == len(delays)
        assert aircraft_count == pytest.approx(flights.tail_num.nunique(), rel=0.03)
        for estimate, probability in zip(quantiles, [0.5, 0.9, 0.99]):
            if count:
                assert_is_quantile(estimate, delays, probability)
            else:
                assert estimate is None


def test_sketches_handle_empty_tables(spark, empty_dir):
    profile = exploration.approx_table_profile(spark, empty_dir).collect()
    assert [row[1:] for row in profile] == [(0, 0, None, None, None)] * 29
    assert evaluation.approx_roc_auc(spark, empty_dir).isEmpty()
    assert evaluation.approx_cost_curve(spark, empty_dir).isEmpty()
