"""Test model queries with production settings against accuracy thresholds on held-out flights."""

from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import bit_xor, spark_partition_id, xxhash64

from offblock.ml.training import TrainingSet
from offblock.plans.features import ALL_FEATURES
from offblock.plans.rules import DELAY_CAUSES
from offblock.queries import models, streams
from tests.plain_intake import read_sample_files, validate_lines
from tests.support import (
    cost,
    excess_log_loss,
    pair_counting_auc,
    read_pandas_table,
    sample_dir,
    run_reference_sql,
)

FOREST_SCORES = models.random_forest_scores


@pytest.fixture(scope="module", autouse=True)
def shared_fits():
    """Cache fitted models, since many queries fit the same classifier to the same vectors."""
    model_cache, original_fit = {}, TrainingSet.fit

    def cached_fit(training, classifier):
        if not hasattr(training.learning, "digest"):
            hashes_df = training.learning.select(
                xxhash64("*", spark_partition_id()).alias("row")
            )
            training.learning.digest = hashes_df.agg(bit_xor("row")).first()[0]
        key = training.learning.digest, classifier
        if key not in model_cache:
            model_cache[key] = original_fit(training, classifier)
        return model_cache[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TrainingSet, "fit", cached_fit)
        yield


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def model_flights(data_dir):
    return run_reference_sql(data_dir, "training_split").to_pandas()


@pytest.fixture(scope="module")
def held_out(model_flights):
    return model_flights.query("split == 'test'")


@pytest.fixture(scope="module")
def training_rows(model_flights):
    return model_flights.query("split == 'train'")


@pytest.fixture(scope="module")
def up_to_date(data_dir):
    """Return the usable flights and their labels after upserting all reports."""
    upserted = run_reference_sql(data_dir, "stream_upsert_flights").to_pandas()
    usable = upserted.dropna(subset=["tail_num", "crs_elapsed_time"]).query(
        "tail_num != 'Unknow'"
    )
    return usable.assign(label=(usable.dep_delay > 30).astype(int))


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Return a function that runs a query on first use and caches its result."""
    return cache(lambda query: query(spark, data_dir).toPandas())


def mean_prediction_cost(predictions, labels):
    return np.where(
        labels, np.where(predictions, 16.6, 81.3), np.where(predictions, 0.5, 0)
    ).mean()


def f1_from_counts(row):
    return 2 * row.tp / (2 * row.tp + row.fp + row.fn)


def f1(scored):
    return (
        2
        * sum(scored.label & scored.prediction)
        / sum(scored.label + scored.prediction)
    )


@pytest.mark.parametrize(
    ("query", "threshold", "least_area", "least_f1"),
    [
        (models.logistic_regression_scores, 0.5, 0.77, 0.68),
        (models.linear_svm_scores, 0.0, 0.83, 0.80),
        (models.decision_tree_scores, 0.5, 0.90, 0.83),
        (models.random_forest_scores, 0.5, 0.94, 0.86),
    ],
)
def test_classifiers_score_every_test_flight(
    result_of, held_out, query, threshold, least_area, least_f1
):
    scored = result_of(query)
    assert (
        len(scored.merge(held_out, on=["flight_id", "label"]))
        == len(scored)
        == len(held_out)
    )
    assert (scored.prediction == (scored.score > threshold)).all()
    assert least_area <= pair_counting_auc(scored.label, scored.score) < 0.995
    assert f1(scored) >= least_f1


def test_classifier_comparison_selects_random_forest(result_of, held_out):
    metrics_by_model = {
        row.model: row for row in result_of(models.compare_classifiers).itertuples()
    }
    assert set(metrics_by_model) == {"log_reg", "svm", "dtc", "rfc"}
    for row in metrics_by_model.values():
        assert (row.test_rows, row.delayed_rows) == (
            len(held_out),
            held_out.label.sum(),
        )
        assert row.balanced_accuracy >= 0.68
        assert row.cv_f1 == pytest.approx(row.f1, abs=0.05)
        assert row.expected_cost == pytest.approx(cost(row))
        assert row.is_best == (row.model == "rfc")
    assert min(metrics_by_model.values(), key=cost).model == "rfc"


def test_streaming_scores_predict_reported_outcomes(spark, data_dir):
    responses = streams.stream_score_requests(spark, data_dir).toPandas()
    reported = run_reference_sql(data_dir, "stream_upsert_flights").to_pandas()
    forecasts = (
        responses.dropna()
        .groupby("flight_id", as_index=False)
        .score.mean()
        .merge(reported)
    )
    assert pair_counting_auc(forecasts.dep_delay > 30, forecasts.score) >= 0.57


def test_classifiers_use_same_stratified_folds(result_of, training_rows):
    folds = result_of(models.cross_validated_f1)
    class_counts = training_rows.label.value_counts()
    assert len(folds) == 12
    for row in folds.itertuples():
        holdout_counts = (class_counts + 2 - row.fold) // 3
        assert (row.fold_rows, row.delayed_rows) == (
            holdout_counts.sum(),
            holdout_counts[1],
        )
        assert row.f1 == pytest.approx(f1_from_counts(row))
        assert row.mean_f1 == pytest.approx(folds.f1[folds.model == row.model].mean())
        assert row.mean_f1 >= (0.86 if row.model == "rfc" else 0.68)


def test_coefficients_minimise_regularised_log_loss(result_of, data_dir):
    train = (
        run_reference_sql(data_dir, "scaled_features")
        .to_pandas()
        .query("split == 'train'")
    )
    design_matrix = train.assign(intercept=1.0)[[*ALL_FEATURES, "intercept"]].to_numpy()
    sample_weights = (
        len(train) / 2 / train.groupby("label").label.transform("size").to_numpy()
    )
    result = result_of(models.logistic_regression_coefficients).sort_values("slot")
    assert result.feature.tolist() == [*ALL_FEATURES, "intercept"]
    signed_labels = 2 * train.label.to_numpy() - 1
    coefficients = result.coefficient.to_numpy()
    assert (
        excess_log_loss(coefficients, design_matrix, signed_labels, sample_weights)
        <= 1e-3
    )


def test_top_features_include_carrier_and_late_aircraft_delay(result_of):
    ranking = result_of(models.forest_feature_importance)
    assert ranking.sort_values("slot").feature.tolist() == list(ALL_FEATURES)
    assert ranking.importance.min() >= 0 and ranking.importance.sum() == pytest.approx(
        1
    )
    assert ranking.sort_values("place").importance.is_monotonic_decreasing
    assert set(ranking.query("place <= 3").feature) > {
        "carrier_delay",
        "late_aircraft_delay",
    }


def test_evaluation_metrics_match_default_forest_scores(result_of):
    [row], scored = result_of(models.evaluate_forest).itertuples(), result_of(
        FOREST_SCORES
    )
    assert (row.test_rows, row.delayed_rows) == (len(scored), scored.label.sum())
    assert (
        0.94
        <= row.roc_auc
        == pytest.approx(pair_counting_auc(scored.label, scored.score))
    )
    costs = {row.best_threshold: row.best_cost, 0.5: row.default_cost}
    for threshold, actual in (
        costs | {1: row.flag_none_cost, -1: row.flag_all_cost}
    ).items():
        assert row.best_cost <= actual
        assert actual == pytest.approx(
            mean_prediction_cost(scored.score > threshold, scored.label)
        )
    assert row.top_feature in DELAY_CAUSES


def test_target_leakage_inflates_forest_auc(result_of):
    comparison = result_of(models.outcome_leak_comparison).set_index("feature_set")
    assert comparison.features.to_dict() == {"full": 36, "pre_departure": 30}
    assert comparison.f1["full"] == pytest.approx(f1(result_of(FOREST_SCORES)))
    assert (
        comparison.roc_auc["full"] >= 0.94
        and 0.62 <= comparison.roc_auc["pre_departure"] <= 0.85
    )


def test_backtest_trains_on_prior_months_and_beats_chance(result_of, model_flights):
    backtest = result_of(models.monthly_backtest)
    months = model_flights.flight_month
    assert sorted(start.month for start in backtest.month_start) == [10, 11, 12]
    for row in backtest.itertuples():
        assert row.fit_rows == (months < row.month_start.month).sum()
        assert (
            row.tp + row.fn + row.fp + row.tn == (months == row.month_start.month).sum()
        )
        assert row.balanced_accuracy > 0.58


def test_tuned_threshold_has_lower_cost_than_default(result_of):
    scored = result_of(models.cost_tuned_forest)
    matched = scored.merge(result_of(FOREST_SCORES), on=["flight_id", "label", "score"])
    assert len(matched) == len(scored) == len(result_of(FOREST_SCORES))
    assert scored.threshold.nunique() == 1 and scored.threshold[0] < 0.5
    assert (scored.prediction == (scored.score > scored.threshold)).all()
    default_cost = mean_prediction_cost(scored.score > 0.5, scored.label)
    assert mean_prediction_cost(scored.prediction, scored.label) < default_cost


def test_batch_scoring_uses_saved_threshold(result_of, data_dir):
    accepted = [
        line.flight
        for line in validate_lines(read_sample_files(data_dir))
        if line.flight
    ]
    df = result_of(models.score_flight_table).merge(pd.DataFrame(accepted), "outer")
    assert len(df) == len(accepted)
    assert set(df.threshold) == set(result_of(models.cost_tuned_forest).threshold)
    is_unusable = (
        df.tail_num.isna() | (df.tail_num == "Unknow") | df.crs_elapsed_time.isna()
    )
    assert (df.status == np.where(is_unusable, "skipped", "scored")).all()
    assert (df.score.isna() == is_unusable).all() and (
        df.prediction.isna() == is_unusable
    ).all()

    scored = df[~is_unusable]
    labels = scored.dep_delay > 30
    assert (scored.prediction == (scored.score > scored.threshold)).all()
    assert pair_counting_auc(labels, scored.score) >= 0.94
    default_cost = mean_prediction_cost(scored.score > 0.5, labels)
    assert mean_prediction_cost(scored.prediction, labels) < default_cost


def test_each_cost_scenario_selects_a_model_and_tuning_lowers_cost(
    result_of, data_dir, held_out
):
    result = result_of(models.choose_model_by_prices)
    scenarios = read_pandas_table(data_dir, "error_costs").groupby("scenario")
    defaults = result_of(models.compare_classifiers).set_index("model")
    assert len(result) == 4 * scenarios.ngroups

    def compute_cost(counts, scenario):
        confusion = {
            (1, 1): counts.tp,
            (1, 0): counts.fn,
            (0, 1): counts.fp,
            (0, 0): counts.tn,
        }
        cost_rows = scenarios.get_group(scenario).itertuples()
        return sum(r.cost * confusion[r.label, r.prediction] for r in cost_rows) / len(
            held_out
        )

    for row in result.itertuples():
        assert (row.test_rows, row.delayed_rows) == (
            len(held_out),
            held_out.label.sum(),
        )
        assert row.expected_cost == pytest.approx(compute_cost(row, row.scenario))
        assert row.default_cost == pytest.approx(
            compute_cost(defaults.loc[row.model], row.scenario)
        )
    lowest_cost = (
        result.sort_values(["expected_cost", "model"]).groupby("scenario").head(1)
    )
    assert set(lowest_cost.index) == set(result.query("is_chosen").index)
    totals = result.groupby("model")[["expected_cost", "default_cost"]].sum()
    assert (totals.expected_cost < totals.default_cost).all()


def test_saved_models_reproduce_metrics_and_generalise_to_new_flights(
    result_of, data_dir, up_to_date
):
    metrics = result_of(models.evaluate_saved_models)
    join_keys = ["model", "tp", "fn", "fp", "tn", "f1", "expected_cost"]
    matched = metrics.query("dataset == 'test'").merge(
        result_of(models.compare_classifiers)[join_keys]
    )
    assert (len(metrics), len(matched)) == (8, 4)
    new_flights = up_to_date[
        ~up_to_date.flight_id.isin(read_pandas_table(data_dir, "flights").flight_id)
    ]
    for row in metrics.query("dataset == 'reported'").itertuples():
        assert (row.scored_rows, row.delayed_rows) == (
            len(new_flights),
            new_flights.label.sum(),
        )
    assert (metrics.best_cost <= metrics.expected_cost).all()
    assert (metrics.roc_auc >= np.where(metrics.model == "rfc", 0.93, 0.76)).all()


def test_successive_halving_selects_one_of_54_candidates(result_of, training_rows):
    history = result_of(models.tune_forest)
    assert set(history.first_sample_rows) == {len(training_rows) // 27}
    scores = [history[f"f1_round_{round_index}"] for round_index in range(4)]
    assert [round_scores.count() for round_scores in scores] == [54, 18, 6, 2]
    for prev_scores, next_scores in pairwise(scores):
        assert (
            prev_scores[next_scores.notna()].min()
            >= prev_scores[next_scores.isna()].max()
        )
    assert scores[-1][history.is_winner].tolist() == [scores[-1].max()]
    assert scores[-1].max() >= 0.84


def test_resumed_search_matches_uninterrupted_search(result_of, training_rows):
    trials = result_of(models.resume_forest_search)
    assert len(trials) == 240 and (~trials.resumed).sum() == 150
    assert trials.f1.tolist() == pytest.approx(
        f1_from_counts(trials).fillna(0).tolist()
    )
    param_cols = ["trees", "max_features", "max_depth", "min_split"]
    history = result_of(models.tune_forest).set_index(param_cols)
    for round_index, round_trials in trials.groupby("search_round"):
        by_rank = round_trials.groupby("place")
        row_counts = by_rank[["tp", "fn", "fp", "tn"]].sum().sum(axis=1)
        assert {*row_counts, *round_trials.sample_rows} == {
            len(training_rows) // 27 * 3**round_index
        }
        assert by_rank.f1.mean().round(12).is_monotonic_decreasing
        expected = history[f"f1_round_{round_index}"].dropna().to_dict()
        assert round_trials.groupby(param_cols).f1.mean().to_dict() == pytest.approx(
            expected
        )


def test_calibrated_probabilities_match_observed_rates(result_of, held_out):
    scored = result_of(models.calibrate_classifiers).sort_values("score")
    assert set(scored.model) == {"log_reg", "svm", "dtc", "rfc"}
    for model, df in scored.groupby("model"):
        assert (
            len(df.merge(held_out[["flight_id", "label"]])) == len(df) == len(held_out)
        )
        assert (
            df.probability.is_monotonic_increasing
            and df.probability.between(0, 1).all()
        )
        bin_errors = (
            (df.probability - df.label)
            .groupby(np.minimum(df.probability // 0.1, 9))
            .sum()
        )
        assert bin_errors.abs().sum() / len(df) <= 0.05
        assert pair_counting_auc(df.label, df.probability) >= (
            0.93 if model == "rfc" else 0.76
        )


def test_full_depth_trees_memorise_training_data_and_still_generalise(
    result_of, model_flights
):
    scored = result_of(models.full_depth_models)
    assert len(scored.merge(model_flights)) == len(scored) == len(model_flights)
    train = scored.query("split == 'train'")
    test = scored.query("split == 'test'")
    for column in ("tree_score", "forest_score"):
        assert scored[column].between(0, 1).all()
        assert f1(train.assign(prediction=train[column] > 0.5)) >= 0.99
    assert f1(test.assign(prediction=test.tree_score > 0.5)) >= 0.82
    assert 0.94 <= pair_counting_auc(test.label, test.forest_score) <= 0.995


def test_inbound_delay_and_congestion_features_improve_baseline_auc(
    result_of, data_dir, held_out
):
    scored = result_of(models.turnaround_forecast)
    assert (
        len(scored.merge(held_out[["flight_id", "label"]]))
        == len(scored)
        == len(held_out)
    )
    legs = run_reference_sql(data_dir, "late_aircraft_propagation").to_pandas()
    inbound_delays = (
        legs.query("days_between == 0").set_index("flight_id").previous_arr_delay
    )
    np.testing.assert_array_equal(
        scored.inbound_delay, scored.flight_id.map(inbound_delays)
    )
    assert (scored.prediction == (scored.score > 0.5)).all()
    baseline_auc, auc = (
        pair_counting_auc(scored.label, scored[c]) for c in ("base_score", "score")
    )
    assert 0.62 <= baseline_auc <= auc - 0.01 <= 0.84
    comparison = result_of(models.outcome_leak_comparison).set_index("feature_set")
    assert baseline_auc == pytest.approx(comparison.roc_auc["pre_departure"])


def test_final_model_is_lower_cost_of_default_and_tuned(result_of):
    default, tuned = (
        result_of(models.choose_final_model).sort_values("model").itertuples()
    )
    [best_candidate] = result_of(models.tune_forest).query("is_winner").itertuples()
    for param in ("trees", "max_features", "max_depth", "min_split"):
        assert getattr(tuned, param) == getattr(best_candidate, param)
    assert tuned.cv_f1 == pytest.approx(best_candidate.f1_round_3)
    forest_metrics = result_of(models.compare_classifiers).set_index("model").loc["rfc"]
    assert (default.cv_f1, default.f1) == pytest.approx(
        (forest_metrics.cv_f1, forest_metrics.f1)
    )
    assert min(default.f1, tuned.f1) >= 0.84
    assert tuned.is_chosen == (cost(tuned) < cost(default)) != default.is_chosen


def test_saved_forest_scores_every_reported_flight(result_of, up_to_date):
    scored = result_of(models.score_with_saved_model)
    reported = up_to_date.dropna(subset="report_id")[
        ["flight_id", "report_id", "label"]
    ]
    assert len(scored.merge(reported)) == len(scored) == len(reported)
    assert (scored.prediction == (scored.score > 0.5)).all()
    assert pair_counting_auc(scored.label, scored.score) >= 0.93


def test_current_and_retrained_forests_meet_minimum_f1(
    result_of, training_rows, up_to_date
):
    current, retrained = (
        result_of(models.retrain_on_reports).sort_values("model").itertuples()
    )
    month = up_to_date.flight_year * 12 + up_to_date.flight_month
    assert (current.fit_rows, retrained.fit_rows) == (
        len(training_rows),
        sum(month < month.max()),
    )
    assert current.holdout_rows == retrained.holdout_rows == sum(month == month.max())
    assert min(f1_from_counts(current), f1_from_counts(retrained)) >= 0.82
    assert retrained.is_chosen == (cost(retrained) < cost(current)) != current.is_chosen
