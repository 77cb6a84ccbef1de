"""Test each job end to end with trees trained on binned rows, bypassing MLlib's caches."""

import pytest

from offblock.jobs import serving
from offblock.ml.classifiers import DecisionTree, RandomForest
from offblock.plans import models
from offblock.plans.features import PRE_DEPARTURE_FEATURES, build_flight_trainer
from offblock.sources.model_store import ModelRegistry, load_model, save_model
from offblock.sources.tables import load_table
from offblock.streaming.forecasts import RequestScorer
from tests.support import assert_same_rows, stop
from tests.test_streaming import run_with_crash_recovery

FOREST = RandomForest(trees=3, max_depth=2)


@pytest.fixture(scope="module", autouse=True)
def every_job_is_large():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("offblock.ml.training.MAX_MLLIB_TREE_ROWS", 0)
        for classifier_cls in (DecisionTree, RandomForest):
            patch.setattr(classifier_cls, "estimator", stop)
        yield


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return lambda name: load_table(spark, small_dir, name)


@pytest.fixture(scope="module")
def saved(spark, table, split, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("saved"))
    trainer = build_flight_trainer(table("airport_types"), PRE_DEPARTURE_FEATURES)
    save_model(spark, trainer.fit(FOREST, split.train), model_dir, "rfc")
    return load_model(spark, model_dir, "rfc")


def test_leakage_comparison_covers_both_feature_sets(table, split):
    rows = models.compare_target_leakage(
        split, table("airport_types"), FOREST
    ).collect()
    num_test_rows = split.test.count()
    assert {(row.features, row.test_rows) for row in rows} == {
        (36, num_test_rows),
        (30, num_test_rows),
    }


def test_retraining_activates_selected_forest(spark, table, trainer, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    reports_df = table("flight_reports")
    result_df = serving.retrain(trainer, table("flights"), reports_df, registry, FOREST)
    assert result_df.where("is_chosen").first().model == registry.in_use().model
    assert len(registry.load().stages[-2].trees) == FOREST.trees


def test_raw_table_scores_match_test_set_scores(saved, table, split, tmp_path):
    scored_df = serving.score_flight_table(saved, table("flights"), str(tmp_path))
    expected_df = models.score_flights(saved, split.test).drop("label")
    actual_df = scored_df.join(expected_df, "flight_id", "left_semi")
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_saved_model_scores_reports(saved, table, tmp_path):
    scored = serving.score_reports(
        saved, table("flight_reports"), str(tmp_path)
    ).toPandas()
    assert scored.score.between(0, 1).all() and scored.score.nunique() > 1


def test_streaming_scores_match_batch_scores(spark, saved, odd_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    responses_df = run_with_crash_recovery(
        lambda: RequestScorer(spark, output_dir, saved), tmp_path / "in"
    )
    scored_df = responses_df.where("status = 'scored'").select("request_id", "score")
    requests_df = load_table(spark, odd_dir, "flight_requests").distinct()
    valid_df = requests_df.join(scored_df, "request_id", "left_semi")
    assert not scored_df.isEmpty()
    assert_same_rows(scored_df, saved.transform(valid_df).select(*scored_df.columns))
