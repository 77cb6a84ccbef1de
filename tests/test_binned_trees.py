"""Test trees trained on binned rows against MLlib and naive reference implementations."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col, lit

from offblock.ml import binned_trees, inspection
from offblock.ml.binned_trees import BinnedRows
from offblock.ml.classifiers import DecisionTree, RandomForest
from offblock.plans.models import fit_cost_tuned_model, score_flights
from offblock.plans.rules import DELAY_CAUSES
from offblock.sources.model_store import load_model, save_model
from tests.support import assert_same_rows, spy_on_method, pair_counting_auc

NUM_ROWS = 4000
WEIGHTS = [0.6875, 1.8125]


@pytest.fixture(scope="module")
def rows(spark):
    """Rows with continuous, sparse, low-cardinality and constant features and a noisy label."""
    rng = np.random.default_rng(0)
    continuous = rng.normal(size=NUM_ROWS)
    sparse = rng.exponential(size=NUM_ROWS)
    sparse = sparse * (rng.random(NUM_ROWS) < 0.3)
    discrete = rng.integers(5, size=NUM_ROWS)
    label = (
        np.sin(2 * continuous) + sparse + discrete / 4 + rng.normal(size=NUM_ROWS) > 1.5
    )
    features = np.column_stack([continuous, sparse, discrete, np.zeros(NUM_ROWS)])
    table = pa.table(
        {"id": range(NUM_ROWS), "features": list(features), "label": label.astype(int)}
    )
    return spark.createDataFrame(table)


@pytest.fixture(scope="module")
def binned(rows):
    return BinnedRows.of(rows, NUM_ROWS, WEIGHTS, 32, seed=1)


@pytest.mark.parametrize(
    "tree", [DecisionTree(0), DecisionTree(4), DecisionTree(5, 80, 300)]
)
def test_decision_tree_matches_mllib(rows, tree):
    weight = lit(WEIGHTS)[col("label").cast("int")]
    vector_df = rows.withColumns(
        {
            "features": array_to_vector("features"),
            "class": col("label"),
            "tree_weight": weight,
        }
    )
    actual = tree.grow(BinnedRows.of(rows, NUM_ROWS, WEIGHTS, tree.max_bins, tree.seed))
    expected = tree.estimator(NUM_ROWS, 4).fit(vector_df)
    score = vector_to_array("probability")[1].alias("score")
    assert_same_rows(
        *(
            model.transform(vector_df).select("id", score)
            for model in (actual, expected)
        )
    )
    expected_importances = expected.featureImportances.toArray()
    assert actual.featureImportances.toArray() == pytest.approx(expected_importances)


def test_each_tree_uses_its_own_full_size_bootstrap_sample(binned):
    trees = RandomForest(trees=40, max_depth=3).grow(binned).trees
    sample_sizes = [nodes["negatives"][0] + nodes["positives"][0] for nodes in trees]
    assert np.mean(sample_sizes) == pytest.approx(NUM_ROWS, rel=0.01)
    assert np.std(sample_sizes) == pytest.approx(np.sqrt(NUM_ROWS), rel=0.35)
    assert {nodes["feature"][0] for nodes in trees if len(nodes) > 1} == {0, 1, 2}
    for nodes in trees:
        parents = nodes[nodes["left"] > 0]
        for label in ("negatives", "positives"):
            child_totals = (
                nodes[label][parents["left"]] + nodes[label][parents["left"] + 1]
            )
            assert (parents[label] == child_totals).all()


def test_forest_is_independent_of_task_partitioning(binned, monkeypatch):
    forest = RandomForest(trees=3, max_depth=3)
    expected = forest.grow(replace(binned)).trees
    monkeypatch.setattr(binned_trees, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(binned_trees, "COUNTS_PER_PIECE", 400)
    monkeypatch.setattr(binned_trees, "_WORK_PER_TASK", 1)
    actual = forest.grow(replace(binned)).trees
    assert [nodes.tolist() for nodes in actual] == [
        nodes.tolist() for nodes in expected
    ]


def test_large_job_avoids_per_tree_row_cache(
    spark, trainer, split, tmp_path, monkeypatch
):
    monkeypatch.setattr("offblock.ml.training.MAX_MLLIB_TREE_ROWS", 0)
    monkeypatch.setattr(binned_trees, "_NODES_PER_RECORD", 5)
    estimator_calls = spy_on_method(monkeypatch, RandomForest, "estimator")
    model = fit_cost_tuned_model(
        trainer, split.train, RandomForest(trees=20, max_depth=4)
    )
    assert not estimator_calls
    scored = score_flights(model, split.test).toPandas()
    assert pair_counting_auc(scored.label, scored.score) > 0.88

    save_model(spark, model, str(tmp_path), "forest")
    loaded = load_model(spark, str(tmp_path), "forest")
    assert_same_rows(
        score_flights(loaded, split.test), score_flights(model, split.test)
    )
    assert (
        inspection.get_feature_importances(spark, loaded).first().feature
        in DELAY_CAUSES
    )


@pytest.mark.parametrize("most_tests", [0, 6, 1024])
@pytest.mark.parametrize("size", [0, 1, 130])
def test_bitwise_routing_matches_tree_traversal(binned, monkeypatch, most_tests, size):
    def find_leaf(nodes, row):
        node = 0
        while nodes["left"][node]:
            node = nodes["left"][node] + (
                row[nodes["feature"][node]] > nodes["cut"][node]
            )
        return node

    trees = RandomForest(trees=3, max_depth=9).grow(binned).trees
    bins = np.random.default_rng(1).integers(32, size=(4, size), dtype=np.uint8)
    monkeypatch.setattr(binned_trees, "_MAX_BITWISE_TESTS", most_tests)
    split_tests = binned_trees._Tests.of(trees)
    assert len(split_tests.keys) <= most_tests
    for nodes in trees:
        actual = binned_trees._build_router(nodes, split_tests)(
            split_tests.applied(bins), np.arange(size)
        )
        assert actual.tolist() == [find_leaf(nodes, row) for row in bins.T]


@pytest.mark.parametrize("nodes", [1, 3, 40])
def test_paired_feature_histograms_match_per_feature_counts(nodes):
    rng, first_slot = np.random.default_rng(2), 2
    bins = rng.integers(32, size=(5, 500), dtype=np.uint8)
    bins[-1] %= 2
    features = rng.integers(4, size=(3, nodes))
    rows = np.arange(0, 500, 2)
    sample_counts = rng.integers(1, 4, size=len(rows), dtype=np.int32)
    slots = rng.integers(-1, first_slot + nodes + 1, size=len(rows))
    expected = np.zeros((3, nodes, 2, 32), np.int32)
    for row, count, slot in zip(rows, sample_counts, slots - first_slot):
        if 0 <= slot < nodes:
            expected[
                range(3), slot, bins[-1, row], bins[features[:, slot], row]
            ] += count
    routed_blocks = [
        (binned_trees._Tests.of([]).applied(bins), rows, sample_counts, slots)
    ]
    assert (
        binned_trees._compute_label_histograms(
            routed_blocks, features, first_slot, 32
        ).tobytes()
        == expected.tobytes()
    )


def test_draw_uint16_matches_numpy_integers():
    expected = np.random.default_rng(3).integers(2**16, size=1001, dtype=np.uint16)
    assert (
        binned_trees._draw_uint16(np.random.default_rng(3), 1001).tolist()
        == expected.tolist()
    )
