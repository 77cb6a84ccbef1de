"""Test that hyperparameter search on large datasets reuses bins and trees across candidates."""

from dataclasses import replace

from offblock.ml import binned_trees
from offblock.ml.binned_trees import BinnedRows
from offblock.ml.classifiers import RandomForest
from tests.support import spy_on_method


def test_truncated_forest_matches_forest_trained_from_scratch(
    trainer, split, monkeypatch
):
    binned = trainer.training_set(split.train).binning.rows_for(RandomForest())
    RandomForest(5, "sqrt", 4).grow(binned)
    training_calls = spy_on_method(monkeypatch, BinnedRows, "_unpruned")
    truncated = RandomForest(3, "sqrt", 2).grow(binned)
    assert not training_calls
    expected = RandomForest(3, "sqrt", 2).grow(replace(binned))
    assert [nodes.tolist() for nodes in truncated.trees] == [
        nodes.tolist() for nodes in expected.trees
    ]

    for forest in (
        RandomForest(6, "sqrt", 1),
        RandomForest(3, "log2", 1),
        RandomForest(3, "sqrt", 1, min_split=9),
    ):
        forest.grow(binned)
    assert len(training_calls) == 4


def test_forest_with_larger_leaves_warm_starts_from_shared_levels(
    trainer, split, monkeypatch
):
    binned = trainer.training_set(split.train).binning.rows_for(RandomForest())
    RandomForest(8, "sqrt", 4).grow(binned)
    extend_calls = spy_on_method(monkeypatch, binned_trees, "_extended")

    def grow_and_count_levels(forest, binned_rows):
        extend_calls.clear()
        trees = [nodes.tolist() for nodes in forest.grow(binned_rows).trees]
        return trees, len(extend_calls)

    for forest in (
        RandomForest(8, "sqrt", 4, min_split=10),
        RandomForest(9, "sqrt", 5, min_split=5),
    ):
        actual, warm_start_levels = grow_and_count_levels(forest, binned)
        expected, cold_start_levels = grow_and_count_levels(forest, replace(binned))
        assert actual == expected and 0 < warm_start_levels < cold_start_levels
