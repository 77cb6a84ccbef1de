"""Test packed storage of training rows for large jobs."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, when, xxhash64

from offblock.ml import packed_rows
from offblock.ml.classifiers import RandomForest
from offblock.ml.packed_rows import PackedRows
from offblock.sources.workspace import get_shared_dir
from tests.support import spy_on_method, physical_plan


@pytest.fixture
def fits(spark):
    hash_bucket = F.abs(xxhash64("flight_id")) % 5
    return [lit(True), when(hash_bucket > 0, hash_bucket > 1)]


@pytest.fixture
def enlarge(monkeypatch):
    return lambda: monkeypatch.setattr("offblock.ml.training.MAX_MLLIB_TREE_ROWS", 0)


def measure_stored_bytes(spark, action):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing = set(shared_dir.iterdir())
    result = action()
    part_files = (
        path
        for new_dir in set(shared_dir.iterdir()) - existing
        for path in new_dir.glob("part-*")
    )
    return result, sum(path.stat().st_size for path in part_files)


def test_packing_preserves_values_order_and_partitioning(spark):
    df = spark.range(0, 700, 1, 3).selectExpr(
        "string(id) AS key",
        "nullif(id % 3, 0) / 7 AS few",
        "sin(id) AS many",
        "id > 600 AS late",
    )
    packed = PackedRows.of(df)
    partition_id = spark_partition_id()
    expected = df.select("*", partition_id).collect()
    assert packed.unpacked().select("*", partition_id).collect() == expected
    late_subset = packed.part("late", True, {"share": "few"})
    assert late_subset.unpacked().collect() == df.filter("late").select("few").collect()
    assert [row.share for row in late_subset.extremes().collect()] == [1 / 7, 2 / 7]


def test_packing_reduces_storage_and_yields_same_model(
    spark, trainer, split, fits, enlarge
):
    def build_training_set():
        return trainer.training_sets(split.train, fits)[1]

    unpacked, unpacked_bytes = measure_stored_bytes(spark, build_training_set)
    enlarge()
    packed, packed_bytes = measure_stored_bytes(spark, build_training_set)
    assert packed_bytes < 0.7 * unpacked_bytes
    assert packed.learning.collect() == unpacked.learning.collect()
    assert packed.held_out.collect() == unpacked.held_out.collect()
    forest = RandomForest(trees=3, max_depth=3)
    actual = packed.fit(forest)
    expected = replace(unpacked, is_large=True).fit(forest)
    assert actual.getOrDefault("cuts") == expected.getOrDefault("cuts")
    assert [tree.tolist() for tree in actual.trees] == [
        tree.tolist() for tree in expected.trees
    ]


def test_rows_are_shuffled_once_before_feature_engineering(
    trainer, split, enlarge, monkeypatch
):
    enlarge()
    checkpoint_calls = spy_on_method(monkeypatch, packed_rows, "checkpoint")
    trainer.training_set(split.train)
    final_plan, *_ = physical_plan(checkpoint_calls[0][0]).split(
        "\n+- == Initial Plan =="
    )
    post_shuffle, pre_shuffle = final_plan.split("Exchange hashpartitioning")
    assert "Join" in post_shuffle and "SIN(" in post_shuffle
    assert "Join" not in pre_shuffle and "SIN(" not in pre_shuffle


def test_shuffled_lookups_preserve_row_order_and_partitioning(
    trainer, split, enlarge, request
):
    def collect_partition_assignments():
        train_df = trainer.training_set(split.train).learning
        return train_df.select("flight_id", spark_partition_id()).collect()

    enlarge()
    expected = collect_partition_assignments()
    request.getfixturevalue("as_if_large")
    assert collect_partition_assignments() == expected


def test_large_fold_does_not_materialise_feature_vectors(
    spark, trainer, split, fits, enlarge
):
    enlarge()
    _, fold = trainer.training_sets(split.train, fits)
    stored_fold, stored_bytes = measure_stored_bytes(spark, fold.stored)
    assert (
        stored_bytes == 0
        and stored_fold.held_out.count() == split.train.filter(~fits[1]).count()
    )


def test_small_training_set_is_aggregated_in_one_partition(
    trainer, split, fits, monkeypatch
):
    monkeypatch.setattr("offblock.ml.training.MAX_ROWS_PER_PARTITION", 400)
    _, fold = trainer.training_sets(split.train, fits, large=True)
    assert fold.learning.rdd.getNumPartitions() > 1
    assert fold.examples.rows.blocks.rdd.getNumPartitions() == 1


def test_small_holdout_set_is_scored_in_one_partition(
    trainer, split, fits, monkeypatch
):
    monkeypatch.setattr("offblock.ml.training.MAX_ROWS_PER_PARTITION", 400)
    _, fold = trainer.training_sets(split.train, fits, large=True)
    assert fold.held_out.rdd.getNumPartitions() == 1
    assert fold.held_out.count() == split.train.filter(~fits[1]).count()
