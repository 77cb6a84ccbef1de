"""Test that training and calibration keep on disk only the data needed downstream."""

import time
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from offblock.ml import binned_trees
from offblock.ml.classifiers import RandomForest
from offblock.ml.validation import CrossValidation
from offblock.sources import workspace
from offblock.sources.workspace import get_shared_dir
from tests.support import SimulatedCrash, physical_plan, stop


def measure_leftover_bytes(spark, action):
    """Run `action`; return its result and the bytes it leaves in new shuffle and part files."""
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def get_file_sizes(roots, pattern):
        sizes = {}
        for path in (path for root in roots for path in Path(root).rglob(pattern)):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    glob_specs = (list(local_dirs), "shuffle_*.data"), ([shared_dir], "part-*")
    before = {path for spec in glob_specs for path in get_file_sizes(*spec)}
    result = action()
    # Spark removes shuffle files in the background.
    time.sleep(1)
    after = (get_file_sizes(*spec) for spec in glob_specs)
    return result, *(
        sum(sizes[path] for path in sizes.keys() - before) for sizes in after
    )


def test_large_forest_uses_compact_bins_and_leaves_no_shuffle_files(
    spark, trainer, split
):
    [training] = trainer.training_sets(split.train, [lit(True)], large=True)
    binned = training.binning.rows_for(RandomForest())
    _, shuffle_bytes, _ = measure_leftover_bytes(
        spark, lambda: RandomForest(trees=5, max_depth=3).grow(binned)
    )
    assert shuffle_bytes == 0
    assert binned.blocks.agg(F.sum(length("bins"))).first()[0] < 20 * training.size


def test_filtering_held_out_scores_does_not_reevaluate_udf(trainer, split, monkeypatch):
    monkeypatch.setattr("offblock.ml.training.MAX_MLLIB_TREE_ROWS", 0)
    validation = CrossValidation.prepare(trainer, split.train)
    scored_df = validation.held_out_scores(RandomForest(trees=2, max_depth=1)).dropna(
        subset="score"
    )
    assert physical_plan(scored_df).count("ArrowEvalPython") == len(validation.folds)
    assert scored_df.count() == split.train.count()


@pytest.mark.parametrize("counts", [[0, 3], [0, 254, 255, 256, 0, 2**31 - 1]])
def test_packed_counts_accumulate_without_overflow(counts):
    total = np.ones(len(counts), np.int64)
    binned_trees._add_packed_counts(
        total, **binned_trees._pack_counts(np.array([counts], np.int32))
    )
    assert total.tolist() == [1 + count for count in counts]


@pytest.mark.parametrize("given", [None, "false", "true"])
def test_shuffle_cleanup_conf_is_restored_when_last_context_exits(spark, given):
    session = spark.newSession()
    conf_key = workspace.SHUFFLE_CLEANUP_KEY
    if given:
        session.conf.set(conf_key, given)
    with pytest.raises(SimulatedCrash), workspace.transient_shuffles(session):
        workspace.with_shuffle_cleanup(session.range(1))
        assert session.conf.get(conf_key) == "true"
        stop()
    assert session.conf.get(conf_key, None) == given
