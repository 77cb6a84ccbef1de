"""Test histogram subtraction for large nodes against computing every node's histogram directly."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from offblock.ml import binned_trees, bundles
from offblock.ml.binned_trees import BinnedRows, TreeParams
from offblock.ml.bundles import Bundles, HistogramAccumulator
from offblock.sources.workspace import get_shared_dir
from tests.support import spy_on_method
from tests.test_scratch_space import measure_leftover_bytes

NUM_ROWS = 4000
FOREST = TreeParams(
    trees=4, candidates=2, max_depth=10, min_leaf=1, seed=5, bootstrap=True
)
TREE = TreeParams(
    trees=1, candidates=5, max_depth=4, min_leaf=30, seed=5, bootstrap=False
)


@pytest.fixture(scope="module")
def binned(spark):
    """Rows whose features have many bins, a few or one. The label is noisy unless the flag is set."""
    rng = np.random.default_rng(0)
    continuous_a, continuous_b, noise = rng.normal(size=(3, NUM_ROWS))
    discrete = rng.integers(5, size=NUM_ROWS)
    flag = rng.random(NUM_ROWS) < 0.2
    label = flag | (np.sin(2 * continuous_a) + continuous_b * discrete / 4 + noise > 1)
    features = np.column_stack(
        [continuous_a, discrete, continuous_b, flag, np.zeros(NUM_ROWS)]
    )
    table = pa.table({"features": list(features), "label": label.astype(int)})
    return BinnedRows.of(
        spark.createDataFrame(table).repartition(5), NUM_ROWS, [0.75, 1.5], 32, 1
    )


@pytest.fixture
def keep_counts(monkeypatch):
    return lambda: monkeypatch.setattr(binned_trees, "_WORK_FOR_KEEPING", 0)


@pytest.mark.parametrize("growth", [FOREST, TREE])
def test_histogram_subtraction_matches_direct_counting(
    binned, growth, keep_counts, monkeypatch
):
    temp_table_calls = spy_on_method(monkeypatch, binned_trees, "temporary_table")
    expected = binned._unpruned(growth)
    assert not temp_table_calls
    keep_counts()
    monkeypatch.setattr(binned_trees, "_KEPT_TOP_NODES", 2)
    monkeypatch.setattr(binned_trees, "_KEPT_ROWS_PER_STRIPE", 60)
    # Warm-start a forest's first tree from existing levels, which have no stored histograms.
    partial_trees = (
        [binned_trees._truncate_tree(expected[0], 2)] if growth.trees > 1 else []
    )
    actual = binned._unpruned(growth, tops=partial_trees)
    assert len(temp_table_calls) == growth.max_depth - 1
    assert [nodes.tolist() for nodes in actual] == [
        nodes.tolist() for nodes in expected
    ]


def test_histogram_pass_counts_at_most_half_of_rows(binned):
    params = TREE._replace(max_depth=2)
    [nodes] = binned._unpruned(params)
    splittable = binned_trees._find_splittable_nodes(nodes, 4)
    levels = {
        0: binned_trees._Level.of(
            nodes, splittable, binned_trees._Keeping(len(nodes)), 4
        )
    }
    blocks = [
        (row.block, binned_trees._decompress(row.bins, (6, row.size), np.uint8))
        for row in binned.blocks.collect()
    ]
    [(*_, histograms)] = binned_trees._compute_stripe_histograms(
        blocks, params, levels, binned._bundles, 100
    )
    [row_count] = set(histograms.sum(axis=(1, 2, 3)))
    assert 0 < row_count <= NUM_ROWS / 2


def test_stored_histograms_are_deleted_after_read(
    spark, binned, keep_counts, monkeypatch
):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    original_extended = binned_trees._extended
    table_counts = []

    def spy_extended(*args):
        table_counts.append(len(list(shared_dir.glob("counts-*"))))
        return original_extended(*args)

    keep_counts()
    monkeypatch.setattr(binned_trees, "_extended", spy_extended)
    _, *leftover_bytes = measure_leftover_bytes(
        spark, lambda: replace(binned).grow(TREE)
    )
    assert table_counts == [1, 1, 1, 0] and leftover_bytes == [0, 0]


@pytest.mark.parametrize("sizes", [[1], [2, 3], [32, 7, 2, 32, 1, 27], [2**16, 300, 5]])
def test_bundled_histograms_match_per_feature_counts(sizes, monkeypatch):
    monkeypatch.setattr(bundles, "_ROWS_PER_STEP", 50)
    rng = np.random.default_rng(1)
    dtype = np.min_scalar_type(max(sizes) - 1)
    bins = np.array([rng.integers(size, size=300) for size in (*sizes, 2)], dtype)
    blocks = np.split(bins, 2, axis=1)
    rows = np.arange(0, 150, 2)
    accumulator = HistogramAccumulator(Bundles.of(sizes), blocks)
    expected = np.zeros((len(sizes), 3, 2, max(sizes)), int)
    for block_index, block in enumerate(blocks):
        sample_counts, nodes = rng.integers(3, size=(2, len(rows)))
        accumulator.add(block_index, rows, sample_counts, nodes)
        for row, count, node in zip(rows, sample_counts, nodes):
            expected[range(len(sizes)), node, block[-1, row], block[:-1, row]] += count
    assert (accumulator.drain(3) == expected).all()
    assert not accumulator.drain(3).any()
