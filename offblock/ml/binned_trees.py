"""Gini decision trees for large datasets, trained level by level from histograms aggregated in Spark.

MLlib caches every row with its bootstrap count and node ID for each tree: over a kilobyte for a
hundred trees, repeated for each fit. Here each row is stored once, as one bin index per feature. In
each pass, tasks regenerate the bootstrap counts and count labels per open node, feature and bin.
The histograms are shuffled by tree and node, and only the best splits are collected to the driver.

On very large datasets, histogram subtraction avoids counting most rows. Full histograms (covering
all features) of large nodes are cached until the next pass, which counts only the smaller child of
each node and derives the sibling by subtraction.

Binning, splitting and pruning follow MLlib's rules, but the random sampling differs. Counts are
integers, so the trees do not depend on how the work is distributed across tasks.
"""

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from offblock.ml.bundles import Bundles, HistogramAccumulator
from offblock.ml.packed_rows import Examples, Matrices
from offblock.ml.persistence import StagePersistenceMixin, StageWriter
from offblock.ml.scaling import SCALED_VALUES_COL
from offblock.operators.grouping import union_tables
from offblock.shipping import register_pickle_by_value
from offblock.sources.workspace import checkpoint, with_shuffle_cleanup, temporary_table

ROWS_PER_TASK = 1_000_000
# Histogram cells per chunk. Bounds task memory regardless of the number of nodes in a level.
COUNTS_PER_PIECE = 2_000_000

# Small enough for a block to stay in the CPU cache while its rows traverse a tree.
_ROWS_PER_BLOCK = 18_000
_WORD_BITS = 64
_PADDED_ROWS = math.ceil(_ROWS_PER_BLOCK / _WORD_BITS) * _WORD_BITS
# Up to this depth, levels have few enough nodes that per-node bitsets beat per-row lookups.
_BITWISE_LEVELS = 7
# Bounds task memory: each distinct split condition in those levels takes one bit per row.
_MAX_BITWISE_TESTS = 1024
# Largest joint histogram of two features that stays in the CPU cache.
_MAX_JOINT_CELLS = 2**16
# Amount of work (rows * trees * depth) that justifies an additional task.
_WORK_PER_TASK = 15_000_000
# Minimum work (rows * trees * candidates) at which caching histograms between passes pays off.
_WORK_FOR_KEEPING = 1_200_000_000
# Smaller children hold a third of the rows, so up to this many bundles cost less than a candidate.
_BUNDLES_PER_CANDIDATE = 3
# Cache histograms for a tree's first N nodes and for any node with enough rows per partition.
_KEPT_TOP_NODES = 255
_KEPT_ROWS_PER_STRIPE = 2500
# Sentinel used in place of a chunk's first node index to mark a record of full histograms.
_WHOLE = -1
_BINNING_SAMPLE_SIZE = 10_000
_NODES_PER_RECORD = 100_000
_BIN_BITS = 16
_NUM_POISSON_QUANTILES = 2**16
_UINT8_MAX = 255

# Rows with bin <= ``cut`` go to node ``left``, the rest to ``left + 1``. Leaves have ``left == 0``.
_SPLIT_DTYPE = np.dtype([("feature", "i4"), ("cut", "i4"), ("left", "i4")])
_NODE_DTYPE = np.dtype([*_SPLIT_DTYPE.descr, ("negatives", "i8"), ("positives", "i8")])


class TreeParams(NamedTuple):
    """Tree hyperparameters. Each split is the best among ``candidates`` randomly sampled features."""

    trees: int
    candidates: int
    max_depth: int
    min_leaf: int
    seed: int
    bootstrap: bool


class BinnedTreesModel(Model, StagePersistenceMixin):
    """Adds class probabilities averaged (``probability``) and summed (``rawPrediction``) over trees."""

    cuts = Param(
        Params._dummy(), "cuts", "for each feature, the values between its bins"
    )
    weights = Param(Params._dummy(), "weights", "what a row of each label weighs")
    levels = Param(Params._dummy(), "levels", "no tree is deeper than this")

    def __init__(
        self,
        trees: Sequence[np.ndarray] = (),
        cuts: Sequence[list[float]] = (),
        weights: Sequence[float] = (),
        levels: int = 0,
    ) -> None:
        super().__init__()
        self.trees = list(trees)
        self._set(cuts=list(cuts), weights=list(weights), levels=levels)

    @property
    def featureImportances(self) -> DenseVector:
        """Normalized impurity decrease per feature, averaged over the trees."""
        weights = self.getOrDefault(self.weights)
        importances = np.zeros(self._width)
        for nodes in self.trees:
            impurity = _weighted_gini(nodes["negatives"], nodes["positives"], weights)
            internal = np.flatnonzero(nodes["left"])
            left = nodes["left"][internal]
            gains = impurity[internal] - impurity[left] - impurity[left + 1]
            importances += np.bincount(
                nodes["feature"][internal], gains, len(importances)
            ) / (gains.sum() or 1)
        return DenseVector(importances / (importances.sum() or 1))

    @property
    def _width(self) -> int:
        return len(self.getOrDefault(self.cuts))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        register_pickle_by_value(_build_router)
        cuts, weights = map(self.getOrDefault, (self.cuts, self.weights))
        trees = self.trees

        @arrow_udf("double")
        def sum_votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tests = _Tests.of(trees)
            predictors = [
                (_build_router(nodes, tests), _positive_probability(nodes, weights))
                for nodes in trees
            ]
            for batch in batches:
                for bins in _split_into_blocks(
                    _bin_features(_to_matrix(batch, len(cuts)), cuts)
                ):
                    block, rows = tests.applied(bins), np.arange(bins.shape[1])
                    yield pa.array(
                        sum(router(block, rows, probs) for router, probs in predictors)
                    )

        votes = col("_votes")
        probability = votes / len(trees)
        output_cols = {
            "rawPrediction": array_to_vector(F.array(len(trees) - votes, votes)),
            "probability": array_to_vector(F.array(1 - probability, probability)),
        }
        has_array_col = SCALED_VALUES_COL in dataset.columns
        features_col = (
            col(SCALED_VALUES_COL)
            if has_array_col
            else vector_to_array(col("features"))
        )
        scored_df = dataset.withColumn("_votes", sum_votes(features_col))
        return scored_df.withColumns(output_cols).drop("_votes", SCALED_VALUES_COL)

    def write(self) -> StageWriter:
        return _BinnedTreesModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _BinnedTreesModelReader(cls)


@dataclass(frozen=True)
class BinnedRows:
    """Training data checkpointed as ``blocks`` of bin indices, reusable for any number of trees."""

    blocks: DataFrame
    size: int
    cuts: list[list[float]]
    weights: Sequence[float]
    _families: dict[TreeParams, tuple] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        size: int,
        weights: Sequence[float],
        max_bins: int,
        seed: int,
        examples: Examples | None = None,
    ) -> "BinnedRows":
        """Bin all ``size`` rows, which have a ``features`` array and a binary ``label``.

        ``weights`` are the class weights. As in MLlib, bin edges are computed from a sample, and a
        row's bootstrap counts depend on its position in its partition. ``examples`` is an optional
        faster source that must hold the same rows with the same partitioning and order.
        """
        if not 2 <= max_bins <= 2**_BIN_BITS:
            raise ValueError(f"A feature can be cut into 2 to {2**_BIN_BITS} bins")
        register_pickle_by_value(_build_router)
        rows = rows.select("features", "label")
        sample_table = rows.sample(
            min(1.0, max(max_bins**2, _BINNING_SAMPLE_SIZE) / size), seed
        ).toArrow()
        sample = _to_matrix(
            sample_table["features"].combine_chunks(), len(sample_table["features"][0])
        )
        sample_weights = np.take(weights, sample_table["label"].to_numpy().astype(int))
        cuts = [
            _compute_bin_edges(column, sample_weights, max_bins) for column in sample.T
        ]

        def encode(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
            if not (np.isfinite(values).all() and np.isin(labels, (0, 1)).all()):
                raise ValueError("Trees need finite features and labels of 0 or 1")
            return np.vstack([_bin_features(values, cuts), labels.astype(np.uint8)])

        def pack_partition(batches: Iterator[Matrices]) -> Iterator[pa.RecordBatch]:
            if encoded := [encode(values, labels) for values, labels, *_ in batches]:
                first_block_id = TaskContext.get().partitionId() << 32
                for block_id, bins in enumerate(
                    _split_into_blocks(np.hstack(encoded)), first_block_id
                ):
                    record = {
                        "block": block_id,
                        "size": bins.shape[1],
                        "bins": _compress(bins),
                    }
                    yield pa.RecordBatch.from_pylist([record])

        examples = examples or Examples.of_arrays(rows, len(cuts))
        blocks = checkpoint(
            examples.map(pack_partition, "block long, size long, bins binary")
        )
        return cls(blocks, size, cuts, weights)

    def grow(self, params: TreeParams) -> BinnedTreesModel:
        """Train and prune a forest, reusing cached trees where possible.

        A tree's random sampling is determined by its index and level. A smaller or shallower
        forest can therefore be sliced from a larger cached one with otherwise equal parameters.
        If there is none, each tree is warm-started from the levels it shares with a cached tree.
        """
        if min(params.trees, params.min_leaf) < 1 or params.max_depth < 0:
            raise ValueError(f"No trees can be grown with {params}")
        cache_key = params._replace(trees=0, max_depth=0, min_leaf=0)
        lock, forests = self._families.setdefault(cache_key, (threading.Lock(), {}))
        with lock:
            same_min_leaf = (
                cached for cached in forests if cached.min_leaf == params.min_leaf
            )
            deep_enough = (
                cached
                for cached in same_min_leaf
                if cached.max_depth >= params.max_depth
            )
            source = next(
                (cached for cached in deep_enough if cached.trees >= params.trees),
                params,
            )
            if source not in forests:
                forests[source] = self._unpruned(
                    source, math.inf, _find_reusable_top_levels(params, forests)
                )
        return self._model(
            [
                _truncate_tree(nodes, params.max_depth)
                for nodes in forests[source][: params.trees]
            ]
        )

    def grow_batches(
        self, params: TreeParams, batch_trees: int, max_nodes: int
    ) -> list[BinnedTreesModel]:
        """Train as many trees as fit in ``max_nodes`` (at least one), without caching them."""
        trees = self._unpruned(params, max_nodes)
        return [self._model(batch) for batch in batched(trees, batch_trees)]

    def _model(self, trees: Sequence[np.ndarray]) -> BinnedTreesModel:
        pruned = [_prune_tree(nodes, self.weights) for nodes in trees]
        levels = max(len(_level_end_offsets(nodes)) for nodes in pruned) - 1
        return BinnedTreesModel(pruned, self.cuts, self.weights, levels)

    def _unpruned(
        self,
        params: TreeParams,
        max_nodes: float = math.inf,
        tops: Sequence[np.ndarray] = (),
    ) -> list[np.ndarray]:
        """Train all trees together in one pass per level, warm-starting the first from ``tops``.

        Trailing trees are dropped whenever the next level could exceed ``max_nodes``.
        """
        tiles_df, num_partitions = self._tiles(params)
        cache_policy = self._keeping(params, num_partitions)
        trees = [
            *tops,
            *(np.zeros(1, _NODE_DTYPE) for _ in range(params.trees - len(tops))),
        ]
        active_levels = {}

        def plan_next_level(tree_id: int) -> None:
            nodes = trees[tree_id]
            opened = (
                _find_splittable_nodes(nodes, params.max_depth)
                if len(nodes) > 1
                else np.zeros(1, int)
            )
            if len(opened):
                tree_policy = cache_policy if tree_id >= len(tops) else _Keeping()
                active_levels[tree_id] = _Level.of(
                    nodes, opened, tree_policy, params.max_depth
                )

        for tree_id in range(len(trees)):
            plan_next_level(tree_id)
        with ExitStack() as exit_stack:
            cached_df = None
            while active_levels:
                max_new_nodes = 2 * sum(
                    len(level.opened) for level in active_levels.values()
                )
                if len(trees) > 1 and sum(map(len, trees)) + max_new_nodes > max_nodes:
                    trees.pop()
                    active_levels.pop(len(trees), None)
                    continue
                # Delete the previous pass's cached histograms as soon as this pass has read them.
                with exit_stack.pop_all():
                    best_splits, cached_df = self._best_splits(
                        tiles_df, params, active_levels, cached_df, exit_stack
                    )
                for tree_id, splits in best_splits.items():
                    trees[tree_id] = _extended(
                        trees[tree_id], active_levels.pop(tree_id).opened, splits
                    )
                    if splits["left"].any():
                        plan_next_level(tree_id)
        return trees

    @property
    def _bundles(self) -> Bundles:
        return Bundles.of([1 + len(edges) for edges in self.cuts])

    def _keeping(self, params: TreeParams, num_partitions: int) -> "_Keeping":
        """Return the histogram cache policy, sized so that one level roughly fits in a chunk."""
        bundles = self._bundles
        capacity = COUNTS_PER_PIECE // (len(bundles.sizes) * 2 * max(bundles.sizes))
        num_top_nodes = min(_KEPT_TOP_NODES, capacity // 2)
        should_cache = (
            self.size * params.trees * params.candidates >= _WORK_FOR_KEEPING
            and len(bundles.members) <= _BUNDLES_PER_CANDIDATE * params.candidates
            and params.max_depth > 1
        )
        if not (num_top_nodes and should_cache):
            return _Keeping()
        return _Keeping(
            num_top_nodes,
            max(
                _KEPT_ROWS_PER_STRIPE * num_partitions,
                self.size / (capacity - num_top_nodes),
            ),
        )

    def _tiles(self, params: TreeParams) -> tuple[DataFrame, int]:
        """Return the blocks with one task per row partition and tree group, and the row partition count.

        Each row partition shuffles its own histograms, so parallelize over trees first.
        """
        num_cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        min_partitions = max(2, math.ceil(self.size / ROWS_PER_TASK))
        max_useful_tasks = (
            1 + self.size * params.trees * params.max_depth // _WORK_PER_TASK
        )
        num_tasks = min(
            math.lcm(min_partitions, num_cores), 4 * num_cores, max_useful_tasks
        )
        num_partitions = max(min_partitions, math.ceil(num_tasks / params.trees))
        coalesced_df = self.blocks.coalesce(num_partitions)
        num_groups = math.ceil(num_tasks / num_partitions)
        tiles_df = union_tables(
            [
                coalesced_df.selectExpr("*", f"{n} AS share", f"{num_groups} AS shares")
                for n in range(num_groups)
            ]
        )
        return tiles_df, num_partitions

    def _best_splits(
        self,
        tiles_df: DataFrame,
        params: TreeParams,
        active_levels: dict[int, "_Level"],
        kept: DataFrame | None,
        exit_stack: ExitStack,
    ) -> tuple[dict[int, np.ndarray], DataFrame | None]:
        """Return each tree's best split per open node, and the histograms cached for the next pass.

        ``kept`` holds the histograms cached by the previous pass. The new ones remain on shared
        storage until ``exit_stack`` is closed.
        """
        register_pickle_by_value(_build_router, Bundles)
        width = len(self.cuts)
        weights = self.weights
        bin_dtype = _bin_dtype(self.cuts)
        bundles = self._bundles
        num_bins = 1 + max(map(len, self.cuts))
        chunk_size = max(1, COUNTS_PER_PIECE // (params.candidates * 2 * num_bins))
        bc_levels = tiles_df.sparkSession.sparkContext.broadcast(
            {tree: tuple(level) for tree, level in active_levels.items()}
        )

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks_by_group = defaultdict(list)
            for row in (row for batch in batches for row in batch.to_pylist()):
                bins = _decompress(row["bins"], (width + 1, row["size"]), bin_dtype)
                blocks_by_group[row["share"], row["shares"]].append(
                    (row["block"], bins)
                )
            for (group_id, num_groups), blocks in blocks_by_group.items():
                assigned_trees = (
                    tree for tree in bc_levels.value if tree % num_groups == group_id
                )
                levels = {
                    tree: _Level(*bc_levels.value[tree]) for tree in assigned_trees
                }
                for tree, first, counts in _compute_stripe_histograms(
                    blocks, params, levels, bundles, chunk_size
                ):
                    record = {"tree": tree, "first": first, **_pack_counts(counts)}
                    yield pa.RecordBatch.from_pylist([record])

        def select_splits(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            tree, first = (part.as_py() for part in key)
            level = _Level(*bc_levels.value[tree])
            candidates = _sample_candidate_features(params, tree, level.opened, width)
            if first == _WHOLE:
                features = candidates[:, level.is_whole]
                shape = (width, len(level.smaller))
            else:
                features = candidates[:, ~level.is_whole][:, first : first + chunk_size]
                shape = features.shape
            total = np.zeros((*shape, 2, num_bins), np.int64)
            parent_counts = None
            cache_bytes = b""
            for row in (row for batch in batches for row in batch.to_pylist()):
                if row.get("kept"):
                    shape = width, len(level.was_split), 2, num_bins
                    parent_counts = _decompress(row["kept"], shape, np.int64)
                else:
                    _add_packed_counts(total.reshape(-1), row["counts"], row["excess"])
            if first == _WHOLE:
                if level.was_split.any():
                    total = np.concatenate(
                        [total, parent_counts[:, level.was_split] - total], axis=1
                    )
                cache_bytes = _compress([total[:, level.sources[level.is_kept]]])
                total = total[features, level.sources]
            splits = _find_best_splits(total, features, weights, params).tobytes()
            record = {
                "tree": tree,
                "first": first,
                "splits": splits,
                "kept": cache_bytes,
            }
            yield pa.RecordBatch.from_pylist([record])

        histograms_df = tiles_df.mapInArrow(
            compute_histograms, "tree long, first long, counts binary, excess binary"
        )
        if cached_tree_ids := [
            str(tree) for tree, level in active_levels.items() if level.was_split.any()
        ]:
            parents_df = kept.filter(
                f"first = {_WHOLE} AND tree IN ({', '.join(cached_tree_ids)})"
            )
            histograms_df = union_tables([histograms_df, parents_df.drop("splits")])
        levels = active_levels.values()
        num_chunks = sum(math.ceil(len(level.opened) / chunk_size) for level in levels)
        workload = sum(
            len(level.opened) + len(level.smaller) * width / params.candidates
            for level in levels
        )
        splits_df = (
            histograms_df.repartition(
                min(num_chunks, math.ceil(2 * workload / chunk_size)), "tree", "first"
            )
            .groupBy("tree", "first")
            .applyInArrow(
                select_splits, "tree long, first long, splits binary, kept binary"
            )
        )
        try:
            kept = None
            if any(level.is_kept.any() for level in levels):
                splits_df = kept = exit_stack.enter_context(
                    temporary_table(splits_df, "counts")
                )
            split_rows = with_shuffle_cleanup(splits_df.drop("kept")).collect()
        finally:
            bc_levels.destroy()
        splits_by_tree = defaultdict(list)
        for tree, _, splits in sorted(split_rows):
            splits_by_tree[tree].append(
                np.frombuffer(splits, _NODE_DTYPE).reshape(-1, 3)
            )
        return {
            tree: active_levels[tree].in_order(parts)
            for tree, parts in splits_by_tree.items()
        }, kept


class _Keeping(NamedTuple):
    """Histogram cache policy: the first ``top`` nodes and any with at least ``least_rows`` rows.

    By default, nothing is cached.
    """

    top: int = 0
    least_rows: float = math.inf

    def covers(self, nodes: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the given nodes to cache. If a node qualifies, so does its parent."""
        return (node_ids < self.top) | (
            _count_node_samples(nodes[node_ids]) >= self.least_rows
        )


class _Level(NamedTuple):
    """Plan for computing the histograms of a tree's ``opened`` nodes in one pass.

    ``forks`` holds the tree's splits so far. For each cached node that ``was_split`` and has an
    open child, the ``smaller`` child is counted over all features (in the first pass, the root is).
    The larger children are derived by subtraction. ``is_whole`` marks the open nodes with such a
    full histogram, ``sources`` gives their indices in the smaller children followed by the larger,
    and ``is_kept`` marks those to cache. Other open nodes are counted over their candidates only.
    """

    forks: np.ndarray
    opened: np.ndarray
    was_split: np.ndarray
    smaller: np.ndarray
    is_whole: np.ndarray
    sources: np.ndarray
    is_kept: np.ndarray

    @classmethod
    def of(
        cls, nodes: np.ndarray, opened: np.ndarray, cache_policy: _Keeping, depth: int
    ) -> "_Level":
        level_ends = [0, 0, *_level_end_offsets(nodes)]
        parents = level_ends[-3] + _find_impure_nodes(
            nodes[level_ends[-3] : level_ends[-2]]
        )
        left = nodes["left"][parents[cache_policy.covers(nodes, parents)]]
        was_split = (left > 0) & (np.isin(left, opened) | np.isin(left + 1, opened))
        left = left[was_split]
        is_left_larger = _count_node_samples(nodes[left]) > _count_node_samples(
            nodes[left + 1]
        )
        smaller = left + is_left_larger
        larger = left + ~is_left_larger
        if len(nodes) == 1:
            smaller = opened[cache_policy.covers(nodes, opened)]
        slots = _build_node_index(len(nodes), np.concatenate([smaller, larger]))[opened]
        is_whole = slots >= 0
        has_next_level = len(level_ends) - 2 < depth
        is_kept = cache_policy.covers(nodes, opened[is_whole]) & has_next_level
        splits = nodes[list(_SPLIT_DTYPE.names)].astype(_SPLIT_DTYPE)
        return cls(
            splits, opened, was_split, smaller, is_whole, slots[is_whole], is_kept
        )

    def needed(self, candidates: np.ndarray, width: int) -> np.ndarray:
        """Return a (feature, smaller child) mask of the histograms the child or its sibling needs."""
        mask = np.zeros((width, len(self.smaller)), bool)
        pair_idx = self.sources % len(self.smaller)
        mask[candidates[:, self.is_whole], pair_idx] = mask[
            :, pair_idx[self.is_kept]
        ] = True
        return mask

    def in_order(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the splits in open node order, given ``parts`` with full-histogram nodes first."""
        splits = np.empty((len(self.opened), 3), _NODE_DTYPE)
        splits[np.argsort(~self.is_whole, stable=True)] = np.concatenate(parts)
        return splits


def _to_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    return np.asarray(arrays.flatten()).reshape(len(arrays), width)


def _compute_bin_edges(
    column: np.ndarray, weights: np.ndarray, max_bins: int
) -> list[float]:
    """Return midpoints between adjacent distinct values: all, or those at weighted quantiles."""
    values, inverse = np.unique(column, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints.tolist()
    cum_weights = np.bincount(inverse, weights).cumsum()
    steps = np.arange(max_bins - 1)
    targets = cum_weights[-1] * (steps + 1) / max_bins
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2, targets, side="right"
    )
    # Shift duplicate edges, caused by a frequent value, to the following values.
    distinct = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[distinct[distinct < len(midpoints)]].tolist()


def _bin_dtype(cuts: Sequence[list[float]]) -> np.dtype:
    return np.min_scalar_type(max(map(len, cuts)))


def _bin_features(values: np.ndarray, cuts: Sequence[list[float]]) -> np.ndarray:
    """Return bin indices with shape (features, rows)."""
    per_feature = zip(cuts, values.T, strict=True)
    return np.array(
        [np.searchsorted(edges, column) for edges, column in per_feature],
        _bin_dtype(cuts),
    )


def _split_into_blocks(bins: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bins, math.ceil(bins.shape[1] / _ROWS_PER_BLOCK) or 1, axis=1)


def _compress(arrays: Iterable[np.ndarray]) -> bytes:
    """Compress each array as its own zstd frame, so each is entropy coded on its own distribution."""
    return b"".join(
        pa.compress(array.tobytes(), "zstd", asbytes=True) for array in arrays
    )


def _decompress(
    frames: bytes, shape: tuple[int, ...], kind: np.dtype | type
) -> np.ndarray:
    num_bytes = math.prod(shape) * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(frames, num_bytes, "zstd"), kind).reshape(shape)


def _pack_counts(counts: np.ndarray) -> dict[str, bytes]:
    """Encode counts as one byte each, storing the excess separately for the few that saturate."""
    excess = counts[counts >= _UINT8_MAX] - _UINT8_MAX
    clipped = np.minimum(counts, _UINT8_MAX).astype(np.uint8)
    return {"counts": _compress([clipped]), "excess": _compress([excess])}


def _add_packed_counts(total: np.ndarray, counts: bytes, excess: bytes) -> None:
    clipped = _decompress(counts, total.shape, np.uint8)
    saturated = np.flatnonzero(clipped == _UINT8_MAX)
    total += clipped
    total[saturated] += _decompress(excess, saturated.shape, np.int32)


class _BinnedBlock(NamedTuple):
    """The ``bins`` of ``size`` rows and, per split condition, a bitset of the rows that go right.

    The bins are padded so that each feature starts at the same offset in every block.
    """

    size: int
    bins: np.ndarray
    going_right: np.ndarray


class _Tests(NamedTuple):
    """Distinct split conditions in the trees' top ``levels``, as packed (feature, cut) keys."""

    levels: int
    keys: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[np.ndarray]) -> "_Tests":
        levels = _BITWISE_LEVELS
        tree_keys = np.array(
            [_enumerate_paths(nodes, levels)[0] for nodes in trees], np.int64, ndmin=2
        )
        while (
            len(keys := np.unique(tree_keys[:, : 2**levels - 1])) > _MAX_BITWISE_TESTS
        ):
            levels -= 1
        return cls(levels, keys)

    def applied(self, bins: np.ndarray) -> _BinnedBlock:
        """Evaluate each condition on all rows once, regardless of how many trees use it."""
        size = bins.shape[1]
        padded = np.zeros((len(bins), _PADDED_ROWS), bins.dtype)
        padded[:, :size] = bins
        num_words = math.ceil(size / _WORD_BITS)
        going_right = np.empty((len(self.keys), num_words), np.uint64)
        features, cuts = np.divmod(self.keys, 2**_BIN_BITS)
        cuts = np.minimum(cuts, np.iinfo(bins.dtype).max).astype(bins.dtype)[:, None]
        for feature in np.unique(features):
            mask = features == feature
            is_above = padded[feature, : num_words * _WORD_BITS] > cuts[mask]
            going_right[mask] = (
                np.packbits(is_above).view(np.uint64).reshape(len(is_above), num_words)
            )
        return _BinnedBlock(size, padded, going_right)


def _enumerate_paths(nodes: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the condition keys on all paths of length ``levels``, by level, and each path's end node.

    Bit k of a path index is set if the path goes right at level k. No row goes right at a leaf.
    """
    top_nodes = nodes[: 2**levels]
    is_internal = top_nodes["left"] > 0
    keys = (top_nodes["feature"].astype(np.int64) << _BIN_BITS) + top_nodes["cut"]
    keys[~is_internal] = 2**_BIN_BITS - 1
    left = np.where(is_internal, top_nodes["left"], np.arange(len(top_nodes)))
    children = np.array([left, left + is_internal])
    level_nodes = [np.zeros(1, np.int64)]
    for _ in range(levels):
        level_nodes.append(children.take(level_nodes[-1], axis=1).ravel())
    return keys[np.concatenate(level_nodes)[: 2**levels - 1]], level_nodes[-1]


def _compute_path_indices(
    going_right: np.ndarray, condition_ids: np.ndarray
) -> np.ndarray:
    """Return each row's path index through the conditions, routing 64 rows per bitwise operation."""
    levels = len(condition_ids).bit_length()
    num_words = going_right.shape[1]
    path_masks = np.empty((2**levels, num_words), np.uint64)
    level_bits = np.empty((levels, num_words), np.uint64)
    path_masks[0] = 2**_WORD_BITS - 1
    going_right.take(condition_ids, axis=0, out=path_masks[1:], mode="wrap")
    for level in range(levels):
        left = path_masks[: 2**level]
        right = path_masks[2**level : 2 ** (level + 1)]
        right &= left
        np.bitwise_or.reduce(right, out=level_bits[level])
        if level + 1 < levels:
            left ^= right
    *low_bits, paths = np.unpackbits(level_bits.view(np.uint8), axis=1)
    for bit in reversed(low_bits):
        paths += paths
        paths += bit
    return paths


def _fast_take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values using NumPy's fastest mode. All indices are in range, so none wraps."""
    return values.take(indices, mode="wrap")


def _gather_bins(
    block: _BinnedBlock, start: np.ndarray, node_ids: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each row's bin for its node's feature. ``start`` maps nodes to feature offsets."""
    indices = _fast_take(start, node_ids)
    indices += rows
    return _fast_take(block.bins, indices)


class _TreeRouter(NamedTuple):
    """Routes rows to leaves, using bitsets for the top levels and lookups for the remaining ``steps``.

    ``asked`` holds the condition indices of the top levels, and ``ends`` each path's end node.
    """

    asked: np.ndarray
    ends: np.ndarray
    steps: int
    start: np.ndarray
    jump: np.ndarray

    def __call__(
        self, block: _BinnedBlock, rows: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        values = np.arange(len(self.jump)) if values is None else values
        return self.leaves(block, rows, self.paths(block), values)

    def paths(self, block: _BinnedBlock) -> np.ndarray:
        """Return each row's path index through the top levels."""
        if len(self.asked) and block.size:
            return _compute_path_indices(block.going_right, self.asked)[: block.size]
        return np.zeros(block.size, np.uint8)

    def leaves(
        self,
        block: _BinnedBlock,
        rows: np.ndarray,
        paths: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        """Route ``rows`` from their ``paths`` to leaves and look up the per-node ``values``."""
        if not self.steps:
            return _fast_take(_fast_take(values, self.ends), _fast_take(paths, rows))
        node_ids = _fast_take(self.ends, _fast_take(paths, rows))
        for _ in range(self.steps):
            bins = _gather_bins(block, self.start, node_ids, rows)
            node_ids = _fast_take(self.jump, node_ids)
            node_ids += bins
            node_ids >>= _BIN_BITS
        return _fast_take(values, node_ids)


def _build_router(nodes: np.ndarray, tests: _Tests) -> _TreeRouter:
    """Build a router that maps rows to leaves, for blocks on which ``tests`` were evaluated."""
    levels = len(_level_end_offsets(nodes)) - 1
    bitwise_levels = min(levels, tests.levels)
    keys, end_nodes = _enumerate_paths(nodes, bitwise_levels)
    feature_offsets = nodes["feature"].astype(np.int64) * _PADDED_ROWS
    left = nodes["left"].astype(np.int64)
    # Adding a bin above the cut carries into the right child's index. Leaves map to themselves.
    child_jump = ((left + 1) << _BIN_BITS) - 1 - nodes["cut"]
    jump = np.where(left > 0, child_jump, np.arange(len(nodes)) << _BIN_BITS)
    return _TreeRouter(
        tests.keys.searchsorted(keys),
        end_nodes,
        levels - bitwise_levels,
        feature_offsets,
        jump,
    )


def _create_rng(params: TreeParams, *stream_keys: int) -> np.random.Generator:
    seed_words = [
        word
        for key in (params.seed, *stream_keys)
        for word in divmod(int(key) % 2**64, 2**32)
    ]
    return np.random.default_rng(np.array(seed_words, np.uint32))


def _sample_candidate_features(
    params: TreeParams, tree: int, opened: np.ndarray, width: int
) -> np.ndarray:
    """Sample the features that each open node may split on, with one column per node."""
    all_features = np.tile(
        np.arange(width, dtype=np.min_scalar_type(width)), (len(opened), 1)
    )
    shuffled = _create_rng(params, 0, tree, opened[0]).permuted(all_features, axis=1)
    return np.sort(shuffled[:, : params.candidates]).T


def _poisson_quantiles() -> np.ndarray:
    """Return a lookup table from uniform random draws to Poisson(1) bootstrap counts."""
    pmf = [math.exp(-1) / math.factorial(k) for k in range(12)]
    frequencies = np.diff(
        np.rint(np.cumsum(pmf) * _NUM_POISSON_QUANTILES), prepend=0
    ).astype(int)
    return np.repeat(np.arange(len(frequencies), dtype=np.uint8), frequencies)


def _draw_uint16(rng: np.random.Generator, size: int) -> np.ndarray:
    """Draw the equivalent of ``integers(_NUM_POISSON_QUANTILES)`` from the raw generator output."""
    words = rng.bit_generator.random_raw(math.ceil(size / 4))
    return words.astype("<u8", copy=False).view("<u2")[:size]


def _build_node_index(nodes: int, node_ids: np.ndarray) -> np.ndarray:
    """Map each node in ``range(nodes)`` to its position in ``node_ids``, or -1 if absent."""
    slots = np.full(nodes, -1)
    slots[node_ids] = np.arange(len(node_ids))
    return slots


def _assign_rows_to_nodes(
    params: TreeParams,
    tree: int,
    level: _Level,
    tests: _Tests,
    blocks: list,
    accumulator: HistogramAccumulator | None,
) -> Iterator[tuple]:
    """Yield (block, row indices, bootstrap counts, node slots) for the sampled rows of each block.

    Only rows at open nodes without a full histogram are yielded. As a side effect, rows at the
    level's smaller children are added to ``accumulator``.
    """
    router = _build_router(level.forks, tests)
    partial_nodes = level.opened[~level.is_whole]
    node_to_slot = _build_node_index(
        len(level.forks), np.concatenate([level.smaller, partial_nodes])
    )
    quantiles = _poisson_quantiles()
    num_smaller = len(level.smaller)
    in_bag_threshold = int(quantiles.searchsorted(1))
    is_active_node = (node_to_slot >= 0) | (level.forks["left"] > 0)
    active_paths = is_active_node[router.ends].tobytes().ljust(_UINT8_MAX + 1, b"\0")

    def with_sample_counts(draws: np.ndarray | None, rows: np.ndarray) -> tuple:
        if draws is None:
            return rows, np.ones(len(rows), np.int32)
        return rows, _fast_take(quantiles, _fast_take(draws, rows)).astype(np.int32)

    for block_idx, (block_id, block) in enumerate(blocks):
        paths, draws = router.paths(block), None
        is_active_row = np.frombuffer(
            bytearray(paths.data).translate(active_paths), bool
        )
        if params.bootstrap:
            draws = _draw_uint16(_create_rng(params, 1, tree, block_id), block.size)
            is_active_row &= draws >= in_bag_threshold
        [rows] = is_active_row.nonzero()
        slots = router.leaves(block, rows, paths, node_to_slot)
        if not (router.steps or len(partial_nodes)):
            accumulator.add(block_idx, *with_sample_counts(draws, rows), slots)
            continue
        if num_smaller:
            # The unsigned view puts slot -1 (a node that is not counted) above the upper bound.
            [selected] = (slots.view(np.uint64) < num_smaller).nonzero()
            accumulator.add(
                block_idx,
                *with_sample_counts(draws, _fast_take(rows, selected)),
                _fast_take(slots, selected),
            )
        [selected] = (slots >= num_smaller).nonzero()
        if len(selected):
            yield block, *with_sample_counts(
                draws, _fast_take(rows, selected)
            ), _fast_take(slots, selected) - num_smaller


def _compute_stripe_histograms(
    blocks: list[tuple],
    params: TreeParams,
    levels: dict[int, _Level],
    bundles: Bundles,
    chunk_size: int,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (tree, first node, counts) per chunk. Overwrites the (ID, bins) pairs in ``blocks``."""
    width = len(bundles.sizes)
    num_bins = max(bundles.sizes)
    accumulator = None
    if any(len(level.smaller) for level in levels.values()):
        accumulator = HistogramAccumulator(bundles, [bins for _, bins in blocks])
    tests = _Tests.of([level.forks for level in levels.values()])
    for block_idx, (block_id, bins) in enumerate(blocks):
        blocks[block_idx] = block_id, tests.applied(bins)
    for tree, level in levels.items():
        candidates = _sample_candidate_features(params, tree, level.opened, width)
        features = candidates[:, ~level.is_whole]
        chunk_starts = range(0, features.shape[1], chunk_size)
        assignments = _assign_rows_to_nodes(
            params, tree, level, tests, blocks, accumulator
        )
        assignments = assignments if len(chunk_starts) == 1 else list(assignments)
        for first in chunk_starts:
            chunk_features = features[:, first : first + chunk_size]
            yield tree, first, _compute_label_histograms(
                assignments, chunk_features, first, num_bins
            )
        if len(level.smaller):
            counts = accumulator.drain(len(level.smaller))
            # Zero out unused histograms so that they compress away in the shuffle.
            counts[~level.needed(candidates, width)] = 0
            yield tree, _WHOLE, counts


def _compute_label_histograms(
    assignments: Iterable[tuple], features: np.ndarray, first: int, num_bins: int
) -> np.ndarray:
    """Count rows per candidate feature, node, label and bin, for open nodes starting at ``first``.

    With few nodes, pairs of candidates share a joint histogram that is marginalized at the end.
    """
    num_candidates, num_nodes = features.shape
    group_size = 2 if num_nodes * 2 * num_bins**2 <= _MAX_JOINT_CELLS else 1
    offset_groups = list(
        batched(np.ascontiguousarray(features, np.int64) * _PADDED_ROWS, group_size)
    )
    counts = np.zeros(
        (len(offset_groups), num_nodes * 2 * num_bins**group_size), np.int32
    )
    buffered = []
    for block, rows, sample_counts, slots in assignments:
        slots = slots - first if first else slots
        # The unsigned view puts negative slots (earlier chunks) above the upper bound.
        in_chunk = slots.view(np.uint64) < num_nodes
        if not in_chunk.all():
            selected = np.flatnonzero(in_chunk)
            rows = _fast_take(rows, selected)
            sample_counts = _fast_take(sample_counts, selected)
            slots = _fast_take(slots, selected)
        cells = slots + slots
        cells += _fast_take(block.bins[-1], rows)
        cells *= num_bins**group_size
        group_bins = []
        for offsets, *paired_offsets in offset_groups:
            bins = _gather_bins(block, offsets, slots, rows)
            if paired_offsets:
                bins = bins + _gather_bins(
                    block, paired_offsets[0], slots, rows
                ) * np.uint16(num_bins)
            group_bins.append(bins)
        buffered.append((cells.astype(np.uint32), sample_counts, group_bins))
    # Fill one histogram at a time: one fits in the CPU cache, but all of them together would not.
    for group_idx, histogram in enumerate(counts):
        for cells, sample_counts, group_bins in buffered:
            np.add.at(
                histogram,
                (cells + group_bins[group_idx]).astype(np.intp),
                sample_counts,
            )
    if group_size == 1:
        return counts
    joint = counts.reshape(len(offset_groups), num_nodes * 2, num_bins, num_bins)
    marginals = np.stack(
        [np.einsum("pcji->pci", joint), np.einsum("pcji->pcj", joint)], axis=1
    )
    return marginals.reshape(2 * len(offset_groups), -1)[:num_candidates]


def _weighted_gini(
    negatives: np.ndarray, positives: np.ndarray, weights: Sequence[float]
) -> np.ndarray:
    """Return half the Gini impurity of the class counts, multiplied by their total weight."""
    neg_weight = negatives * weights[0]
    pos_weight = positives * weights[1]
    return (
        neg_weight
        * pos_weight
        / np.maximum(neg_weight + pos_weight, np.finfo(float).tiny)
    )


def _positive_probability(nodes: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    neg_weight = nodes["negatives"] * weights[0]
    pos_weight = nodes["positives"] * weights[1]
    return pos_weight / np.maximum(neg_weight + pos_weight, np.finfo(float).tiny)


def _find_best_splits(
    counts: np.ndarray,
    features: np.ndarray,
    weights: Sequence[float],
    params: TreeParams,
) -> np.ndarray:
    """Return each node with the children of its best split. Its ``left`` is 1 if the gain is positive."""
    left = np.ascontiguousarray(counts.transpose(2, 1, 0, 3)).cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left
    parent_impurity = _weighted_gini(*total, weights)
    gains = parent_impurity - (
        _weighted_gini(*left, weights) + _weighted_gini(*right, weights)
    )
    meets_min_leaf = np.minimum(left.sum(axis=0), right.sum(axis=0)) >= params.min_leaf
    # Ignore gains that are only floating-point rounding error.
    gains = np.where(
        meets_min_leaf & (gains > 1e-14 * parent_impurity), gains, 0
    ).reshape(len(gains), -1)
    node_idx = np.arange(len(gains))
    best_idx = gains.argmax(axis=1)
    candidate, cut = np.divmod(best_idx, counts.shape[-1])
    splits = np.zeros((len(node_idx), 3), _NODE_DTYPE)
    class_counts = (
        total[:, :, 0, 0],
        left[:, node_idx, candidate, cut],
        right[:, node_idx, candidate, cut],
    )
    splits["negatives"], splits["positives"] = np.stack(class_counts, axis=-1)
    splits["feature"][:, 0], splits["cut"][:, 0] = features[candidate, node_idx], cut
    splits["left"][:, 0] = (gains[node_idx, best_idx] > 0) & (params.max_depth > 0)
    return splits


def _extended(nodes: np.ndarray, opened: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return the tree extended by one level, with ``splits`` applied to the ``opened`` nodes."""
    is_split = splits["left"][:, 0] > 0
    children = splits[is_split, 1:].ravel()
    extended = np.concatenate([nodes, children])
    extended[opened] = splits[:, 0]
    extended["left"][opened[is_split]] = np.arange(len(nodes), len(extended), 2)
    return extended


def _find_splittable_nodes(nodes: np.ndarray, max_depth: int) -> np.ndarray:
    """Return the indices of impure nodes in the last level, or none once ``max_depth`` is reached."""
    level_ends = _level_end_offsets(nodes)
    last_level = nodes[level_ends[-2] :] if len(level_ends) <= max_depth else nodes[:0]
    return level_ends[-2] + _find_impure_nodes(last_level)


def _find_impure_nodes(nodes: np.ndarray) -> np.ndarray:
    """Return the indices of nodes that contain both classes."""
    return np.flatnonzero((nodes["negatives"] > 0) & (nodes["positives"] > 0))


def _count_node_samples(nodes: np.ndarray) -> np.ndarray:
    return nodes["negatives"] + nodes["positives"]


def _find_reusable_top_levels(
    params: TreeParams, forests: dict[TreeParams, list[np.ndarray]]
) -> list[np.ndarray]:
    """Return the deepest reusable prefix of each leading tree, from forests with the same sampling.

    The best split under a lower ``min_leaf`` is also the best under a higher one that allows it.
    Two such trees are therefore identical above the first level with a node too small for either.
    """
    prefixes = defaultdict(list)
    for cached_params in (
        cached for cached in forests if cached.min_leaf <= params.min_leaf
    ):
        for tree_id, nodes in enumerate(forests[cached_params][: params.trees]):
            min_samples = np.minimum.accumulate(nodes["negatives"] + nodes["positives"])
            shared_depth = sum(
                min_samples[end - 1] >= params.min_leaf
                for end in _level_end_offsets(nodes)[1:]
            )
            prefixes[tree_id].append(
                _truncate_tree(nodes, min(shared_depth, params.max_depth))
            )
    return [max(prefixes[tree_id], key=len) for tree_id in range(len(prefixes))]


def _level_end_offsets(nodes: np.ndarray) -> list[int]:
    """Return the cumulative node count at the end of each level."""
    level_ends = [1]
    while level_ends[-1] < len(nodes):
        level_ends.append(int(nodes["left"][: level_ends[-1]].max()) + 2)
    return level_ends


def _truncate_tree(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Return a copy of the tree truncated to ``depth``."""
    truncated = nodes[: _level_end_offsets(nodes)[: depth + 1][-1]].copy()
    truncated["left"][truncated["left"] >= len(truncated)] = 0
    return truncated


def _prune_tree(nodes: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    """Collapse subtrees whose leaves all predict the same label."""
    left = nodes["left"].copy()
    predictions = _positive_probability(nodes, weights) > 0.5
    keep_mask = np.ones(len(nodes), bool)
    while True:
        internal = np.flatnonzero(left)
        left_child = left[internal]
        right_child = left[internal] + 1
        is_redundant = (
            (left[left_child] == 0)
            & (left[right_child] == 0)
            & (predictions[left_child] == predictions[right_child])
        )
        if not is_redundant.any():
            break
        left[internal[is_redundant]] = 0
        keep_mask[left_child[is_redundant]] = keep_mask[right_child[is_redundant]] = (
            False
        )
    pruned = nodes[keep_mask]
    pruned["left"] = (np.cumsum(keep_mask) - 1)[left[keep_mask]]
    is_leaf = pruned["left"] == 0
    pruned["feature"][is_leaf] = pruned["cut"][is_leaf] = 0
    return pruned


class _BinnedTreesModelWriter(StageWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        batches = []
        for tree, nodes in enumerate(self.instance.trees):
            for first in range(0, len(nodes), _NODES_PER_RECORD):
                chunk = nodes[first : first + _NODES_PER_RECORD]
                fields = {name: [chunk[name].copy()] for name in _NODE_DTYPE.names}
                batches.append(
                    pa.record_batch({"tree": [tree], "first": [first], **fields})
                )
        table = pa.Table.from_batches(batches)
        self.sparkSession.createDataFrame(table).write.parquet(f"{path}/trees")


class _BinnedTreesModelReader(DefaultParamsReader):
    def load(self, path: str) -> BinnedTreesModel:
        model = super().load(path)
        table = self.sparkSession.read.parquet(f"{path}/trees").toArrow()
        table = table.sort_by([("tree", "ascending"), ("first", "ascending")])
        offsets = np.cumsum([0, *map(len, table["left"])])
        nodes = np.zeros(offsets[-1], _NODE_DTYPE)
        for name in _NODE_DTYPE.names:
            nodes[name] = table[name].combine_chunks().flatten()
        root_offsets = offsets[:-1][table["first"].to_numpy() == 0]
        model.trees = np.split(nodes, root_offsets[1:])
        return model
