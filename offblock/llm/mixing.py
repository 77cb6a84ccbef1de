"""Mix sources to target weights using balanced sampling (the cube method).

To upsample a source to 1.4 times its word count, every document is included once, and a second
time with probability 0.4. Independent draws would miss the target by the length of entire long
documents. Instead, the inclusion probabilities follow a random walk to 0 or 1 that preserves the
source's expected word and document counts, leaving only two probabilities per source to round
(Deville and Tillé, "Efficient Balanced Sampling", 2004). If those belong to long documents, the
landing phase compensates by flipping a few other decisions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from offblock.llm.tables import document_key, store, replicate_documents
from offblock.llm.words import NON_BLANK, Words, derive_text_columns
from offblock.operators.joins import Lookup
from offblock.operators.ordered import with_row_number
from offblock.sources.workspace import temporary_dir

_NUM_CONSTRAINTS = 2
_GROUP_SIZE = 32
_ROUNDING_TOLERANCE = 1e-9
# Each cell reserves one in this many documents for the landing phase.
_LANDING_RESERVE_SIZE = 16
# Approximate limit on the number of distinct word totals tracked by the landing phase.
_MAX_LANDING_TOTALS = 2**16


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The mix has ``share`` times the corpus word count and includes no document more than
    ``max_epochs`` times. Each task balances about ``cell_size`` documents at a time. ``tolerance``
    is the maximum relative error from a source's target, where its document sizes allow it.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    cell_size: int = 2048
    tolerance: float = 0.0005

    def __post_init__(self) -> None:
        if self.share < 0 or self.cell_size < 4 * _NUM_CONSTRAINTS:
            raise ValueError(
                "The share must not be negative, and a cell needs 8 documents"
            )


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = documents.select("source").distinct()
    ranked = with_row_number(sources, [], [col("source").isNull(), "source"])
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select("source", get(lit(list(cycle)), cycle_index).alias("weight"))


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the copy count for each row of ``documents`` (``doc_id``, ``text``, ``source``).

    The word budget is split across sources by ``weight``. Any shortfall of a capped source is
    redistributed to the others, also by weight. Each output row has the document's ``key`` and
    ``source``, its ``size`` in words, the ``source_size`` and ``target`` of its source, its number
    of ``copies``, and the number of words sampled (``taken``).

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. Null or blank texts have size 0. Duplicate rows each
    produce an output row. Texts are never split, however long. Empty input gives empty output, and
    other columns are ignored. The result depends on the seed, but not on row order or partitioning.
    """

    def count_words(texts: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"size": Words.of(texts, NON_BLANK).per_text})

    source_key = struct("source").alias("origin")
    doc_sizes = documents.select(
        document_key("text", "source"),
        source_key,
        derive_text_columns(count_words, "size long"),
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(source_key)
        .agg(F.sum("weight").alias("weight"))
    )
    with temporary_dir(documents.sparkSession, "mixing") as scratch_dir:
        units = store(
            doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows")),
            scratch_dir,
        )
        sources = units.groupBy("origin").agg(
            F.sum(col("size") * col("rows")).alias("source_size"),
            ceil(count("*") / config.cell_size).alias("cells"),
        )
        targets = _with_targets(
            store(sources.join(source_weights, "origin", "left"), scratch_dir), config
        )
        epochs = zeroifnull(try_divide("target", "source_size"))
        expected = Lookup.of(targets, "origin").attach(units, "inner")
        sampled = _sample_copy_counts(
            expected.withColumn("copies", epochs * col("rows")), config, scratch_dir
        )
        exploded = sampled.withColumn("row", explode(sequence(lit(0), col("rows") - 1)))
        copies = expr("(CAST(copies AS BIGINT) + row) DIV rows")
        return store(
            exploded.select(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                (copies * col("size")).alias("taken"),
                copies.alias("copies"),
                "origin.source",
                "key",
            )
        )


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each document by its copy count from ``plan_mix``, preserving all columns."""
    plan = plan_mix(documents, weights, config).withColumn("rows", lit(1))
    return replicate_documents(documents, document_key("text", "source"), plan)


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count, computed by water-filling.

    The words per unit of weight increase until uncapped sources cover the shortfall of capped ones.
    """
    weight = zeroifnull("weight").cast("double")
    cap = when(weight > 0, col("source_size") * config.max_epochs).otherwise(0)
    budget = config.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        capped_words, uncapped_weight = sources.agg(
            zeroifnull(F.sum(when(is_capped, cap))), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(words_per_weight * weight, cap)
            ).drop("weight")
        words_per_weight = (budget - capped_words) / uncapped_weight


def _sample_copy_counts(
    units: DataFrame, config: MixConfig, scratch_dir: str
) -> DataFrame:
    """Round the expected ``copies`` to integers by balanced sampling.

    Each source is hash-partitioned into cells. A cell leaves at most two documents undecided, and
    these are regrouped into fewer cells until a single cell rounds the last two in the landing
    phase. A reserve of already decided documents is carried forward for that phase.
    """
    reserve_size = config.cell_size // _LANDING_RESERVE_SIZE

    def balance_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("draw")
        sizes = cell["size"].to_numpy().astype(float)
        num_cells = cell["cells"][0].as_py()
        rng = np.random.default_rng([abs(cell["draw"][0].as_py()), num_cells])
        probs = run_flight_phase(cell["chance"].to_numpy(), sizes, rng)
        fractional_rows = np.flatnonzero(
            _snap_to_integers(cell["copies"].to_numpy()) % 1
        )
        is_open = np.zeros(len(cell), bool)
        if num_cells > 1:
            is_open[fractional_rows[:reserve_size]] = is_open[probs % 1 > 0] = True
        else:
            leeway = config.tolerance * cell["target"][0].as_py()
            probs[fractional_rows] = run_landing_phase(
                probs[fractional_rows], sizes[fractional_rows], leeway
            )
        columns = dict(zip(cell.column_names, cell.columns, strict=True))
        return pa.table(columns | {"chance": probs, "open": is_open})

    undecided = units.select(
        "*",
        xxhash64("key", lit(config.seed)).alias("draw"),
        (col("copies") % 1).alias("chance"),
        lit(True).alias("open"),
    )
    decided = []
    while not decided or not undecided.isEmpty():
        bucketed = undecided.withColumn("cell", pmod("draw", "cells"))
        balanced = store(
            bucketed.groupBy("origin", "cell").applyInArrow(
                balance_cell, bucketed.schema
            ),
            scratch_dir,
        )
        decided.append(balanced.filter("NOT open"))
        next_num_cells = ceil(
            col("cells") * (_NUM_CONSTRAINTS + reserve_size) / config.cell_size
        )
        undecided = balanced.filter("open").withColumn("cells", next_num_cells)
    rounded_copies = floor("copies") + col("chance")
    return reduce(DataFrame.unionByName, decided).withColumn("copies", rounded_copies)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight phase, moving all but at most two inclusion probabilities to 0 or 1.

    Preserves the expectation of each probability, as well as their sum and size-weighted sum.
    """
    probs = _snap_to_integers(probs)
    while len(undecided := np.flatnonzero(probs % 1)) > _NUM_CONSTRAINTS:
        # Vectorise the walk over small groups. Pad the last group with an already decided dummy.
        groups = np.append(
            undecided, np.full(-len(undecided) % _GROUP_SIZE, len(probs))
        )
        groups = groups.reshape(-1, _GROUP_SIZE)
        padded_sizes = np.append(sizes, 0)
        groups = np.take_along_axis(
            groups, np.argsort(-padded_sizes[groups], kind="stable"), 1
        )
        padded_probs = np.append(probs, 0)
        padded_probs[groups] = _null_space_walk(
            padded_probs[groups], padded_sizes[groups], rng
        )
        probs = padded_probs[:-1]
    return probs


def _null_space_walk(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Random-walk each row in the null space of its two constraints, one cube face per step."""
    while (is_active := np.count_nonzero(probs % 1, axis=1) > _NUM_CONSTRAINTS).any():
        current = probs[is_active]
        is_free = current % 1 > 0
        # Weight the longest documents most so they are decided first, leaving short ones to round.
        proposal = (
            is_free
            * rng.uniform(1, 2, current.shape)
            * 0.25 ** np.cumsum(is_free, axis=1)
        )
        direction = _orthogonalise(
            _orthogonalise(proposal, is_free),
            _orthogonalise(sizes[is_active] * is_free, is_free),
        )
        magnitude = np.where(direction == 0, np.nan, np.abs(direction))
        max_forward = np.nanmin(
            np.where(direction > 0, 1 - current, current) / magnitude, axis=1
        )
        max_back = np.nanmin(
            np.where(direction > 0, current, 1 - current) / magnitude, axis=1
        )
        step = np.where(
            rng.random(len(current)) * (max_forward + max_back) < max_back,
            max_forward,
            -max_back,
        )
        probs[is_active] = _snap_to_integers(current + step[:, None] * direction)
    return probs


def _orthogonalise(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return the component of each row of ``vectors`` orthogonal to the same row of ``basis``."""
    squared_norm = (basis * basis).sum(axis=1, keepdims=True)
    dot_product = (vectors * basis).sum(axis=1, keepdims=True)
    return vectors - basis * dot_product / np.where(squared_norm > 0, squared_norm, 1)


def _snap_to_integers(values: np.ndarray) -> np.ndarray:
    nearest = np.round(values)
    return np.where(np.abs(values - nearest) < _ROUNDING_TOLERANCE, nearest, values)


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, leeway: float = math.inf
) -> np.ndarray:
    """Run the landing phase, returning the rounding with the smallest word count error.

    While the error exceeds ``leeway`` words, decided documents are reconsidered one at a time,
    alternating between selected and unselected ones. This relaxes the document count constraint
    before the word count constraint, and changes only a few sampling decisions.
    """
    rounded = np.round(probs)
    is_undecided = probs % 1 > 0
    rank = np.where(rounded, np.cumsum(rounded), np.cumsum(1 - rounded))
    bin_width = max(1.0, sizes.sum() / _MAX_LANDING_TOTALS)
    # Track each candidate rounding as its word count error and a bitmask of flipped documents.
    errors = np.array([(rounded - probs) @ sizes])
    flip_masks = np.zeros(1, object)
    for doc_index in np.lexsort([rank, ~is_undecided]).tolist():
        if not is_undecided[doc_index] and np.abs(errors).min() <= max(
            leeway, bin_width / 2
        ):
            break
        errors = np.append(
            errors, errors + (1 - 2 * rounded[doc_index]) * sizes[doc_index]
        )
        flip_masks = np.append(flip_masks, flip_masks | 1 << doc_index)
        unique_indices = np.unique(np.floor(errors / bin_width), return_index=True)[1]
        errors = errors[unique_indices]
        flip_masks = flip_masks[unique_indices]
    best_mask = flip_masks[np.abs(errors).argmin()]
    return np.abs(
        rounded - [best_mask >> doc_index & 1 for doc_index in range(len(rounded))]
    )
