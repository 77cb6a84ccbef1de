"""Find and collapse periodic runs: spans in which a text repeats itself word for word.

Generated and scraped texts contain repetition loops of any length, and testing every period would
take quadratic time, so periods are bucketed into scales. At each scale, a sliding window over the
word n-gram hashes selects the lowest one, its minimizer. Within a run, the window one period later
selects the same n-gram, and each such pair is a seed that is extended word by word. Periods too
short to fit a window are scanned directly.

Hashes are only used to generate candidates: every run is verified against the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    sha2,
    struct,
    transform,
    when,
)

from offblock.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    list_sums,
    mix64,
    run_start_mask,
)
from offblock.llm.rewriting import replace_spans, rewrite_texts
from offblock.llm.words import VERBATIM, Words, derive_text_columns

_RUN_FIELDS = ("start", "length", "period")
_RUNS_SCHEMA = "n_words long, runs array<struct<start:long, length:long, period:long>>, collapsed string"
_MAX_SHORT_PERIOD = 16
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class RunCriteria:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(
                "Minimizers are only sure to meet in runs of three repeats or more"
            )

    def shortest(self, period: int) -> int:
        """Return the minimum length in words of a run with this period."""
        return max(self.min_words, self.min_repeats * period)

    def apply(self, texts: pa.Array) -> pa.RecordBatch:
        """Compute the ``n_words``, ``runs`` and ``collapsed`` columns for each text."""
        words = Words.of(texts, VERBATIM)
        tokens = words.spelled(np.arange(len(words)))
        symbols = tokens.dictionary_encode().indices.to_numpy()
        starts, lengths, periods = find_symbol_runs(symbols, words.per_text, self).T

        text_indices = words.text_of(starts)
        fields = [starts - words.offsets[text_indices], lengths, periods]
        runs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)
        keep_mask = ~_coverage_mask(len(words), starts + periods, starts + lengths)
        kept_tokens = to_list_array(
            tokens.filter(keep_mask).cast(pa.string()),
            list_sums(keep_mask, words.offsets),
        )
        return pa.record_batch(
            {
                "n_words": words.per_text,
                "runs": to_list_array(
                    runs, np.bincount(text_indices, minlength=len(texts))
                ),
                "collapsed": pc.binary_join(kept_tokens, " "),
            }
        )

    def trim(self, texts: pa.Array) -> pa.Array:
        """Remove repeated words and their leading whitespace. Return null for texts with no run."""
        words = Words.of(texts, VERBATIM)
        symbols = (
            words.spelled(np.arange(len(words))).dictionary_encode().indices.to_numpy()
        )
        starts, lengths, periods = find_symbol_runs(symbols, words.per_text, self).T
        drop_mask = _coverage_mask(len(words), starts + periods, starts + lengths)
        # A text's first word is always kept, so each span starts at a word end in the same text.
        span_bounds = words.bounds[np.flatnonzero(np.diff(drop_mask, append=False)), 1]
        return replace_spans(texts, span_bounds[0::2], span_bounds[1::2], "")


def find_runs(documents: DataFrame, criteria: RunCriteria = RunCriteria()) -> DataFrame:
    """Find the periodic runs in each row of ``documents`` (``doc_id``, ``text``) without a shuffle.

    A run is a maximal span in which words one ``period`` apart are identical, where ``period`` is
    the smallest such distance. ``runs`` lists each run's zero-based ``start``, ``length`` and
    ``period``, sorted by start and then period. Runs may overlap or be nested. ``collapsed`` is the
    text with every run reduced to its first period and the words joined by single spaces.

    Words are split on ASCII whitespace and compared verbatim. A null or blank text has ``n_words``
    0, no runs and an empty ``collapsed``. Texts of any length are searched in full, in O(n log n)
    time. Duplicate rows each produce an output row, empty input gives empty output, and other
    columns are ignored.
    """
    return documents.select("doc_id", derive_text_columns(criteria.apply, _RUNS_SCHEMA))


def collapse_runs(
    documents: DataFrame, criteria: RunCriteria = RunCriteria()
) -> DataFrame:
    """Collapse runs in ``text``, keeping all rows and columns. Texts with no run are unchanged."""
    with_runs = documents.select(
        struct("*").alias("row"), derive_text_columns(criteria.apply, _RUNS_SCHEMA)
    )
    text = when(F.size("runs") > 0, col("collapsed")).otherwise(col("row.text"))
    return with_runs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def trim_runs(documents: DataFrame, criteria: RunCriteria = RunCriteria()) -> DataFrame:
    """Like ``collapse_runs``, but preserve the lines, paragraphs and indentation around each run.

    Only the whitespace before each dropped word is removed. Null texts, blank texts and texts with
    no run are unchanged. Duplicate rows are preserved, and empty input gives empty output.
    """
    return rewrite_texts(documents, criteria.trim)


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Return a fixed-size summary row for each row of ``find_runs`` output.

    The summary describes the run with the most repeats (the first one on ties) and includes digests
    of all runs and of the collapsed text. The four columns describing that run are null if the text
    has no runs.
    """

    def pick_most_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", *(run[name] for name in _RUN_FIELDS)), lit("\n"))

    return runs_df.withColumn(
        "best", aggregate("runs", get("runs", 0), pick_most_repeated)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )


def find_symbol_runs(
    symbols: np.ndarray, text_lengths: np.ndarray, criteria: RunCriteria
) -> np.ndarray:
    """Return (start, length, period) for every run in concatenated texts of non-negative symbols."""
    # Terminate each text with a unique sentinel so that no run crosses a text boundary.
    text_ends = np.cumsum(text_lengths)
    text_indices = np.arange(len(text_lengths))
    delimited = np.insert(symbols, text_ends, -1 - text_indices)
    spans = [
        *_find_short_period_runs(delimited, criteria),
        *_find_long_period_runs(delimited, text_lengths, criteria),
    ]
    # Deduplicate spans by keeping the smallest period; the others are multiples of it.
    min_periods = {
        (start, end): period for start, end, period in sorted(spans, reverse=True)
    }
    runs = sorted(
        (start, period, end - start) for (start, end), period in min_periods.items()
    )
    starts, periods, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    return np.column_stack(
        [starts - np.searchsorted(text_ends + text_indices, starts), lengths, periods]
    )


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that marks the positions covered by any span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _find_short_period_runs(
    symbols: np.ndarray, criteria: RunCriteria
) -> Iterator[tuple[int, int, int]]:
    for period in range(1, _MAX_SHORT_PERIOD + 1):
        is_match = symbols[period:] == symbols[:-period]
        bounds = np.flatnonzero(np.diff(is_match, prepend=False, append=False)).reshape(
            -1, 2
        )
        is_long_enough = bounds[:, 1] + period - bounds[:, 0] >= criteria.shortest(
            period
        )
        for start, end in bounds[is_long_enough].tolist():
            yield start, end + period, period


def _find_long_period_runs(
    symbols: np.ndarray, text_lengths: np.ndarray, criteria: RunCriteria
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, period) for runs with long periods, one scale at a time.

    Each scale covers periods from ``min_period`` to ``max_period`` using n-grams of ``max_period``
    words. Such an n-gram spans a full period, so within a run it first recurs exactly one period
    later. The window is the widest that fits twice, one period apart, in the scale's shortest run.
    """
    hashes, max_period = mix64(symbols), 1
    positions = np.arange(len(symbols))
    active_lengths = text_lengths
    while criteria.shortest(max_period + 1) <= text_lengths.max(initial=0):
        min_period = max_period + 1
        if not (
            is_long_enough := active_lengths >= criteria.shortest(min_period)
        ).all():
            keep_mask = np.repeat(is_long_enough, active_lengths + 1)
            hashes = hashes[keep_mask]
            positions = positions[keep_mask]
            active_lengths = active_lengths[is_long_enough]
        step = max_period if max_period < _MAX_SHORT_PERIOD else max_period // 2
        hashes = mix64(hashes * GOLDEN_GAMMA + np.roll(hashes, -step))
        max_period = max_period + step
        if min_period > _MAX_SHORT_PERIOD:
            anchors = minimizers(
                hashes, (criteria.min_repeats - 1) * min_period - max_period + 1
            )
            anchors = anchors[np.argsort(hashes[anchors], kind="stable")]
            distances = np.diff(positions[anchors])
            is_seed = (
                (np.diff(hashes[anchors]) == 0)
                & (distances >= min_period)
                & (distances <= max_period)
            )
            yield from _extend_seeds(
                symbols, positions[anchors[:-1][is_seed]], distances[is_seed], criteria
            )


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the sorted positions of all window minimizers.

    Hashes are compared by their upper 32 bits, and ties go to the leftmost position.
    """
    keys = np.full(
        -(-len(hashes) // window_size) * window_size, np.iinfo(np.uint64).max, np.uint64
    )
    keys[: len(hashes)] = hashes & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    # Each window is a suffix of one window-sized block followed by a prefix of the next.
    blocks = keys.reshape(-1, window_size)
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()[
        window_size - 1 : len(hashes)
    ]
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    window_min = np.minimum(suffix_min[: len(prefix_min)], prefix_min)
    return (window_min[run_start_mask(window_min)] & _POSITION_MASK).astype(np.int64)


def _extend_seeds(
    symbols: np.ndarray, seeds: np.ndarray, periods: np.ndarray, criteria: RunCriteria
) -> Iterator[tuple[int, int, int]]:
    """Extend each seed in both directions, skipping same-period seeds that the result covers."""
    seed_keys = np.sort(periods * len(symbols) + seeds)
    seed_index = 0
    while seed_index < len(seed_keys):
        period, seed = divmod(int(seed_keys[seed_index]), len(symbols))
        start = seed - _common_prefix_length(
            symbols[:seed][::-1], symbols[: seed + period][::-1]
        )
        match_end = seed + _common_prefix_length(
            symbols[seed + period :], symbols[seed:]
        )
        if match_end + period - start >= criteria.shortest(period):
            yield start, match_end + period, period
        seed_index = np.searchsorted(
            seed_keys, period * len(symbols) + match_end, "right"
        )


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    prefix_length = 0
    while prefix_length < len(shorter):
        chunk_end = min(4 * prefix_length + 64, len(shorter))
        is_mismatch = (
            shorter[prefix_length:chunk_end] != longer[prefix_length:chunk_end]
        )
        if is_mismatch.any():
            return prefix_length + int(is_mismatch.argmax())
        prefix_length = chunk_end
    return prefix_length
