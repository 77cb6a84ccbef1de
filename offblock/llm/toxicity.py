"""Detect toxic passages as the maximal scoring segments of a text.

Each word is scored by its log-odds of coming from a toxic text; neutral words score slightly below
zero. A single linear scan finds all maximal scoring segments (Ruzzo and Tompa, "A Linear Time
Algorithm for Finding All Maximal Scoring Subsequences", 1999).

Longer clean texts are more likely to contain a high-scoring segment by chance. These scores follow
an extreme value distribution (Karlin and Altschul, 1990), whose tail is fitted on held-out clean
texts. This gives each segment a p-value, and the p-values are aggregated into per-text features.
"""

import math
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, substring, xxhash64

from offblock.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    list_element_indices,
)
from offblock.llm.examples import (
    SAMPLE_SIZE,
    sample_labelled_examples,
    fit_logistic_regression,
    sigmoid,
)
from offblock.llm.lexicon import (
    STEM_BYTES,
    TERMS_SCHEMA,
    UNITS_PER_NAT,
    Lexicon,
    score_terms,
    estimate_base_rate,
)
from offblock.llm.rewriting import replace_spans, rewrite_texts
from offblock.llm.tables import store
from offblock.llm.words import (
    ALPHANUMERIC,
    Words,
    derive_text_columns,
    iter_text_slices,
)
from offblock.sources.workspace import temporary_dir

SIGNIFICANCE = 0.05
MASK = "[removed]"

_NUM_FOLDS = 4
_WORDS_PER_PART = 100_000
_STEPS_PER_BATCH = 4096
# The tail of the segment score distribution starts at odds of 100:1.
_TAIL_START = math.log(100)
# Calibrated log-odds give a tail decay rate of 1. This is the weight of that prior, in segments.
_PRIOR_SEGMENTS = 10
# Prior for the exceedance rate: one tail segment per this many words of clean text.
_PRIOR_WORDS = 1000

_PASSAGE_SCHEMA = (
    "start: long, length: long, log_odds: double, p_value: double, text: string"
)


@dataclass(frozen=True)
class Segments:
    """The ordered maximal segments of a batch of texts, each with a text index and score in nats.

    A lack of segments is weak evidence when a text has few distinct words. ``doubt`` is the
    probability that a toxic text with that many distinct words contains only neutral ones.
    """

    words_per_text: np.ndarray
    owners: np.ndarray
    scores: np.ndarray
    doubt: np.ndarray | float = 0.0


@dataclass(frozen=True)
class ExtremeValues:
    """Tail model for clean text: ``rate`` exceedances per word, with exponential ``decay``."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, segments: Segments, weights: np.ndarray) -> "ExtremeValues":
        """Fit the tail with the peaks-over-threshold method, using per-text sample weights."""
        tail_weights = weights[segments.owners] * (segments.scores > _TAIL_START)
        peaks = tail_weights.sum()
        excess = tail_weights @ (segments.scores - _TAIL_START)
        return cls(
            (peaks + 1) / (weights @ segments.words_per_text + _PRIOR_WORDS),
            (peaks + _PRIOR_SEGMENTS) / (excess + _PRIOR_SEGMENTS),
        )

    def surprises(self, segments: Segments) -> np.ndarray:
        """Return each segment's surprisal (-log p-value) relative to clean text of equal length."""
        expected_peaks = self.rate * segments.words_per_text[segments.owners]
        log_expected = np.log(expected_peaks) - self.decay * (
            segments.scores - _TAIL_START
        )
        # In the far tail, the Gumbel survival function converges to the expected segment count.
        gumbel_log_sf = np.log(-np.expm1(-np.exp(np.maximum(log_expected, -30))))
        return -np.minimum(gumbel_log_sf, log_expected)

    def evidence(self, segments: Segments, significance: float) -> np.ndarray:
        """Return the features of each text: intercept, log1p of total surprisal, and ``doubt``.

        The total is the sum over significant segments, or the highest surprisal if there are none.
        """
        surprisals = self.surprises(segments)
        num_texts = len(segments.words_per_text)
        significant = surprisals * (surprisals >= -math.log(significance))
        totals = np.bincount(segments.owners, significant, num_texts).astype(float)
        np.maximum.at(totals, segments.owners, surprisals)
        return np.column_stack(np.broadcast_arrays(1, np.log1p(totals), segments.doubt))


@dataclass(frozen=True)
class ToxicityModel:
    """Word log-odds, the clean-text tail model and the logistic regression coefficients."""

    lexicon: Lexicon
    extremes: ExtremeValues
    significance: float
    coefficients: np.ndarray

    def judge(self, texts: pa.Array) -> pa.RecordBatch:
        """Return the ``score``, ``n_words`` and significant ``passages`` of each text."""
        words = Words.of(texts, ALPHANUMERIC)
        starts, ends, segments = _find_segments(words, self.lexicon)
        p_values = np.exp(-self.extremes.surprises(segments))
        significant = np.flatnonzero(p_values <= self.significance)
        starts = starts[significant]
        ends = ends[significant]
        text_ids = segments.owners[significant]
        passages = {
            "start": starts - words.offsets[text_ids],
            "length": ends - starts,
            "log_odds": segments.scores[significant],
            "p_value": p_values[significant],
            "text": words.quoted(texts, starts, ends),
        }
        structs = pa.record_batch(passages).to_struct_array()
        features = self.extremes.evidence(segments, self.significance)
        return pa.record_batch(
            {
                "score": sigmoid((features * self.coefficients).sum(axis=1)),
                "n_words": words.per_text,
                "passages": to_list_array(
                    structs, np.bincount(text_ids, minlength=len(texts))
                ),
            }
        )

    def redact(self, texts: pa.Array, mask: str) -> pa.Array:
        """Replace each significant passage with ``mask``; return null for texts that have none."""
        words = Words.of(texts, ALPHANUMERIC)
        starts, ends, segments = _find_segments(words, self.lexicon)
        is_significant = np.exp(-self.extremes.surprises(segments)) <= self.significance
        first_words = starts[is_significant]
        last_words = ends[is_significant] - 1
        return replace_spans(
            texts, words.bounds[first_words, 0], words.bounds[last_words, 1], mask
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    significance: float = SIGNIFICANCE,
) -> ToxicityModel:
    """Fit a model on at most ``sample_size`` labelled documents (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Rows with a null in either input are skipped,
    and conflicting labels resolve to 1. Duplicates share their weight; see
    ``sample_labelled_examples``. Without any toxic examples, the model classifies nothing as toxic.
    Other columns are ignored.
    """
    valid_labels = labels.select("doc_id", "toxic").filter(
        col("toxic").cast("int").isin(0, 1)
    )
    with temporary_dir(documents.sparkSession, "toxicity") as temp_dir:
        examples = sample_labelled_examples(
            documents, valid_labels, sample_size, temp_dir
        ).select(
            "doc_id",
            "text",
            "weight",
            col("marks")[0].alias("toxic"),
            pmod("kin", lit(_NUM_FOLDS)).alias("fold"),
        )
        *fold_lexicons, lexicon = _learn_lexicons(examples, temp_dir)
        held_out = (
            _out_of_fold_segments(examples, fold_lexicons).toArrow().sort_by("doc_id")
        )
    scores = held_out["scores"].combine_chunks()
    text_ids = list_element_indices(scores.value_lengths().to_numpy())[0]
    word_counts = held_out["n_words"].to_numpy()
    all_neutral_probs = held_out["doubt"].to_numpy()
    toxic = held_out["toxic"].to_numpy()
    weights = held_out["weight"].to_numpy()
    segments = Segments(
        word_counts, text_ids, scores.flatten().to_numpy(), all_neutral_probs
    )
    tail_model = ExtremeValues.fit(segments, weights * (toxic == 0))
    coefficients = fit_logistic_regression(
        tail_model.evidence(segments, significance), toxic, weights
    )
    return ToxicityModel(lexicon, tail_model, significance, coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each row of ``documents`` (``doc_id``, ``text``) without a shuffle.

    ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if it is at least
    0.5. ``passages`` lists each significant segment with its zero-based ``start`` and ``length``
    in words (out of ``n_words``), its ``log_odds``, its ``p_value`` and its original ``text``. If
    two overlapping segments have the same score, the shorter one is returned.

    Words are runs of letters and digits, with only A-Z lower-cased. A null or blank text is scored
    like a very short text with no toxic words. Longer texts need higher segment scores to reach
    the same p-value. Duplicate rows are preserved, empty input gives empty output, and other
    columns are ignored.
    """
    schema = f"score double, n_words long, passages array<struct<{_PASSAGE_SCHEMA}>>"
    scored = documents.select("doc_id", derive_text_columns(model.judge, schema))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "n_words", "passages")


def redact_passages(
    documents: DataFrame, model: ToxicityModel, mask: str = MASK
) -> DataFrame:
    """Replace each passage found by ``score_toxicity`` with ``mask``, keeping all rows and columns.

    This avoids dropping a long text, of any length, because of one toxic passage. Text outside the
    passages is unchanged, as are null and blank texts. Duplicate rows are preserved, empty input
    gives empty output, and no shuffle is needed.
    """
    return rewrite_texts(documents, lambda texts: model.redact(texts, mask))


def maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start, end and sum of each maximal scoring segment in concatenated integer lists.

    Segments always start and end with a run of positive scores and never split one, so the scan
    iterates over those runs. Segments are stored in a flat array of machine integers.
    """
    # Each entry holds the start, the end, the prefix sums before and after the segment, and the
    # index of the nearest previous segment with a lower starting prefix sum.
    stack, stride = array("q"), 5
    for start, end, low, high, list_start in _iter_positive_runs(scores, offsets):
        prev = len(stack) - stride
        while prev >= 0 and stack[prev] >= list_start:
            prev_start, _, prev_low, prev_high, prev_link = stack[prev : prev + stride]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del stack[prev:]
            prev = prev_link
        stack.extend((start, end, low, high, prev))
    starts, ends, lows, highs, _ = np.asarray(stack, np.int64).reshape(-1, stride).T
    return np.column_stack([starts, ends, highs - lows])


def _iter_positive_runs(scores: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
    """Yield each positive run's start, end, prefix sums before and after, and list offset."""
    positive = np.pad(scores > 0, 1)
    cumsum = lengths_to_offsets(scores)
    same_run = positive[:-1] & positive[1:]
    same_run[offsets] = False
    starts, ends = (
        np.flatnonzero(side & ~same_run) for side in (positive[1:], positive[:-1])
    )
    for i in range(0, len(starts), _STEPS_PER_BATCH):
        start, end = (bounds[i : i + _STEPS_PER_BATCH] for bounds in (starts, ends))
        list_start = offsets[np.searchsorted(offsets, start, "right") - 1]
        yield from np.column_stack(
            [start, end, cumsum[start], cumsum[end], list_start]
        ).tolist()


def _find_segments(
    words: Words, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, Segments]:
    encoded = words.spelled(np.arange(len(words))).dictionary_encode()
    starts, ends, sums = maximal_segments(lexicon.score(encoded), words.offsets).T
    distinct_counts = np.bincount(
        _distinct_text_word_pairs(words, encoded)[0], minlength=len(words.per_text)
    )
    all_neutral_probs = np.exp(distinct_counts * lexicon.ordinary_score / UNITS_PER_NAT)
    text_ids = words.text_of(starts)
    return (
        starts,
        ends,
        Segments(words.per_text, text_ids, sums / UNITS_PER_NAT, all_neutral_probs),
    )


def _distinct_text_word_pairs(
    words: Words, encoded: pa.DictionaryArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word dictionary index) pairs as two arrays."""
    text_ids = np.repeat(np.arange(len(words.per_text)), words.per_text)
    packed_pairs = np.sort(text_ids << 32 | encoded.indices)
    packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
    return packed_pairs >> 32, packed_pairs & 2**32 - 1


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield weighted document frequencies by word, fold and label. A word counts once per text."""
    for examples in iter_text_slices(batches):
        words = Words.of(examples["text"], ALPHANUMERIC)
        encoded = (
            words.spelled(np.arange(len(words))).cast(pa.binary()).dictionary_encode()
        )
        text_ids, word_ids = _distinct_text_word_pairs(words, encoded)
        occurrences = pa.table(
            examples.select(["fold", "toxic", "weight"]).take(text_ids)
        )
        occurrences = occurrences.append_column(
            "word", encoded.dictionary.take(word_ids)
        )
        grouped = occurrences.group_by(["word", "fold", "toxic"], use_threads=False)
        doc_freqs = grouped.aggregate([("weight", "sum")]).rename_columns(
            {"weight_sum": "uses"}
        )
        yield from doc_freqs.to_batches()


def _learn_lexicons(examples: DataFrame, temp_dir: str) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one trained on all folds."""
    counts = examples.mapInArrow(
        _count_document_frequencies, "word binary, fold long, toxic int, uses double"
    )
    counts = store(counts, temp_dir)
    fold_stats = (
        counts.groupBy("fold", "toxic")
        .agg(F.sum("uses").alias("uses"), count("*"))
        .toArrow()
    )
    totals = [
        _counts_excluding_fold(fold_stats, fold).sum(axis=1)
        for fold in range(_NUM_FOLDS + 1)
    ]

    def score_partition(partition: pa.Table) -> pa.Table:
        words = partition["word"].combine_chunks().dictionary_encode()
        tables = []
        for fold, total in enumerate(totals):
            doc_freqs = np.array(
                [
                    np.bincount(words.indices, weights)
                    for weights in _counts_excluding_fold(partition, fold)
                ]
            )
            terms = score_terms(words.dictionary, doc_freqs, estimate_base_rate(*total))
            tables.append(terms.append_column("without", pa.repeat(fold, len(terms))))
        return pa.concat_tables(tables)

    num_partitions = max(
        1, math.ceil(fold_stats["count(1)"].to_numpy().sum() / _WORDS_PER_PART)
    )
    partition_id = pmod(
        xxhash64(substring("word", 1, STEM_BYTES[0])), lit(num_partitions)
    )
    partitioned = counts.withColumn("part", partition_id.cast("int")).repartitionById(
        num_partitions, "part"
    )
    terms = (
        partitioned.groupBy("part")
        .applyInArrow(score_partition, f"{TERMS_SCHEMA}, without long")
        .toArrow()
    )
    return [
        Lexicon.of(terms.filter(pc.field("without") == fold), *total)
        for fold, total in enumerate(totals)
    ]


def _counts_excluding_fold(counts: pa.Table, fold: int) -> np.ndarray:
    """Return the toxic and clean counts of each row, with zeros for rows in ``fold``."""
    doc_freqs = counts["uses"].to_numpy() * (counts["fold"].to_numpy() != fold)
    toxic = counts["toxic"].to_numpy()
    return np.array([doc_freqs * toxic, doc_freqs * (1 - toxic)])


def _out_of_fold_segments(
    examples: DataFrame, lexicons: Sequence[Lexicon]
) -> DataFrame:
    """Compute each example's segment ``scores`` using the lexicon trained without its fold."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            for fold, lexicon in enumerate(lexicons):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                *_, segments = _find_segments(
                    Words.of(held_out["text"], ALPHANUMERIC), lexicon
                )
                segment_counts = np.bincount(segments.owners, minlength=len(held_out))
                segment_cols = {
                    "n_words": segments.words_per_text,
                    "doubt": segments.doubt,
                    "scores": to_list_array(segments.scores, segment_counts),
                }
                yield pa.record_batch(
                    {name: held_out[name] for name in passthrough_cols} | segment_cols
                )

    passthrough_cols = ["doc_id", "toxic", "weight"]
    schema_df = examples.selectExpr(
        *passthrough_cols, "0L AS n_words", "0D AS doubt", "array(0D) AS scores"
    )
    return examples.mapInArrow(score_batches, schema_df.schema.toNullable())
