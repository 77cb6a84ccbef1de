"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword. Each bit splits the languages into two groups and is predicted
by a binary classifier over byte n-grams. A text is assigned the language whose codeword has the
lowest loss, which tolerates several mispredicted bits. Each bit's loss is weighted by its training
accuracy on that language (Escalera, Pujol and Radeva, "Loss-Weighted Decoding for
Error-Correcting Output Coding", 2008).
"""

import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, posexplode, when

from offblock.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    matrix_to_list_array,
    unaligned_view,
)
from offblock.llm.tables import sample_ids, store
from offblock.llm.words import (
    ALPHABETIC,
    SLICE_BYTES,
    SPACE,
    slice_by_bytes,
    text_bytes,
    derive_text_columns,
)
from offblock.operators.checks import InputValidationError
from offblock.operators.joins import Lookup
from offblock.sources.workspace import temporary_dir

UNDETERMINED = "und"
SAMPLE_SIZE = 5_000
MAX_LANGUAGES = 256
CODE_BITS = 64

_NGRAM_SIZES = (2, 3, 4)
_SLOT_BITS = 17
_SMOOTHING = 0.01
_NUM_CANDIDATE_CODES = 100
# Overlapping n-grams are highly correlated, so cap the effective number of n-grams per text.
_EFFECTIVE_NGRAMS = 25
# Multiplier for 32-bit Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted ECOC language classifier.

    ``code`` and ``loss_weights`` have one row per language; ``gram_weights`` has one row per bit.
    """

    languages: Sequence[str]
    code: np.ndarray
    gram_weights: np.ndarray
    loss_weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's per-bit margins to language probabilities."""
        loss_if_one = np.logaddexp(0, -margins)
        loss_if_zero = np.logaddexp(0, margins)
        one_weights = self.loss_weights * (self.code > 0)
        zero_weights = self.loss_weights * (self.code < 0)
        distances = (
            loss_if_one @ one_weights.T + loss_if_zero @ zero_weights.T
        ) * math.log2(len(self.languages))
        likelihoods = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def best_two(self, texts: pa.Array) -> pa.RecordBatch:
        """Return the two most likely languages for each text, with their probabilities."""
        probs = np.pad(
            self.decode(_compute_margins(texts, self.gram_weights)), ((0, 0), (0, 1))
        )
        labels = pa.array([*self.languages, None], pa.string())
        best, second = np.argsort(-probs, kind="stable")[:, :2].T
        rows = np.arange(len(texts))
        return pa.record_batch(
            [
                labels.take(best),
                probs[rows, best],
                labels.take(second),
                probs[rows, second],
            ],
            ["best", "belief", "second", "second_belief"],
        )


def fit_language_classifier(
    documents: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    code_bits: int = CODE_BITS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageClassifier:
    """Fit a classifier on at most ``sample_size`` documents (``doc_id``, ``text``) per ``lang``.

    Rows with a null id or language are ignored. If none remain, the classifier always predicts
    ``und``. Codewords have up to ``code_bits`` bits; longer codes correct more errors but are
    slower. Fitting holds 1 MB per language in memory, so exceeding ``max_languages`` raises an error.
    """
    labelled = documents.select("doc_id", "lang", "text").filter("lang IS NOT NULL")
    with temporary_dir(documents.sparkSession, "languages") as scratch_dir:
        sampled_ids = store(sample_ids(labelled, sample_size, ["lang"]), scratch_dir)
        if sampled_ids.select("lang").distinct().count() > max_languages:
            raise InputValidationError(f"There are more than {max_languages} languages")
        sampled_docs = Lookup.of(sampled_ids, "doc_id", "lang").attach(
            labelled, "left_semi"
        )
        sample = store(
            sampled_docs.groupBy("doc_id", "lang").agg(F.min("text").alias("text")),
            scratch_dir,
        )
        ngram_counts = sample.groupBy("lang").applyInArrow(
            _count_ngrams, "lang string, counts binary"
        )
        profiles = sorted(ngram_counts.collect())
        languages = [row.lang for row in profiles] or [UNDETERMINED]
        codebook = generate_codewords(len(languages), code_bits)
        counts = np.array([np.frombuffer(row.counts, np.int64) for row in profiles])
        ngram_weights = np.array(
            [_fit_bit_weights(counts, bit > 0) for bit in codebook.T], np.float32
        )
        accuracy = _bit_accuracy(
            sample.filter(_has_letter()), languages, codebook, ngram_weights
        )
    return LanguageClassifier(
        languages, codebook, ngram_weights, accuracy / accuracy.sum(1)[:, None]
    )


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier, min_score_gap: float = 0.5
) -> DataFrame:
    """Predict the language ``lang_pred`` for each row of ``documents`` (``doc_id``, ``text``).

    ``score`` is the confidence, from 0 to 1. A row is ``ambiguous`` if its score is less than
    ``min_score_gap`` above that of the ``runner_up``. Ties are broken by language name.

    Text that is null or has no letters is ``und`` and ambiguous, with score 0. Duplicate rows are
    preserved. Predictions use only the text, without truncation, and require no shuffle.
    """
    schema = "best string, belief double, second string, second_belief double"
    is_classifiable = _has_letter() & lit(list(classifier.languages) != [UNDETERMINED])
    predictions = documents.select(
        "doc_id",
        is_classifiable.alias("readable"),
        derive_text_columns(classifier.best_two, schema),
    )
    is_classifiable = col("readable")
    score_gap = col("belief") - col("second_belief")
    return predictions.select(
        "doc_id",
        when(is_classifiable, col("best")).otherwise(UNDETERMINED).alias("lang_pred"),
        when(is_classifiable, col("belief")).otherwise(0.0).alias("score"),
        when(is_classifiable, col("second")).alias("runner_up"),
        when(is_classifiable, score_gap < min_score_gap)
        .otherwise(True)
        .alias("ambiguous"),
    )


def generate_codewords(num_languages: int, max_bits: int = CODE_BITS) -> np.ndarray:
    """Return the best-separated of many random codebooks, with one row of +1/-1 per language.

    Each bit is a distinct split of the languages, so the number of splits caps the code length.
    """
    rng = random.Random(0)
    num_bits = min(max_bits, 2 ** (num_languages - 1) - 1)

    def sample_codebook() -> np.ndarray:
        splits: set[int] = set()
        while len(splits) < num_bits:
            splits.add(rng.randrange(1, 2 ** (num_languages - 1)))
        bits = [
            [split >> row & 1 for split in sorted(splits)]
            for row in range(num_languages)
        ]
        return 2 * np.array(bits, np.int64) - 1

    def max_similarity(codebook: np.ndarray) -> int:
        return (codebook @ codebook.T)[np.triu_indices(num_languages, 1)].max(
            initial=-num_bits
        )

    return min(
        (sample_codebook() for _ in range(_NUM_CANDIDATE_CODES)), key=max_similarity
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _hash_ngrams(texts: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the hash slot of every n-gram, as one array per n-gram size, and the text offsets.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), " "
    )
    data, offsets = text_bytes(padded, ALPHABETIC)
    is_non_space = data != SPACE
    keep_mask = np.append(True, is_non_space[1:] | is_non_space[:-1])
    keep_mask[offsets[:-1]] = keep_mask[offsets[-1] :] = True
    offsets = lengths_to_offsets(list_sums(keep_mask, offsets))
    windows = unaligned_view(data[keep_mask], "<u4")[: offsets[-1]].copy()
    # Mask each text's trailing n-grams so they do not include bytes from the next text.
    for size in range(1, max(_NGRAM_SIZES)):
        windows[(offsets[1:] - size)[np.diff(offsets) >= size]] &= 2 ** (8 * size) - 1
    slots = (
        ((windows & 2 ** (8 * size) - 1) * _HASH_MULTIPLIER >> 32 - _SLOT_BITS).astype(
            np.intp
        )
        for size in _NGRAM_SIZES
    )
    return slots, offsets


def _count_ngrams(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**_SLOT_BITS, np.int64)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            for slots in _hash_ngrams(batch["text"][row_slice])[0]:
                counts += np.bincount(slots, minlength=len(counts))
    yield pa.record_batch({"lang": [key[0].as_py()], "counts": [counts.tobytes()]})


def _fit_bit_weights(counts: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit Naive Bayes weights for one bit, centred between its two classes' closest languages."""
    freqs = counts / counts.sum(axis=1, keepdims=True)
    smoothing = _SMOOTHING * (freqs.mean(axis=0) + 1 / freqs.shape[1])
    weights = np.log(
        (freqs[is_positive].mean(axis=0) + smoothing)
        / (freqs[~is_positive].mean(axis=0) + smoothing)
    )
    mean_scores = freqs @ weights
    return weights - (
        mean_scores[is_positive].min() + mean_scores[~is_positive].max()
    ) / 2 * counts.any(axis=0)


def _compute_margins(texts: pa.Array, ngram_weights: np.ndarray) -> np.ndarray:
    """Return the log-odds that each bit is 1, for each text."""
    slots_by_size, offsets = _hash_ngrams(texts)
    sums = np.zeros((len(texts), len(ngram_weights)))
    for slots in slots_by_size:
        for bit, weights in enumerate(ngram_weights):
            sums[:, bit] += list_sums(weights.take(slots), offsets, np.float32)
    num_ngrams = len(_NGRAM_SIZES) * np.diff(offsets)[:, None]
    return (
        sums
        / num_ngrams
        * np.sqrt(num_ngrams * _EFFECTIVE_NGRAMS / (num_ngrams + _EFFECTIVE_NGRAMS))
    )


def _bit_accuracy(
    sample: DataFrame,
    languages: Sequence[str],
    codebook: np.ndarray,
    ngram_weights: np.ndarray,
) -> np.ndarray:
    """Return the smoothed accuracy of each bit's classifier on each language."""

    def compute_batch_margins(texts: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {"margins": matrix_to_list_array(_compute_margins(texts, ngram_weights))}
        )

    margins = sample.select(
        "lang", derive_text_columns(compute_batch_margins, "margins array<double>")
    )
    bit_margins = margins.select("lang", posexplode("margins").alias("bit", "margin"))
    smoothed_rate = (count_if(col("margin") > 0) + 1) / (count("*") + 2)
    rates_df = bit_margins.groupBy("lang", "bit").agg(smoothed_rate)
    positive_rates = np.full(codebook.shape, 0.5)
    for language, bit, rate in rates_df.collect():
        positive_rates[languages.index(language), bit] = rate
    return np.where(codebook > 0, positive_rates, 1 - positive_rates)
