"""A quality classifier that combines per-document predictions with a site-level prior.

Logistic regression predicts the probability that a text has a defect from its surface statistics
and the cue words learned for that defect. These probabilities are aggregated by host and by path.
Each host's rate is shrunk towards the corpus rate, and each path's rate towards its host's rate,
with stronger shrinkage for smaller groups. The shrinkage strength is estimated from the variance
between hosts and between paths. The path rate then replaces the classifier's prior via Bayes' rule.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    regexp_extract,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from offblock.functions.conditions import any_of
from offblock.llm.arrays import (
    distinct_rows,
    to_list_array,
    list_sums,
    matrix_to_list_array,
    list_element_indices,
)
from offblock.llm.examples import (
    PROBABILITY_EPSILON,
    SAMPLE_SIZE,
    sample_labelled_examples,
    fit_logistic_regression,
    sigmoid,
)
from offblock.llm.tables import document_key, drop_documents, store
from offblock.llm.url_filter import url_host, url_path
from offblock.llm.words import (
    ALPHANUMERIC,
    Words,
    shingle_sets,
    text_bytes,
    derive_text_columns,
)
from offblock.operators.joins import Lookup
from offblock.sources.workspace import temporary_dir

Cues = Sequence[np.ndarray]

# Minimum positive-to-negative ratio of a cue's document frequency ("texts") or density. The first
# finds words that signal a defect on their own; the second, words that are harmless in small doses.
_CUE_RATIOS = {"texts": 50, "density": 10}
# Significance level that sets the minimum number of positive examples a cue must occur in.
_CUE_SIGNIFICANCE = 1e-6
# Pseudocount added to the word count in term densities, so that very short texts do not dominate.
_DILUTION = 100
_STEM_BYTES = 5

# Character classes: uppercase letters, digits, prose punctuation, and other symbols.
_CHAR_CLASSES = (string.ascii_uppercase, string.digits, ".,", string.punctuation)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Site:
    """The columns that identify a document's origin. Nulls are treated as empty strings."""

    host: Column
    path: Column

    @classmethod
    def of_url(cls, url: Column) -> "Site":
        """Build a site from a URL's host and the first directory of its path."""
        return cls(url_host(url), regexp_extract(url_path(url), "^/[^/]*/", 0))


@dataclass(frozen=True)
class QualityClassifier:
    """The cue lists, regression weights and training base rate for each defect."""

    defects: Sequence[str]
    cues: Sequence[Cues]
    weights: Sequence[np.ndarray]
    base_rates: Sequence[float]

    def chances(self, texts: pa.Array) -> pa.RecordBatch:
        """Predict each defect's probability from the text alone, as list column ``evidence``."""
        pairs = zip(_features(texts, self.cues), self.weights, strict=True)
        probabilities = sigmoid(
            np.column_stack([features @ weights for features, weights in pairs])
        )
        return pa.record_batch({"evidence": matrix_to_list_array(probabilities)})


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityClassifier:
    """Train a classifier on at most ``sample_size`` labelled documents (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and one column per defect: 1 if present, 0 if absent, null if unknown.
    Conflicting labels resolve to 1. Texts without words are ignored. The rest of the sample is used
    for training, with duplicates sharing their weight as described in ``sample_labelled_examples``.
    A defect with no examples is never predicted.
    """
    defects = [name for name in labels.columns if name != "doc_id"]
    with temporary_dir(documents.sparkSession, "quality") as scratch_dir:
        sample = sample_labelled_examples(documents, labels, sample_size, scratch_dir)
        class_totals = [
            (_weighted_label_sum(i, 1), _weighted_label_sum(i, 0))
            for i in range(len(defects))
        ]
        base_rates = sample.agg(
            *((pos + 0.5) / (pos + neg + 2) for pos, neg in class_totals)
        ).first()
        cues = _learn_cues(sample, base_rates, scratch_dir)

        def extract_features(texts: pa.Array) -> pa.RecordBatch:
            return pa.record_batch(
                {"features": matrix_to_list_array(np.hstack(_features(texts, cues)))}
            )

        features_col = derive_text_columns(extract_features, "features array<double>")
        table = (
            sample.select("doc_id", "marks", "weight", features_col)
            .toArrow()
            .sort_by("doc_id")
        )
    num_features = _features(pa.array([""]), cues)[0].shape[1]
    features = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(-1, len(defects), num_features)
    )
    targets = (
        pc.list_flatten(table["marks"])
        .fill_null(-1)
        .to_numpy()
        .reshape(-1, len(defects))
    )
    sample_weights = table["weight"].to_numpy()
    weights = []
    for i, target in enumerate(targets.T):
        labelled = target >= 0
        weights.append(
            fit_logistic_regression(
                features[labelled, i], target[labelled], sample_weights[labelled]
            )
        )
    return QualityClassifier(defects, cues, weights, list(base_rates))


def score_quality(
    documents: DataFrame,
    classifier: QualityClassifier,
    site: Site,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row of ``documents`` (``doc_id``, ``text``, and the columns ``site`` references).

    ``quality`` is the probability of having no defect, and ``keep`` is whether it meets the
    threshold. Each defect adds three columns: ``<defect>_evidence`` from the text alone,
    ``<defect>_prior`` from the site's other documents, and the posterior ``<defect>_chance``.

    Null or blank texts have quality 0 and are excluded from site statistics. Duplicate rows are
    each scored and each count towards their site. Long texts are not truncated, empty input gives
    empty output, and other columns are ignored.
    """
    evidence = documents.select(
        document_key("text", site.host, site.path),
        coalesce(site.host.cast("string"), lit("")).alias("host"),
        coalesce(site.path.cast("string"), lit("")).alias("path"),
        coalesce(col("text").rlike(r"\S"), lit(False)).cast("int").alias("counts"),
        derive_text_columns(classifier.chances, "evidence array<double>"),
    )
    evidence = store(evidence)
    defect_indices = range(len(classifier.defects))
    doc_contributions = [col("evidence")[i] * col("counts") for i in defect_indices]
    path_stats = evidence.groupBy("host", "path").agg(
        F.sum("counts").cast("double").alias("path_size"),
        array(*map(F.sum, doc_contributions)).alias("path_sums"),
    )
    path_stats = store(path_stats)
    host_stats = store(_aggregate_by_host(path_stats, defect_indices))
    site_stats = Lookup.of(
        host_stats.select("host", "host_size", "host_sums"), "host"
    ).attach(path_stats)
    joined = Lookup.of(store(site_stats), "host", "path").attach(evidence)

    quality = col("counts").cast("double")
    defect_cols = []
    for i, defect in enumerate(classifier.defects):
        corpus_rate, host_strength, path_strength = _estimate_hyperparameters(
            host_stats, i
        )
        path_sum = col("path_sums")[i]
        path_size = col("path_size")
        # Leave the path out of its host's rate, and the document out of its path's rate, to avoid
        # double counting.
        host_sum = col("host_sums")[i] - path_sum + host_strength * corpus_rate
        host_rate = host_sum / (col("host_size") - path_size + host_strength)
        effective_size = path_size - col("counts") + path_strength
        prior = (
            path_sum - doc_contributions[i] + path_strength * host_rate
        ) / effective_size
        text_prob = col("evidence")[i]
        odds = (
            _smoothed_odds(text_prob)
            / _smoothed_odds(lit(classifier.base_rates[i]))
            * _smoothed_odds(prior)
        )
        quality /= 1 + odds
        defect_cols += [
            text_prob.alias(f"{defect}_evidence"),
            prior.alias(f"{defect}_prior"),
            (odds / (1 + odds)).alias(f"{defect}_chance"),
        ]
    quality_cols = quality.alias("quality"), (quality >= threshold).alias("keep")
    return joined.select(
        "key.doc_id", *quality_cols, "host", "path", *defect_cols, "key"
    )


def drop_low_quality(
    documents: DataFrame,
    classifier: QualityClassifier,
    site: Site,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``keep``, preserving all columns."""
    rejected = score_quality(documents, classifier, site, threshold).filter("NOT keep")
    return drop_documents(
        documents, document_key("text", site.host, site.path), rejected
    )


def _smoothed_odds(probability: Column) -> Column:
    return (probability + PROBABILITY_EPSILON) / (1 - probability + PROBABILITY_EPSILON)


def _aggregate_by_host(path_stats: DataFrame, defect_indices: range) -> DataFrame:
    size = col("path_size")
    sums = [col("path_sums")[i] for i in defect_indices]
    return path_stats.groupBy("host").agg(
        F.sum(size).alias("host_size"),
        array(*map(F.sum, sums)).alias("host_sums"),
        count_if(size > 0).alias("paths"),
        F.sum(size**2).alias("squared_sizes"),
        array(*(F.sum(try_divide(path_sum**2, size)) for path_sum in sums)).alias(
            "path_squares"
        ),
    )


def _estimate_hyperparameters(
    host_stats: DataFrame, defect_index: int
) -> tuple[float, float, float]:
    """Estimate a defect's corpus rate and the host and path prior strengths, as pseudocounts.

    The between-host and between-path variance components come from a nested ANOVA.
    """
    size = col("host_size")
    total = col("host_sums")[defect_index]
    sums = (
        host_stats.filter(size > 0)
        .agg(
            count("*").alias("hosts"),
            F.sum("paths").alias("paths"),
            F.sum(size).alias("size"),
            F.sum(total).alias("total"),
            F.sum(total**2 / size).alias("by_host"),
            F.sum(col("path_squares")[defect_index]).alias("by_path"),
            F.sum(col("squared_sizes") / size).alias("path_in_host"),
            (F.sum("squared_sizes") / F.sum(size)).alias("path_in_all"),
            (F.sum(size**2) / F.sum(size)).alias("host_in_all"),
        )
        .first()
    )
    if not sums.hosts:
        return 0.0, 1.0, 1.0

    def estimate_variance(excess: float, weight: float) -> float:
        return max(excess, 0) / weight if weight >= 0.5 else 0.0

    def prior_strength(within: float, between: float) -> float:
        return (
            max(1.0, within / between)
            if between > PROBABILITY_EPSILON**2
            else 1 / PROBABILITY_EPSILON**2
        )

    rate = sums.total / sums.size
    residual_var = estimate_variance(
        sums.total - sums.by_path, sums.size - sums.paths
    ) or rate * (1 - rate)
    path_excess = sums.by_path - sums.by_host - (sums.paths - sums.hosts) * residual_var
    path_var = estimate_variance(path_excess, sums.size - sums.path_in_host)
    host_excess = sums.by_host - sums.total * rate - (sums.hosts - 1) * residual_var
    host_excess -= (sums.path_in_host - sums.path_in_all) * path_var
    host_var = estimate_variance(host_excess, sums.size - sums.host_in_all)
    return (
        rate,
        prior_strength(residual_var + path_var, host_var),
        prior_strength(residual_var, path_var),
    )


def _weighted_label_sum(
    defect_index: int, label: int, value: Column | float = 1.0
) -> Column:
    """Return the weighted sum of ``value`` over the examples with the given label for a defect."""
    return zeroifnull(
        F.sum(when(col("marks")[defect_index] == label, col("weight") * value))
    )


def _learn_cues(
    sample: DataFrame, base_rates: Sequence[float], scratch_dir: str
) -> list[Cues]:
    """Select the cue words and stems for each defect and each metric in ``_CUE_RATIOS``."""
    terms_col = derive_text_columns(
        _distinct_terms, "terms array<struct<term: long, density: double>>"
    )
    terms = sample.select("*", terms_col).select("marks", "weight", inline("terms"))

    def class_totals(defect_index: int, label: int) -> Column:
        texts = _weighted_label_sum(defect_index, label)
        density = _weighted_label_sum(defect_index, label, col("density"))
        return struct(texts.alias("texts"), density.alias("density"))

    term_stats = terms.groupBy("term").agg(
        array(*(class_totals(i, 1) for i in range(len(base_rates)))).alias("with"),
        array(*(class_totals(i, 0) for i in range(len(base_rates)))).alias("without"),
    )

    def is_cue(defect_index: int, metric: str) -> Column:
        rate = base_rates[defect_index]
        positive = col("with")[defect_index]
        negative = col("without")[defect_index]
        is_significant = positive["texts"] >= math.log(_CUE_SIGNIFICANCE) / math.log(
            rate
        )
        min_ratio = _CUE_RATIOS[metric] * rate / (1 - rate)
        return is_significant & (positive[metric] >= negative[metric] * min_ratio)

    def collect_cues(defect_index: int, metric: str) -> np.ndarray:
        return (
            cue_stats.filter(is_cue(defect_index, metric))
            .select("term")
            .toArrow()["term"]
            .to_numpy()
        )

    defect_metric_pairs = product(range(len(base_rates)), _CUE_RATIOS)
    cue_stats = store(
        term_stats.filter(any_of(is_cue(*pair) for pair in defect_metric_pairs)),
        scratch_dir,
    )
    return [
        [collect_cues(i, metric) for metric in _CUE_RATIOS]
        for i in range(len(base_rates))
    ]


def _term_fingerprints(words: Words) -> np.ndarray:
    """Return two fingerprints per word: one for the full word and one for its stem."""
    return np.column_stack(
        [words.fingerprints(), ~words.fingerprints(stem=_STEM_BYTES)]
    )


def _distinct_terms(texts: pa.Array) -> pa.RecordBatch:
    """Return each text's distinct terms with their densities (smoothed relative frequencies)."""
    words = Words.of(texts, ALPHANUMERIC)
    terms = _term_fingerprints(words).ravel().view(np.int64)
    text_indices = list_element_indices(2 * words.per_text)[0]
    unique_indices, inverse = distinct_rows(
        [text_indices, np.unique(terms, return_inverse=True)[1]]
    )
    densities = np.bincount(inverse) / (
        words.per_text[text_indices[unique_indices]] + _DILUTION
    )
    entries = pa.StructArray.from_arrays(
        [terms[unique_indices], densities], ["term", "density"]
    )
    terms_per_text = np.bincount(text_indices[unique_indices], minlength=len(texts))
    return pa.record_batch({"terms": to_list_array(entries, terms_per_text)})


def _features(texts: pa.Array, cues: Sequence[Cues]) -> list[np.ndarray]:
    """Build a feature matrix per defect, with one row per text and a leading intercept column."""
    words = Words.of(texts, ALPHANUMERIC)
    terms = _term_fingerprints(words)
    word_counts = np.maximum(words.per_text, 1)
    char_classes, text_offsets = text_bytes(texts, _BYTE_TO_CHAR_CLASS)
    word_lengths = words.bounds[:, 1] - words.bounds[:, 0]
    repeats_previous = np.append(False, terms[1:, 0] == terms[:-1, 0])
    repeats_previous[words.offsets[:-1][words.per_text > 0]] = False
    distinct_trigrams = np.diff(shingle_sets(terms[:, 0], words.per_text, 3)[1])
    # Smooth each ratio with pseudocounts typical of prose, so very short texts are not outliers.
    smoothed_bytes = np.diff(text_offsets) + 50
    smoothed_words = word_counts + 10
    surface_features = [
        np.ones(len(texts)),
        *(
            list_sums(char_classes == class_id, text_offsets) / smoothed_bytes
            for class_id in range(len(_CHAR_CLASSES))
        ),
        (list_sums(np.minimum(word_lengths, 20), words.offsets) + 50) / smoothed_words,
        (list_sums(word_lengths <= 3, words.offsets) + 4) / smoothed_words,
        (list_sums(word_lengths <= 5, words.offsets) + 6) / smoothed_words,
        list_sums(repeats_previous, words.offsets) / smoothed_words,
        np.maximum(word_counts - 2 - distinct_trigrams, 0) / smoothed_words,
        1 / np.sqrt(smoothed_words),
    ]

    def cue_features(cue_terms: np.ndarray) -> np.ndarray:
        is_cue = np.asarray(pc.is_in(terms.ravel().view(np.int64), pa.array(cue_terms)))
        cue_counts = list_sums(is_cue[::2] | is_cue[1::2], words.offsets)
        return np.column_stack(
            [cue_counts > 0, cue_counts > 1, np.sqrt(cue_counts / word_counts)]
        )

    return [
        np.column_stack([*surface_features, *map(cue_features, defect_cues)])
        for defect_cues in cues
    ]
