"""Sampling of labelled training examples and logistic regression for text classifiers."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    median,
)

from offblock.llm.arrays import to_list_array, list_element_indices
from offblock.llm.tables import sample_ids, store
from offblock.llm.words import ALPHANUMERIC, Words, shingle_sets, derive_text_columns

SAMPLE_SIZE = 20_000
# Probabilities are kept at least this far from 0 and 1.
PROBABILITY_EPSILON = 1e-6

_SHINGLE_WORDS = 5
_MINHASH_SIZE = 15
# Multiples of a power of two sum exactly in floating point, regardless of order.
_WEIGHT_STEP = 2.0**-24
_L2_PENALTY = 1.0
_NEWTON_STEPS = 30


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, sample_size: int, scratch_dir: str
) -> DataFrame:
    """Sample up to ``sample_size`` labelled texts, down-weighting near-duplicates.

    The result has ``doc_id``, ``text``, ``marks``, ``weight`` and ``kin``. ``marks`` is an array of
    the other columns of ``labels``, taking the maximum when labels conflict. Texts are deduplicated
    by id, keeping the first in sort order, and texts without words are dropped.

    All remaining sampled texts are kept. So that copies do not count as independent examples,
    ``weight`` is the inverse of the median document frequency of a text's sampled shingles. A text
    that shares less than half of them keeps its full weight. Near-duplicates usually have the same
    MinHash value, ``kin``.
    """
    sampled_labels = labels.join(broadcast(sample_ids(labels, sample_size)), "doc_id")
    label_array = array(
        *(F.max(col(name).cast("int")) for name in sampled_labels.columns[1:])
    )
    doc_labels = broadcast(
        sampled_labels.groupBy("doc_id").agg(label_array.alias("marks"))
    )
    texts = documents.select("doc_id", "text").join(doc_labels, "doc_id")
    texts = texts.groupBy("doc_id", "marks").agg(F.min("text").alias("text"))
    with_shingles = store(
        texts.select(
            "*", derive_text_columns(_bottom_k_shingles, "probes array<long>")
        ),
        scratch_dir,
    )

    shingles = with_shingles.select("doc_id", explode("probes").alias("probe"))
    shared_shingles = (
        shingles.groupBy("probe").agg(count("*").alias("holders")).filter("holders > 1")
    )
    weight = ceil(1 / median(coalesce("holders", lit(1))) / _WEIGHT_STEP) * _WEIGHT_STEP
    weights = shingles.join(broadcast(shared_shingles), "probe", "left").groupBy(
        "doc_id"
    )
    weights = store(
        weights.agg(weight.alias("weight"), F.min("probe").alias("kin")), scratch_dir
    )
    return with_shingles.drop("probes").join(broadcast(weights), "doc_id")


def _bottom_k_shingles(texts: pa.Array) -> pa.RecordBatch:
    """Return each text's smallest shingle fingerprints, a uniform sample of its shingles."""
    words = Words.of(texts, ALPHANUMERIC)
    shingles, offsets = shingle_sets(
        words.fingerprints(), words.per_text, _SHINGLE_WORDS
    )
    sketch_sizes = np.minimum(np.diff(offsets), _MINHASH_SIZE)
    text_idx, positions = list_element_indices(sketch_sizes)
    min_hashes = shingles[offsets[text_idx] + positions].view(np.int64)
    return pa.record_batch({"probes": to_list_array(min_hashes, sketch_sizes)})


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression using Newton's method on standardised features.

    The first column of ``features`` is the intercept and must be all ones.
    """
    coefficients = np.zeros(features.shape[1])
    if not labels.any():
        coefficients[0] = math.log(PROBABILITY_EPSILON)
        return coefficients
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    centre[0], scale[0] = 0, 1
    standardised = (features - centre) / scale
    penalty = _L2_PENALTY * np.eye(len(coefficients))
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(standardised @ coefficients)
        hessian = (
            standardised.T * (sample_weights * probs * (1 - probs)) @ standardised
            + penalty
        )
        gradient = (
            standardised.T @ (sample_weights * (labels - probs))
            - penalty @ coefficients
        )
        coefficients += np.linalg.solve(hessian, gradient)
    coefficients /= scale
    coefficients[0] -= coefficients @ centre
    return coefficients


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))
