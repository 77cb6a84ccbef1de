"""Per-word log-odds for binary text classification, estimated under Dirichlet priors.

Most words are too rare to estimate on their own, so they are scored hierarchically, from the
shortest stem to the full word. A term's positive rate, the fraction of its occurrences in the
positive (``marked``) class, is drawn from one of three Dirichlet priors over the two classes: one
centred on the baseline rate of neutral words, one centred on the rate of the next shorter stem,
and a uniform one for terms that are indicative on their own. The prior with the highest posterior
probability is used. An unseen form of an insult therefore inherits its stem's score, while random
variation among neutral words, which would accumulate over a long text, is ignored.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Stem length in bytes at each level. The last level uses the full word.
STEM_BYTES = (4, 5, 6, 7, 8, None)
TERMS_SCHEMA = "level long, term binary, share double, marked double, unmarked double"

# Log-odds are stored as integer thousandths so that their sums are exact.
UNITS_PER_NAT = 1000

# Inverse variance of the log-odds under the baseline and stem priors.
_PRIOR_CONCENTRATION = 5.0
# Prior odds that a term is neutral, or indicative on its own, relative to inheriting from its stem.
_BASELINE_PRIOR_ODDS = 0.3
_INDICATIVE_PRIOR_ODDS = 1e-3
# Pseudocount used to smooth an indicative term's rate towards that of its stem.
_STEM_PSEUDOCOUNT = 1.0


@dataclass(frozen=True)
class Lexicon:
    """The ``terms`` that score differently from their stem, and their ``scores``, per stem level."""

    terms: list[pa.Array]
    scores: list[np.ndarray]
    ordinary_score: int

    @classmethod
    def of(
        cls, terms: pa.Table, positive_count: float, negative_count: float
    ) -> "Lexicon":
        """Build a lexicon from all ``score_terms`` rows and the total word count of each class.

        Neutral words share one score, which is negative because they make up a smaller fraction
        of positive texts.
        """
        prior_log_odds = _logit(estimate_base_rate(positive_count, negative_count))
        indicative_counts = (
            terms[name].to_numpy().sum() for name in ("marked", "unmarked")
        )
        baseline_rate = estimate_base_rate(
            *np.subtract([positive_count, negative_count], list(indicative_counts))
        )
        baseline_score = min(
            -1, round(UNITS_PER_NAT * (_logit(baseline_rate) - prior_log_odds))
        )
        level_tables = [
            terms.filter(pc.field("level") == level) for level in range(len(STEM_BYTES))
        ]
        scores = [
            UNITS_PER_NAT * (_logit(table["share"].to_numpy()) - prior_log_odds)
            for table in level_tables
        ]
        return cls(
            [table["term"].combine_chunks() for table in level_tables],
            [
                np.nan_to_num(level_scores, nan=baseline_score).round().astype(np.int64)
                for level_scores in scores
            ],
            baseline_score,
        )

    def score(self, words: pa.Array) -> np.ndarray:
        """Return the log-odds of each word's longest matching term, scaled by ``UNITS_PER_NAT``."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.binary())
        scores = np.full(len(distinct_words), self.ordinary_score)
        for level, (terms, level_scores) in enumerate(
            zip(self.terms, self.scores, strict=True)
        ):
            indices = pc.index_in(stem_words(distinct_words, level), terms)
            scores[pc.indices_nonzero(indices.is_valid())] = level_scores[
                indices.drop_null()
            ]
        return scores[encoded.indices]


def estimate_base_rate(positive_count: float, negative_count: float) -> float:
    """Estimate the positive rate from class counts, under a uniform prior."""
    return (positive_count + 1) / (positive_count + negative_count + 2)


def stem_words(words: pa.Array, level: int) -> pa.Array:
    """Truncate each word to the stem length for ``level``."""
    return pc.binary_slice(words, 0, STEM_BYTES[level]) if STEM_BYTES[level] else words


def score_terms(
    words: pa.Array, class_counts: np.ndarray, baseline_rate: float
) -> pa.Table:
    """Return the terms whose positive rate differs from their stem's, as ``TERMS_SCHEMA`` rows.

    Words that share a shortest stem must be passed together, and may be repeated. ``class_counts``
    has one row for the positive class and one for the negative class. ``share`` is the posterior
    mean for an indicative term, and NaN for a neutral term with an indicative stem. ``marked`` and
    ``unmarked`` are the term's net contribution to the class counts of all indicative words.
    """
    word_rates = np.full(len(words), np.nan)
    level_tables = []
    for level in range(len(STEM_BYTES)):
        encoded = stem_words(words, level).dictionary_encode()
        term_indices = encoded.indices.to_numpy()
        positive_counts, negative_counts = (
            np.bincount(term_indices, counts).astype(float) for counts in class_counts
        )
        inherited_rates = np.empty(len(positive_counts))
        inherited_rates[term_indices] = word_rates
        term_rates = _estimate_term_shares(
            positive_counts, negative_counts, inherited_rates, baseline_rate
        )
        word_rates = term_rates[term_indices]
        delta_sign = np.isnan(inherited_rates).astype(int) - np.isnan(term_rates)
        columns = {
            "level": np.full(len(term_rates), level),
            "term": encoded.dictionary,
            "share": term_rates,
            "marked": delta_sign * positive_counts,
            "unmarked": delta_sign * negative_counts,
        }
        level_tables.append(
            pa.table(columns).filter(
                np.nan_to_num(term_rates) != np.nan_to_num(inherited_rates)
            )
        )
    return pa.concat_tables(level_tables)


def _estimate_term_shares(
    positive_counts: np.ndarray,
    negative_counts: np.ndarray,
    inherited_rates: np.ndarray,
    baseline_rate: float,
) -> np.ndarray:
    """Estimate each term's positive rate under its most probable prior. NaN means the baseline rate."""
    stem_rates = np.nan_to_num(inherited_rates, nan=baseline_rate)
    smoothed_rates = (positive_counts + _STEM_PSEUDOCOUNT * stem_rates) / (
        positive_counts + negative_counts + _STEM_PSEUDOCOUNT
    )
    candidates = np.flatnonzero(
        (smoothed_rates > baseline_rate) | (stem_rates > baseline_rate)
    )
    stem_rates = stem_rates[candidates]
    smoothed_rates = smoothed_rates[candidates]
    counts = (positive_counts[candidates], negative_counts[candidates])

    def log_evidence_at(prior_mean: np.ndarray | float) -> np.ndarray:
        return _log_evidence(
            *counts,
            _PRIOR_CONCENTRATION / (1 - prior_mean),
            _PRIOR_CONCENTRATION / prior_mean
        )

    log_posteriors = [
        log_evidence_at(stem_rates),
        log_evidence_at(baseline_rate) + math.log(_BASELINE_PRIOR_ODDS),
        np.where(
            smoothed_rates > baseline_rate,
            _log_evidence(*counts, 1, 1) + math.log(_INDICATIVE_PRIOR_ODDS),
            -np.inf,
        ),
    ]
    term_rates = inherited_rates.copy()
    term_rates[candidates] = np.choose(
        np.argmax(log_posteriors, axis=0),
        [inherited_rates[candidates], np.nan, smoothed_rates],
    )
    return term_rates


def _log_evidence(
    positive_counts: np.ndarray,
    negative_counts: np.ndarray,
    alpha: np.ndarray | float,
    beta: np.ndarray | float,
) -> np.ndarray:
    """Return the log marginal likelihood of the counts under a Dirichlet(alpha, beta) prior."""
    return _log_beta(positive_counts + alpha, negative_counts + beta) - _log_beta(
        alpha, beta
    )


def _log_beta(alpha: np.ndarray | float, beta: np.ndarray | float) -> np.ndarray:
    # Most terms occur only once or twice, so there are few distinct pairs to evaluate.
    pairs, inverse = np.unique(alpha + 1j * beta, return_inverse=True)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    values = (
        log_gamma(pairs.real)
        + log_gamma(pairs.imag)
        - log_gamma(pairs.real + pairs.imag)
    )
    return values[inverse]


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
