"""Tests for the Elias-Fano trie language model against a dictionary-based reference model."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameReader

from offblock.llm.blocks import BlockSizing
from offblock.llm.language_model import (
    LanguageModel,
    score_texts,
    train_and_score,
    train_language_model,
)
from offblock.llm.ngram_trie import DISCOUNT, EliasFano, prior_strength
from offblock.operators.checks import InputValidationError
from offblock.sources.workspace import get_shared_dir
from tests.llm.support import EDGE_CASE_TEXTS, random_text, make_documents_df, words_of

END_TOKEN = " "


def extract_ngrams(text, order):
    """Return the longest n-gram ending at each token."""
    tokens = [END_TOKEN, *words_of(text), END_TOKEN]
    return [
        tuple(tokens[max(0, end - order) : end]) for end in range(2, len(tokens) + 1)
    ]


def fit_reference_model(texts, order):
    """Return a function giving the probability of an n-gram's last token from unquantised counts."""
    longest_ngrams = [ngram for text in texts for ngram in extract_ngrams(text, order)]
    counts = Counter(
        ngram[start:] for ngram in longest_ngrams for start in range(len(ngram))
    )
    context_counts = Counter(ngram[:-1] for ngram in counts.elements())
    distinct_successors = Counter(ngram[:-1] for ngram in counts)
    vocab_size = len({ngram[-1] for ngram in longest_ngrams})

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (len(longest_ngrams) + vocab_size + 1)
        context_count = context_counts[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        if len(ngram) == 2:
            strength = prior_strength(context_count)
            return (counts[ngram] + strength * backoff_prob) / (
                context_count + strength
            )
        discount_mass = DISCOUNT * distinct_successors[ngram[:-1]]
        return (
            (max(counts[ngram] - DISCOUNT, 0) + discount_mass * backoff_prob)
            / context_count
            if context_count
            else backoff_prob
        )

    return probability


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**50), min_size=1),
    st.integers(0, 2**51),
)
def test_elias_fano_access_and_successor(numbers, extra_target):
    values = np.sort(numbers)
    sequence = EliasFano(EliasFano.encode(values, "level"), "level")
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, [0, extra_target]])
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 256, 100_000))
    arrays = EliasFano.encode(values, "level")
    assert 8 * sum(array.nbytes for array in arrays.values()) / len(values) < 7 + 2.5


@pytest.mark.parametrize(
    ("order", "sizing"),
    [
        (2, BlockSizing()),
        (3, BlockSizing(block_bytes=2000, part_entries=400, fan_out=4)),
        (5, BlockSizing()),
    ],
)
def test_scores_match_reference_within_quantisation_error(spark, order, sizing):
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(90), 6) for _ in range(60)),
    ] * 2
    train_texts.append(random_text(rng, 600))
    eval_texts = [
        *train_texts[:30],
        *(random_text(rng, rng.randrange(90), 9) for _ in range(30)),
    ]
    model = train_language_model(
        make_documents_df(spark, enumerate(train_texts)), None, order, sizing
    )
    scores_df = score_texts(
        make_documents_df(spark, enumerate(eval_texts)), model, sizing
    ).orderBy("doc_id")
    probability = fit_reference_model(train_texts, order)
    for text, row in zip(eval_texts, scores_df.collect(), strict=True):
        expected = sum(
            math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
        )
        assert row.score == pytest.approx(expected, abs=0.02 + 0.01 * row.n_tokens)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    vocabulary = {
        END_TOKEN,
        "unknown",
        *(word for text in train_texts for word in words_of(text)),
    }
    for context in [("w1",), ("w1", "w2")]:
        assert sum(
            probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_duplicated_training_texts_have_much_lower_perplexity(spark):
    rng = random.Random(11)
    texts = [random_text(rng, rng.randrange(30, 300), 500) for _ in range(200)]
    train_df = make_documents_df(spark, enumerate([*texts, *texts[:20]]))
    _, scores_df = train_and_score(train_df, make_documents_df(spark, []))
    perplexities = [row.perplexity for row in scores_df.orderBy("doc_id").collect()]
    assert 3 * max(perplexities[:20]) < min(perplexities[20:200])


def test_rejects_model_dir_not_readable_by_executors(spark, tmp_path, monkeypatch):
    documents = make_documents_df(spark, [(1, "a b")])
    get_shared_dir(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    # Simulate remote executors, which cannot see files on the driver's local filesystem.
    monkeypatch.setattr(DataFrameReader, "text", lambda *_: spark.range(0))
    with pytest.raises(RuntimeError, match=f"local to this machine: file:{tmp_path}"):
        train_language_model(documents, str(tmp_path))


def test_saved_model_scores_training_word_order_above_shuffled(spark, tmp_path):
    rng = random.Random(9)
    model_dir = str(tmp_path / "a model")
    phrases = [random_text(rng, 6) for _ in range(50)]
    train_df = make_documents_df(
        spark, [(1, " ".join(rng.choices(phrases, k=200_000)))]
    )
    train_language_model(train_df, model_dir)
    with pytest.raises(InputValidationError, match="not empty"):
        train_language_model(train_df, model_dir)

    fluent_text = " ".join(rng.choices(phrases, k=20))
    rows = [
        (None, fluent_text),
        (None, fluent_text),
        (2, " ".join(rng.sample(fluent_text.split(), 120))),
    ]
    scores_df = score_texts(
        make_documents_df(spark, rows), LanguageModel.load(model_dir)
    )
    original, duplicate, shuffled = scores_df.orderBy("doc_id").collect()
    assert original == duplicate and original.base_score == pytest.approx(
        shuffled.base_score
    )
    assert shuffled.score < original.base_score < 2 * original.score


def test_train_and_score_matches_separate_scoring(spark):
    rng = random.Random(10)
    documents = make_documents_df(
        spark,
        enumerate([*EDGE_CASE_TEXTS, *(random_text(rng, 50, 9) for _ in range(60))]),
    )
    splits = documents.filter("doc_id % 3 > 0"), documents.filter("doc_id % 3 = 0")
    model, scores_df = train_and_score(
        *splits, sizing=BlockSizing(block_bytes=2000, part_entries=900)
    )
    assert sorted(scores_df.collect()) == sorted(
        score_texts(documents, model).collect()
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(make_documents_df(spark, []))
    row = score_texts(make_documents_df(spark, [(1, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
