"""Tests for error-correcting output code language ID: accuracy, decoding and ambiguity flags."""

import random
import zlib

import numpy as np
import pytest

from offblock.llm import queries
from offblock.llm.language_id import (
    LanguageClassifier,
    generate_codewords,
    fit_language_classifier,
    identify_languages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    table,
    make_documents_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import read_pandas_table, sample_dir

# Synthetic languages: each alphabet combines language-specific letters with a shared set.
LANGUAGE_SPECIFIC_LETTERS = ["bcd", "fgh", "jkl", "mnp", "qrs", "жзд", "αβγ", "漢字語"]
ALPHABETS = {
    f"x{i}": "aeo" + letters for i, letters in enumerate(LANGUAGE_SPECIFIC_LETTERS)
}


def random_text_in_language(rng, language, num_words=30):
    letters = ALPHABETS[language]
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(7)
    languages = [*ALPHABETS] * 15 + ["x0"] * 300
    rows = [
        (n, random_text_in_language(rng, language), language, "web")
        for n, language in enumerate(languages)
    ]
    rows += [
        (None, "bcd", "x5", None),
        (-1, None, "x1", None),
        (-2, "bcd", None, None),
        rows[0],
    ]
    return fit_language_classifier(
        with_conflicting_columns(table(spark, "documents", rows)), 40
    )


def test_accuracy_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    documents = read_pandas_table(data_dir, "documents")
    predictions = (
        queries.document_languages(spark, data_dir).toPandas().merge(documents)
    )
    assert len(predictions) == len(documents) and predictions.score.between(0, 1).all()
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    is_correct = held_out.lang_pred == held_out.lang
    assert is_correct.mean() >= 0.95 and is_correct[~held_out.ambiguous].mean() >= 0.98


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(languages):
    codewords = generate_codewords(languages)
    num_bits = codewords.shape[1]
    distances = (num_bits - codewords @ codewords.T)[np.triu_indices(languages, 1)] // 2
    correctable_bits = (distances.min() - 1) // 2
    assert correctable_bits >= num_bits // 8 and correctable_bits > 0
    flip_order = np.random.default_rng(0).permuted(
        np.tile(range(num_bits), (languages, 1)), axis=1
    )
    margins = 3.0 * codewords * np.where(flip_order < correctable_bits, -1, 1)
    decoder = LanguageClassifier(
        range(languages), codewords, None, np.full(codewords.shape, 1 / num_bits)
    )
    assert decoder.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decoding_ranks_languages_by_weighted_logistic_loss(classifier):
    margins = np.random.default_rng(1).normal(0, 3, (50, classifier.code.shape[1]))

    def weighted_loss(row_margins, language_idx):
        terms = zip(
            row_margins,
            classifier.code[language_idx],
            classifier.loss_weights[language_idx],
        )
        return sum(
            weight * np.log1p(np.exp(-sign * margin)) for margin, sign, weight in terms
        )

    expected = [
        sorted(range(len(ALPHABETS)), key=lambda i: weighted_loss(row, i))
        for row in margins
    ]
    assert np.argsort(-classifier.decode(margins)).tolist() == expected


def test_short_mixed_texts_get_dominant_language(spark, classifier):
    rng = random.Random(9)
    pairs = (rng.sample(list(ALPHABETS)[:5], 2) for _ in range(100))
    texts = [
        f"{random_text_in_language(rng, major, 12)} {random_text_in_language(rng, minor, 1)}"
        for major, minor in pairs
    ]
    predictions = identify_languages(
        make_documents_df(spark, enumerate(texts)), classifier
    ).orderBy("doc_id")
    expected = [
        max(ALPHABETS, key=lambda x: sum(map(text.count, ALPHABETS[x])))
        for text in texts
    ]
    assert [row.lang_pred for row in predictions.collect()] == expected


def test_ties_are_broken_by_language_name(spark):
    documents = table(
        spark, "documents", [(1, "alike", "b", None), (2, "alike", "a", None)]
    )
    row = identify_languages(documents, fit_language_classifier(documents)).first()
    assert row[1:] == ("a", 0.5, "b", True)


def test_uses_full_text_and_flags_mixed_languages_as_ambiguous(spark, classifier):
    rng = random.Random(8)
    texts = [random_text_in_language(rng, language) for language in ALPHABETS]
    texts += [
        random_text_in_language(rng, "x1", 5000)
        + random_text_in_language(rng, "x2", 1000) * 500
    ]
    texts += [
        f"{random_text_in_language(rng, 'x1', 300)} {random_text_in_language(rng, 'x2', 300)}"
    ]
    predictions = identify_languages(
        make_documents_df(spark, enumerate(texts)), classifier
    )
    *monolingual_rows, long_row, mixed_row = predictions.orderBy("doc_id").collect()
    assert [row.lang_pred for row in [*monolingual_rows, long_row]] == [
        *ALPHABETS,
        "x2",
    ]
    assert not any(row.ambiguous for row in monolingual_rows)
    assert mixed_row.ambiguous and {mixed_row.lang_pred, mixed_row.runner_up} == {
        "x1",
        "x2",
    }


def test_edge_case_scores_are_independent_of_row_order(spark, classifier):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *reversed(list(enumerate(EDGE_CASE_TEXTS))),
        (None, "bcd"),
    ]
    predictions = identify_languages(
        make_documents_df(spark, rows), classifier
    ).collect()
    assert (
        len(predictions) == len(rows)
        and len(set(predictions)) == len(EDGE_CASE_TEXTS) + 1
    )
    for row, (_, text) in zip(predictions, rows):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert (row.score > 0) == has_letter


@pytest.mark.parametrize(
    ("language", "expected"), [("en", ("en", 1.0)), (None, ("und", 0.0))]
)
def test_training_with_one_or_zero_languages(spark, language, expected):
    documents = table(spark, "documents", [(1, "some words", language, None)])
    row = identify_languages(documents, fit_language_classifier(documents)).first()
    assert (row.lang_pred, row.score, row.runner_up) == (*expected, None)


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert queries.document_languages(
        spark, write_tables(spark, tmp_path, {})
    ).isEmpty()
