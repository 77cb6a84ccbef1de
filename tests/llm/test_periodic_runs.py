"""Tests for minimizer-based run detection against a brute-force reference, on synthetic texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm.periodic_runs import (
    RunCriteria,
    collapse_runs,
    find_runs,
    minimizers,
    summarise_runs,
    trim_runs,
)
from tests.llm.plain_runs import reference_runs, reference_run_summary
from tests.llm.support import EDGE_CASE_TEXTS, random_text, make_documents_df
from tests.support import physical_plan


def random_periodic_sequence(rng, depth, vocab_size):
    """Generate words with repeats of random period and length, nested ``depth`` levels deep."""
    if not depth:
        return random_text(rng, rng.randrange(1, 30), vocab_size).split()
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in random_periodic_sequence(rng, depth - 1, vocab_size)
    ]
    length = rng.choice(
        [3 * len(unit) - 1, 3 * len(unit), int(rng.uniform(1, 5) * len(unit))]
    )
    return [
        *random_periodic_sequence(rng, 0, vocab_size)[: rng.randrange(3)],
        *(unit * 5)[:length],
    ]


def assert_matches_reference(texts, rule=RunCriteria()):
    for text, row in zip(
        texts, rule.apply(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        runs = [tuple(run.values()) for run in row["runs"]]
        assert (runs, row["collapsed"]) == reference_runs(
            text, rule.min_words, rule.min_repeats
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5), max_size=60), st.integers(1, 9))
def test_minimizers_select_leftmost_minimum_of_each_window(values, window_size):
    windows = (
        range(start, start + window_size)
        for start in range(len(values) - window_size + 1)
    )
    expected = {min(positions, key=values.__getitem__) for positions in windows}
    assert minimizers(
        np.array(values, np.uint64) << 32, window_size
    ).tolist() == sorted(expected)


@pytest.mark.parametrize(
    "rule", [RunCriteria(), RunCriteria(min_words=3), RunCriteria(100, min_repeats=4)]
)
@pytest.mark.parametrize("vocabulary", [2, 5000])
def test_nested_and_overlapping_runs_match_reference(rule, vocabulary):
    rng = random.Random(vocabulary)
    assert_matches_reference(
        [
            " ".join(random_periodic_sequence(rng, n % 4, vocabulary))
            for n in range(120)
        ],
        rule,
    )


def test_run_requires_three_full_repeats_for_every_period():
    texts = []
    for period in range(8, 700):
        unit = [f"w{period}.{i}" for i in range(period)]
        texts += [" ".join(unit * 3), " ".join(["x", *(unit * 3)[1:], "y"])]
    runs = RunCriteria().apply(pa.array(texts))["runs"].to_pylist()
    assert runs[::2] == [
        [{"start": 0, "length": 3 * q, "period": q}] for q in range(8, 700)
    ]
    assert not any(runs[1::2])


def test_self_similar_texts_prone_to_hash_collisions_match_reference():
    fibonacci, previous = ["a", "b"], ["a"]
    while len(fibonacci) < 2500:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(2048)]
    assert_matches_reference(
        [" ".join(words) for words in (fibonacci, thue_morse, thue_morse * 3)]
    )


def test_runs_do_not_cross_document_boundaries():
    assert_matches_reference(
        ["a b c d e f g h i j"] * 60 + [random_text(random.Random(1), 90)] * 9
    )


def test_summarises_edge_case_rows_without_shuffle(spark):
    tied_runs_text = "a b " * 12 + "c d " * 12 + "e f g " * 12
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, tied_runs_text, "Go go " * 12, "é\xa0é\t" * 30]),
        (None, tied_runs_text),
    ] * 2
    summary_df = summarise_runs(find_runs(make_documents_df(spark, rows)))
    expected = Counter((doc_id, *reference_run_summary(text)) for doc_id, text in rows)
    assert Counter(row[:-1] for row in summary_df.collect()) == expected
    assert "Exchange" not in physical_plan(summary_df)


def test_searches_very_long_text_without_truncation(spark):
    unit = random_text(random.Random(2), 200_000)
    [row] = find_runs(
        make_documents_df(spark, [(1, "ha " * 400_000 + f"{unit} " * 3)])
    ).collect()
    assert row.runs == [(0, 400_000, 1), (400_000, 600_000, 200_000)]
    assert row.collapsed == f"ha {unit}"


def test_collapse_modifies_only_texts_with_runs(spark):
    documents = make_documents_df(
        spark, [(1, "so\n" + "very good " * 20), (2, "as  it\nis"), (3, None)]
    )
    collapsed_df = collapse_runs(documents)
    assert collapsed_df.drop("text").collect() == documents.drop("text").collect()
    assert [row.text for row in collapsed_df.collect()] == [
        "so very good",
        "as  it\nis",
        None,
    ]
    assert collapse_runs(make_documents_df(spark, [])).isEmpty()


def test_trim_removes_only_repeated_words_and_their_leading_whitespace():
    rng = random.Random(13)
    separators = [" ", "\n", "\t ", "\r\n\n"]
    sequences = (random_periodic_sequence(rng, n % 4, 2 + n) for n in range(80))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(f"{rng.choice(separators)}é{w}" for w in words)
            for words in sequences
        ),
    ]
    for text, trimmed in zip(
        texts, RunCriteria().trim(pa.array(texts)).to_pylist(), strict=True
    ):
        runs, _ = reference_runs(text)
        dropped_positions = {
            start + offset
            for start, length, period in runs
            for offset in range(period, length)
        }
        tokens = re.findall(r"[ \t-\r]*[^ \t-\r]*", text or "")
        expected = "".join(
            token for i, token in enumerate(tokens) if i not in dropped_positions
        )
        assert trimmed == (expected if runs else None)
    assert RunCriteria().trim(pa.array([None, ""])).to_pylist() == [None, None]


def test_trim_preserves_paragraphs_rows_and_columns(spark):
    repetitive_text = "Title\n\n" + "  very good\n" * 200_000 + "\nEnd\n"
    documents = make_documents_df(
        spark, [(1, repetitive_text), (2, "as  it\nis"), (None, None)] * 2
    )
    trimmed_df = trim_runs(documents)
    assert trimmed_df.drop("text").collect() == documents.drop("text").collect()
    expected = ["Title\n\n  very good\n\nEnd\n", "as  it\nis", None] * 2
    assert [row.text for row in trimmed_df.collect()] == expected
    assert "Exchange" not in physical_plan(trimmed_df)
    assert trim_runs(make_documents_df(spark, [])).isEmpty()


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three repeats"):
        RunCriteria(min_repeats=2)
