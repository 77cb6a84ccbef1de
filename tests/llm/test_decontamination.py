"""Tests that Wu-Manber search exactly matches a brute-force scan of every position."""

import random
from collections import Counter

import pytest

from offblock.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    make_documents_df,
    with_conflicting_columns,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text, items, window):
    """Return the word count, the matched word positions and the matched benchmark item IDs."""
    words = words_of(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text, WORD_PATTERN)
        ngram_size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    ("window", "vocabulary", "part_bytes"), [(10, 2, 10**6), (4, 6, 300)]
)
def test_finds_overlapping_patterns_of_varying_length(
    spark, window, vocabulary, part_bytes
):
    rng = random.Random(window)
    items = [
        (size, random_text(rng, size, vocabulary))
        for size in (3, 6, 9, 10, 11, 14, 30, 60)
    ]
    items += [
        items[-1],
        (1, "ONE"),
        (2, "漢字 かな"),
        (None, "345"),
        (70, None),
        (71, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(600), vocabulary) for _ in range(60)),
    ]
    benchmark_df = with_conflicting_columns(table(spark, "benchmark", items))
    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark_df, window, part_bytes
    )
    for text, row in zip(texts, result_df.orderBy("doc_id").collect(), strict=True):
        hit_positions = [
            pos for first, last in row.spans for pos in range(first, last + 1)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            text, items, window
        )
        assert row.n_hit == len(hit_positions)


def test_drops_long_document_with_trailing_match_and_keeps_partial_matches(spark):
    rng = random.Random(4)
    item_words = random_text(rng, 10).split()
    clean_rows = [
        (1, " ".join(item_words[:5])),
        (2, " ".join(item_words[5:])),
        (3, " ".join(item_words) + "s"),
        *[(4, " ".join(item_words[1:]))] * 2,
        (None, None),
    ]
    contaminated_rows = [
        (None, f"{random_text(rng, 500_000)} {'-'.join(item_words)}"),
        *[(1, " ".join(item_words))] * 2,
    ]
    documents_df = make_documents_df(spark, clean_rows + contaminated_rows).coalesce(1)
    result_df = drop_contaminated(
        documents_df, table(spark, "benchmark", [(1, " ".join(item_words))])
    )
    assert result_df.dtypes == documents_df.dtypes
    assert Counter(row[:2] for row in result_df.collect()) == Counter(clean_rows)


def test_empty_benchmark_keeps_all_documents(spark):
    documents_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    assert drop_contaminated(
        documents_df, table(spark, "benchmark", [])
    ).count() == len(EDGE_CASE_TEXTS)
