"""Tests that the prefix-filtered Jaccard join exactly matches an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm.arrays import mix64
from offblock.llm.blocks import BlockSizing
from offblock.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    prefix_signatures,
)
from offblock.llm.panels import CandidateVerifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    reference_connected_components,
    random_text,
    make_documents_df,
    words_of,
)

TINY_SIZING = BlockSizing(block_bytes=4000, part_entries=1500, fan_out=4)


def brute_force_jaccard_join(texts, similarity):
    """Return the ID, shingle count, component ID and degree of each text."""
    width = similarity.width
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and len(set_a & set_b) >= similarity.ratio * len(set_a | set_b)
    ]
    component_ids = reference_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles), component_ids[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(0, 2**32),
    st.integers(1, 400),
    st.sampled_from([0.3, 0.5, 0.8, 0.9, 1.0]),
)
def test_sets_barely_meeting_threshold_share_a_signature(seed, num_shared, threshold):
    rng = random.Random(seed)
    similarity = SimilarityConfig(1, threshold, class_bounds=(3, 6))
    num_unshared = int(num_shared / similarity.ratio) - num_shared
    shingles = mix64(np.arange(num_shared + num_unshared) + seed)
    split_index = rng.randint(0, num_unshared)
    # Unshared shingles tend to have the lowest frequencies, so they fill the prefixes.
    min_shared_freq, max_shared_freq = sorted(rng.choices(range(2, 10), k=2))
    counts = [rng.randint(min_shared_freq, max_shared_freq) for _ in range(num_shared)]
    counts = np.array(
        counts + [rng.randint(1, min_shared_freq) for _ in range(num_unshared)]
    )

    def get_signatures(unshared_indices):
        indices = np.array(
            sorted([*range(num_shared), *unshared_indices], key=shingles.__getitem__)
        )
        return set(prefix_signatures(shingles[indices], counts[indices], similarity))

    assert get_signatures(range(num_shared, num_shared + split_index)) & get_signatures(
        range(num_shared + split_index, len(counts))
    )


def test_single_shared_shingle_yields_candidate_only_if_rare():
    left = np.sort(mix64(np.arange(1, 101)))
    right = np.sort(mix64(np.arange(101, 201)))
    left[0] = right[0] = 1

    def get_shared_signatures(frequency):
        signatures = (
            prefix_signatures(shingles, np.full(100, frequency), SimilarityConfig())
            for shingles in (left, right)
        )
        return set.intersection(*map(set, signatures))

    assert get_shared_signatures(2) and not get_shared_signatures(5000)


@pytest.mark.parametrize(
    ("similarity", "vocabulary", "sizing"),
    [
        (
            SimilarityConfig(1, 0.6, class_bounds=(8, 30), panel_seats=8),
            150,
            TINY_SIZING,
        ),
        (
            SimilarityConfig(5, 0.8, class_bounds=(4,), panel_seats=6),
            5000,
            BlockSizing(),
        ),
    ],
)
@pytest.mark.parametrize("count_links", [True, False])
def test_matches_brute_force_on_near_duplicate_clusters(
    spark, similarity, vocabulary, sizing, count_links
):
    rng, texts = random.Random(vocabulary), EDGE_CASE_TEXTS * 2
    for num_variants in [70, 30, *range(1, 12)]:
        cluster = [random_text(rng, rng.randint(3, 130), vocabulary)]
        for _ in range(num_variants):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.choice([0, 1, 1, 2, 9]), vocabulary
                )
            )
        texts += cluster
    rng.shuffle(texts)
    joined_df = jaccard_join(
        make_documents_df(spark, enumerate(texts)), similarity, sizing, count_links
    )
    expected = [
        row[: 3 + count_links] for row in brute_force_jaccard_join(texts, similarity)
    ]
    assert sorted(joined_df.drop("key", "component_key").collect()) == expected


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(map(str, words)) for words in (range(100), range(90), range(80))]
    joined_df = jaccard_join(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(1, 0.9)
    )
    assert dict(joined_df.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
    }


def test_deduplicates_large_cluster_in_one_pass(spark, monkeypatch):
    verified_row_counts = []
    original_verify = CandidateVerifier._verify

    def verify_spy(verifier, df):
        verified_row_counts.append(df.count())
        return original_verify(verifier, df)

    monkeypatch.setattr(CandidateVerifier, "_verify", verify_spy)
    rng = random.Random(12)
    base_text = random_text(rng, 200)
    documents_df = make_documents_df(
        spark,
        ((doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(3000)),
    )
    deduplicated_df = drop_near_duplicates(
        documents_df, SimilarityConfig(panel_seats=30)
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    # Comparing all 100 candidate blocks pairwise would process each set 100 times.
    assert sum(verified_row_counts) < 5 * 3000


def test_counts_edges_in_dense_cluster_exactly_in_one_pass(spark, monkeypatch):
    verified_row_counts = []
    original_verify = CandidateVerifier._verify

    def verify_spy(verifier, df, **kwargs):
        verified_row_counts.append(df.count())
        return original_verify(verifier, df, **kwargs)

    monkeypatch.setattr(CandidateVerifier, "_verify", verify_spy)
    rng = random.Random(14)
    similarity = SimilarityConfig(panel_seats=10)
    base_text = random_text(rng, 250)
    texts = [
        apply_random_edits(rng, base_text, num_edits)
        for num_edits in [1] * 500 + [0, 0, 3, 4, 5, 5, 6, 7, 9]
    ]
    joined_df = jaccard_join(make_documents_df(spark, enumerate(texts)), similarity)
    assert sorted(row[:4] for row in joined_df.collect()) == brute_force_jaccard_join(
        texts, similarity
    )
    # Comparing all 50 candidate blocks pairwise would process each set 50 times.
    assert sum(verified_row_counts) < 6 * len(texts)


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rng = random.Random(13)
    long_text = random_text(rng, 300_000)
    short_text = random_text(rng, 20)
    expected_rows = [
        (3, long_text),
        (5, short_text),
        (5, "one id, two texts"),
        (None, "no id"),
        (7, None),
        (8, ""),
    ]
    duplicate_rows = [
        (4, apply_random_edits(rng, long_text, 900)),
        (None, short_text.upper()),
        *expected_rows[1:],
    ]
    documents_df = make_documents_df(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        expected_rows
    )


@pytest.mark.parametrize("wrong", [{"width": 0}, {"threshold": 0}, {"threshold": 1.1}])
def test_rejects_invalid_similarity_config(wrong):
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(**wrong)
