"""Tests that bit-sliced top-k search exactly matches brute-force inner product ranking."""

import math
import random

import pytest
from pyspark.errors import PySparkException

from offblock.llm.bit_sliced_search import BitSlicedIndex
from tests.llm.support import table, with_conflicting_columns

INVALID_VECTORS = [
    (None, [1.0]),
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [-math.inf]),
]


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (
                -sum(
                    math.floor(1024 * x) * math.floor(1024 * y)
                    for x, y in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def assert_matches_brute_force(spark, rows, queries, k, **search_options):
    vectors_df = with_conflicting_columns(
        table(spark, "embeddings", [*rows, *INVALID_VECTORS])
    ).coalesce(2)
    queries_df = table(spark, "embeddings", [*queries, *queries[:2], *INVALID_VECTORS])
    result_df = BitSlicedIndex.of(vectors_df, block_rows=100).top_k(
        queries_df, k, **search_options
    )
    assert sorted(result_df.collect()) == sorted(brute_force_top_k(rows, queries, k))


def test_signed_variable_length_vectors_across_blocks_and_query_groups(spark):
    rng = random.Random(5)

    def random_vector():
        bound = rng.choice([3, 4096, 2**22])
        return [
            rng.randint(-bound, bound) / 4096 for _ in range(rng.choice([0, 3, 24, 24]))
        ]

    rows = [(vec_id, random_vector()) for vec_id in rng.sample(range(10**6), 700)]
    assert_matches_brute_force(
        spark, rows, [*rows[:40], (10**7, [0.5] * 30)], k=10, group_size=16
    )


def test_breaks_ties_by_smaller_id_when_most_vectors_are_duplicates(spark):
    rng = random.Random(6)
    choices = [[1.0, -1.0]] * 5 + [[0.0, 0.0], [-1.0, 0.5], [1.0, 1.0]]
    rows = [(vec_id, rng.choice(choices)) for vec_id in rng.sample(range(1000), 500)]
    assert_matches_brute_force(spark, rows + sorted(rows)[:5], sorted(rows)[:25], k=7)


def test_handles_fewer_candidates_than_k(spark):
    rows = [(1, [0.25] * 2000), (2, [-0.5] * 2000), (3, [])]
    assert_matches_brute_force(spark, rows, rows, k=10)
    assert_matches_brute_force(spark, rows[:1], rows[:1], k=10)


def test_ranks_large_magnitude_vectors_unless_scores_overflow(spark):
    rows = [
        (1, [0.5, 0.5]),
        (2, [4e6, 0.0]),
        (3, [0.25, -(2.0**42)]),
        (4, [-1.0, 2.0**42]),
    ]
    assert_matches_brute_force(spark, rows, rows[:1], k=10)
    with pytest.raises(PySparkException, match="64-bit"):
        assert_matches_brute_force(spark, rows, rows[3:], k=10)


def test_rejects_scores_that_overflow_64_bits(spark):
    with pytest.raises(PySparkException, match="64-bit"):
        BitSlicedIndex.of(table(spark, "embeddings", [(1, [1e30])]))
