"""Tests for cube-method balanced sampling and for mixing sources to target word counts."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm import queries
from offblock.llm.mixing import (
    MixConfig,
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
)
from offblock.sources.tables import create_local_dataframe
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, sample_dir


def make_weights_df(spark, rows):
    return create_local_dataframe(spark, rows, "source string, weight double")


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.floats(0, 1), st.sampled_from([0, 1, 7, 500, 10**6])), max_size=150
    )
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_probabilities(
    units,
):
    probs, sizes = np.array(units, float).reshape(-1, 2).T
    updated_probs = run_flight_phase(probs, sizes, np.random.default_rng(0))
    assert ((updated_probs >= 0) & (updated_probs <= 1)).all() and np.count_nonzero(
        updated_probs % 1
    ) <= 2
    assert updated_probs.sum() == pytest.approx(probs.sum(), abs=1e-5)
    assert updated_probs @ sizes == pytest.approx(probs @ sizes, abs=0.5)


def test_flight_phase_preserves_inclusion_probabilities_in_expectation():
    rng = np.random.default_rng(1)
    probs = np.linspace(0.1, 0.9, 9)
    sizes = np.array([900.0, 5, 40, 1, 300, 7, 7, 60, 0])
    trials = [run_flight_phase(probs, sizes, rng) for _ in range(1500)]
    np.testing.assert_allclose(np.mean(trials, axis=0), probs, atol=0.045)


def test_landing_phase_rounds_to_nearest_word_count():
    assert run_landing_phase(
        np.array([1, 0.4, 0.3]), np.array([9, 100, 50])
    ).tolist() == [1, 0, 1]


@pytest.mark.parametrize("seed", range(20))
def test_landing_phase_matches_brute_force_optimum_for_long_tailed_sizes(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.lognormal(5, 1.5, 12).round()
    probs = np.full(12, rng.random())
    target = probs @ sizes
    min_error = np.abs(
        np.array(list(product((0, 1), repeat=12))) @ sizes - target
    ).min()
    selected = run_landing_phase(run_flight_phase(probs, sizes, rng), sizes, leeway=0)
    assert abs(selected @ sizes - target) == pytest.approx(min_error)


def test_landing_phase_offsets_large_document_with_short_ones():
    sizes = np.array([1000.0, *[5] * 400])
    probs = np.array([0.4, *[0, 1] * 200])
    assert run_landing_phase(probs, sizes, leeway=1) @ sizes == probs @ sizes


def test_sample_sources_are_within_one_percent_of_target(spark):
    by_source = (
        queries.source_mix(spark, sample_dir("sf0.01")).toPandas().groupby("source")
    )
    np.testing.assert_allclose(
        by_source.taken.sum(), by_source.target.first(), rtol=0.01
    )


def test_mix_balances_word_and_document_counts_regardless_of_partitioning(spark):
    rng = random.Random(2)
    sources = ["hot"] * 2000 + ["warm"] * 900 + ["scarce"] * 20
    rows = [
        (n, "w " * rng.randint(1, 200), "en", source)
        for n, source in enumerate(sources)
    ]
    documents = table(spark, "documents", rows)
    config = MixConfig(cell_size=32)
    weights = make_weights_df(spark, [("hot", 1), ("warm", 2), ("scarce", 3)])
    plan_df = plan_mix(documents, weights, config)
    plan_pdf = plan_df.toPandas()

    targets = plan_pdf.groupby("source").target.first()
    assert targets.sum() == pytest.approx(plan_pdf["size"].sum())
    assert targets["warm"] == pytest.approx(2 * targets["hot"])
    assert set(plan_pdf.query("source == 'scarce'").copies) == {3}
    for source, group in plan_pdf.groupby("source"):
        epochs = targets[source] / group["size"].sum()
        assert (group.copies - epochs).abs().max() < 1
        # Independent sampling would be off by about 2,000 words and 20 documents.
        assert group.taken.sum() == pytest.approx(targets[source], abs=100)
        assert group.copies.sum() == pytest.approx(epochs * len(group), abs=2)
    repartitioned_plan_df = plan_mix(documents.repartition(5, "text"), weights, config)
    assert_same_rows(repartitioned_plan_df.drop("key"), plan_df.drop("key"))


def test_mix_handles_edge_case_rows_and_preserves_schema(spark):
    long_row = (None, "w " * 1_500_000, None, None)
    duplicate_row = (1, "a b", "en", "x")
    null_text_row = (2, None, "en", "x")
    excluded_row = (3, "c", "en", "y")
    input_df = table(
        spark,
        "documents",
        [long_row, duplicate_row, duplicate_row, null_text_row, excluded_row],
    )
    documents = with_conflicting_columns(input_df)
    weights = make_weights_df(
        spark, [(None, 1), ("x", 1), ("x", 2), ("y", None), ("absent", 5)]
    )
    mixed_df = mix_sources(documents, weights, MixConfig(share=5, max_epochs=2))
    assert mixed_df.dtypes == documents.dtypes
    assert Counter(row[:4] for row in mixed_df.collect()) == {
        long_row: 2,
        duplicate_row: 4,
        null_text_row: 2,
    }


def test_mix_config_rejects_negative_share():
    with pytest.raises(ValueError, match="negative"):
        MixConfig(share=-1)
