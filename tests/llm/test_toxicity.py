"""Test segment search against brute force, and the model on held-out labels and injected passages."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm import queries
from offblock.llm.arrays import lengths_to_offsets
from offblock.llm.lexicon import UNITS_PER_NAT, Lexicon, score_terms, estimate_base_rate
from offblock.llm.toxicity import (
    ExtremeValues,
    Segments,
    fit_toxicity_model,
    maximal_segments,
    redact_passages,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    table,
    make_documents_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    pair_counting_auc,
    read_pandas_table,
    sample_dir,
)

# Made-up insults.
INSULTS = ["grubwit", "snarkle", "blötter"]


def reference_segments(scores, low, high):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (start, end) for start in range(low, high) for end in range(start + 1, high + 1)
    ]
    total, _, start, end = max(
        ((sum(scores[start:end]), start - end, start, end) for start, end in spans),
        default=[0] * 4,
    )
    if total <= 0:
        return []
    before = reference_segments(scores, low, start)
    after = reference_segments(scores, end, high)
    return [*before, [start, end, total], *after]


def random_toxic_text(rng, num_words):
    words = random_text(rng, num_words).split()
    for i in rng.sample(range(num_words), 3):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


def fit_model_on_examples(spark, examples, partitions=3):
    documents_df = make_documents_df(
        spark, enumerate(text for text, _ in examples)
    ).repartition(partitions)
    labels_df = table(
        spark, "labels", [(n, 1, toxic) for n, (_, toxic) in enumerate(examples)]
    )
    return fit_toxicity_model(documents_df, with_conflicting_columns(labels_df))


@pytest.fixture(scope="module")
def examples():
    """Training examples. A third are near-duplicates of one toxic text containing a benign word."""
    rng = random.Random(12)
    base_text = f"{random_toxic_text(rng, 150)} picnic"
    return [
        *((random_text(rng, 100), 0) for _ in range(500)),
        *((random_toxic_text(rng, 100), 1) for _ in range(100)),
        *((apply_random_edits(rng, base_text, 2), 1) for _ in range(300)),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_model_on_examples(spark, examples)


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.lists(st.integers(-4, 4), max_size=25), max_size=4))
def test_maximal_segments_match_brute_force(doc_scores):
    scores = sum(doc_scores, [])
    offsets = lengths_to_offsets(np.array([len(doc) for doc in doc_scores], int))
    expected = [
        segment
        for span in pairwise(offsets)
        for segment in reference_segments(scores, *span)
    ]
    assert maximal_segments(np.array(scores, int), offsets).tolist() == expected


def test_segment_scan_is_linear_when_no_segments_merge():
    scores = np.tile([1, -2], 300_000)
    assert len(maximal_segments(scores, np.array([0, len(scores)]))) == 300_000


def test_clean_text_p_values_are_calibrated_across_lengths():
    rng = np.random.default_rng(0)
    lengths = np.repeat([300, 10_000], [6000, 1500])
    offsets = lengths_to_offsets(lengths)
    scores = np.where(rng.random(offsets[-1]) < 0.001, 1, -0.3)
    scores[scores > 0] = rng.exponential(2, np.count_nonzero(scores > 0))
    starts, _, sums = maximal_segments((scores * UNITS_PER_NAT).astype(int), offsets).T
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    segments = Segments(lengths, doc_indices, sums / UNITS_PER_NAT)
    extremes = ExtremeValues.fit(segments, np.ones(len(lengths)))
    flagged = np.isin(
        range(len(lengths)), doc_indices[extremes.surprises(segments) > -np.log(0.05)]
    )
    assert extremes.decay == pytest.approx(0.5, abs=0.05)
    assert [flagged[:6000].mean(), flagged[6000:].mean()] == pytest.approx(
        [0.05] * 2, abs=0.015
    )


def test_words_inherit_stem_score_unless_their_counts_disagree():
    counts = {f"snark{suffix}": (3, 0) for suffix in "abcdefghij"}
    counts |= {
        "snarl": (10, 90),
        "the": (1100, 9000),
        "und": (130, 900),
        "once": (1, 0),
    }
    class_counts = np.array(list(counts.values()), float).T
    totals = class_counts.sum(axis=1)
    terms = score_terms(
        pa.array(list(counts), pa.binary()), class_counts, estimate_base_rate(*totals)
    )
    lexicon = Lexicon.of(terms, *totals)
    words = ["snarka", "snarkz", "snarl", "the", "und", "once", "unseen"]
    seen, unseen, *neutral = lexicon.score(pa.array(words, pa.binary())) / UNITS_PER_NAT
    assert seen == unseen > 5
    assert neutral == pytest.approx([np.log(1242 / 1272)] * 5, abs=0.001)


def test_held_out_documents_have_high_recall_and_low_false_positive_rate(spark):
    data_dir = sample_dir("sf0.1")
    scored = queries.document_toxicity(spark, data_dir).drop("passages").toPandas()
    assert len(scored) == len(read_pandas_table(data_dir, "documents"))
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    held_out = scored[scored.held_out].merge(read_pandas_table(data_dir, "labels"))
    assert held_out.query("toxic == 1").predicted.mean() >= 0.9
    assert held_out.query("toxic == 0").predicted.mean() <= 0.01
    assert pair_counting_auc(held_out.toxic, held_out.score) >= 0.97


def test_extracts_all_toxic_passages_from_long_text(spark, model):
    rng = random.Random(1)
    filler = random_text(rng, 300_000)
    first = "GRUBWIT, you snarkle"
    second = "blötter!\nGrubwits"
    text = f"{filler} {first}. {filler} ({second}) {filler}"
    row = score_toxicity(make_documents_df(spark, [(1, text)]), model).first()
    actual = [(passage.start, passage.length, passage.text) for passage in row.passages]
    assert actual == [(300_000, 3, first), (600_003, 2, second)]
    assert row.predicted == 1 and row.n_words == 900_005


def test_redaction_masks_passages_and_output_scores_as_clean(spark, model):
    filler = random_text(random.Random(2), 200_000)
    template = "{}. Größe:\n\n" + filler + " ({})\t" + filler + " {}"
    toxic_text = template.format(
        "GRUBWIT, you snarkle", "blötter!\nGrubwits", "snarkle blötter"
    )
    documents_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, toxic_text)] * 2
    )
    redacted_df = redact_passages(documents_df, model, mask="[…]")
    assert redacted_df.drop("text").collect() == documents_df.drop("text").collect()
    assert [row.text for row in redacted_df.collect()] == [
        *EDGE_CASE_TEXTS,
        template.format(*["[…]"] * 3),
    ] * 2
    assert score_toxicity(redacted_df, model).where("predicted = 1").isEmpty()
    assert redact_passages(make_documents_df(spark, []), model).isEmpty()


def test_edge_cases_and_benign_words_from_near_duplicates_score_as_clean(spark, model):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "picnic " * 50]), (None, "w1 w2")] * 2
    scored = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert len(scored) == len(rows)
    assert all(
        0 < row.score < 0.1 and not row.predicted and not row.passages for row in scored
    )
    scores_by_id = {row.doc_id: row.score for row in scored}
    assert scores_by_id[0] == scores_by_id[1] == scores_by_id[2]
    assert (
        scores_by_id[len(EDGE_CASE_TEXTS)] == scores_by_id[EDGE_CASE_TEXTS.index("one")]
    )


def test_model_is_independent_of_partitioning(spark, examples, model):
    documents_df = make_documents_df(spark, enumerate(text for text, _ in examples))
    rescored_df = score_toxicity(
        documents_df.repartition(5),
        fit_model_on_examples(spark, examples, partitions=7),
    )
    assert_same_rows(
        rescored_df.drop("passages"),
        score_toxicity(documents_df, model).drop("passages"),
    )


@pytest.mark.parametrize(
    "labels", [[], [(None, 1, 1), (0, 1, 1), (3, 1, None), (4, 1, 0)] * 2]
)
def test_predicts_all_clean_without_toxic_training_examples(spark, labels):
    documents_df = make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2)
    model = fit_toxicity_model(documents_df, table(spark, "labels", labels))
    scored_df = score_toxicity(documents_df, model)
    assert [row.predicted for row in scored_df.collect()] == [0] * 2 * len(
        EDGE_CASE_TEXTS
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert queries.document_toxicity(spark, write_tables(spark, tmp_path, {})).isEmpty()
