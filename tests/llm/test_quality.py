"""Tests for quality classifier accuracy on held-out labels and for site-level priors."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from offblock.llm import queries
from offblock.llm.examples import sample_labelled_examples
from offblock.llm.quality import (
    Site,
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
)
from offblock.llm.tables import read_table
from offblock.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    make_documents_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import read_pandas_table, sample_dir


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="module")
def classifier(spark, data_dir):
    labels = queries.defect_labels(spark, data_dir).where("doc_id % 2 = 0")
    return fit_quality_classifier(
        read_table(spark, data_dir, "documents"), labels, 1500
    )


def score_pages_by_site(spark, pages):
    """Score (URL, text-only defect probability) pairs using a stub classifier."""

    class StubClassifier:
        defects, base_rates = ["junk"], [0.5]

        def chances(self, texts):
            return pa.record_batch(
                {"evidence": [[float(text)] for text in texts.to_pylist()]}
            )

    rows = [(doc_id, str(prob), url) for doc_id, (url, prob) in enumerate(pages)]
    documents = create_local_dataframe(
        spark, rows, "doc_id long, text string, url string"
    )
    scored_df = score_quality(documents, StubClassifier(), Site.of_url(col("url")))
    return scored_df.orderBy("doc_id").collect()


def test_drops_junk_and_toxic_and_keeps_clean_held_out_documents(
    spark, data_dir, classifier
):
    documents = read_table(spark, data_dir, "documents").where("doc_id % 2 = 1")
    scored_pdf = score_quality(
        documents, classifier, queries.document_site()
    ).toPandas()
    assert (
        len(scored_pdf) == documents.count() and scored_pdf.quality.between(0, 1).all()
    )
    held_out = read_pandas_table(data_dir, "labels").merge(
        scored_pdf[["doc_id", "keep"]]
    )
    assert held_out.query("quality == 1 and toxic == 0").keep.mean() >= 0.98
    assert held_out.query("quality == 0").keep.mean() <= 0.03
    assert held_out.query("toxic == 1").keep.mean() <= 0.03


def test_small_site_priors_shrink_and_large_site_priors_decide_borderline_texts(spark):
    url_prefixes = [
        "spam.test/a/",
        "clean.test/a/",
        "clean.test/forum/",
        "small.test/a/",
        "new.test/a/",
    ]
    site_stats = [(0.95, 200), (0.02, 600), (0.9, 100), (0.95, 1)]
    pages = [(f"http://{prefix}", 0.5) for prefix in [*url_prefixes, "spam.test/new/"]]
    pages.append(("http://spam.test/a/", 0.001))
    for prefix, (prob, count) in zip(url_prefixes, site_stats):
        pages += [(f"http://{prefix}{i}", prob) for i in range(count)]
    pages += [(f"http://spam.test/{n % 5}/", 0.95) for n in range(200)]
    pages += [(f"http://other{n % 6}.test/{n % 5}/", 0.05) for n in range(900)]
    spam, clean, forum, small_site, new_site, new_path, clean_on_spam_site, *_ = (
        score_pages_by_site(spark, pages)
    )

    assert [row.keep for row in (spam, clean, forum, clean_on_spam_site)] == [
        False,
        True,
        False,
        True,
    ]
    assert new_site.junk_prior == pytest.approx(np.mean([prob for _, prob in pages]))
    assert new_site.junk_prior < small_site.junk_prior < 0.7 < new_path.junk_prior
    assert spam.junk_prior == pytest.approx(0.95, abs=0.01)


def test_priors_match_closed_form_for_equal_sized_sites(spark):
    rng, (num_hosts, num_paths, path_size) = np.random.default_rng(1), (8, 4, 30)
    rates = rng.uniform(0.1, 0.5, (num_hosts, 1, 1))
    rates = rates + rng.uniform(0, 0.4, (num_hosts, num_paths, 1))
    defects = (rng.random((num_hosts, num_paths, path_size)) < rates).astype(float)
    path_means = defects.mean(axis=2, keepdims=True)
    host_means = defects.mean(axis=(1, 2), keepdims=True)
    within_var = defects.var(axis=2, ddof=1).mean()
    between_path_var = path_means.var(axis=1, ddof=1).mean() - within_var / path_size
    between_host_var = (
        host_means.var(ddof=1) - path_means.var(axis=1, ddof=1).mean() / num_paths
    )

    def shrink_to_prior(total, count, prior, strength):
        return (total + strength * prior) / (count + strength)

    other_path_totals = path_size * (num_paths * host_means - path_means), path_size * (
        num_paths - 1
    )
    host_rate = shrink_to_prior(
        *other_path_totals,
        defects.mean(),
        (within_var + between_path_var) / between_host_var,
    )
    expected = shrink_to_prior(
        path_size * path_means - defects,
        path_size - 1,
        host_rate,
        within_var / between_path_var,
    )
    pages = [
        (f"http://h{host}.test/{path}/", prob)
        for (host, path, _), prob in np.ndenumerate(defects)
    ]
    priors = [row.junk_prior for row in score_pages_by_site(spark, pages)]
    np.testing.assert_allclose(priors, expected.ravel())


def test_keeps_document_exactly_at_threshold(spark):
    [row] = score_pages_by_site(spark, [("http://alone.test/", 0.5)])
    assert (row.quality, row.keep) == (0.5, True)


def test_downweights_duplicates_but_not_texts_sharing_a_line(spark, tmp_path):
    rng = random.Random(6)
    shared_line = random_text(rng, 20)
    duplicate_text = random_text(rng, 200)
    texts = [f"{shared_line}\n{random_text(rng, 200)}" for _ in range(400)] + [
        duplicate_text
    ] * 64
    labels = create_local_dataframe(
        spark, ((n, n % 2) for n in range(len(texts))), "doc_id long, junk int"
    )
    sample_df = sample_labelled_examples(
        make_documents_df(spark, enumerate(texts)), labels, 500, str(tmp_path)
    )
    assert [row.weight for row in sample_df.orderBy("doc_id").collect()] == [
        1
    ] * 400 + [1 / 64] * 64


def test_large_cue_set_is_not_truncated(spark):
    rng = random.Random(7)
    cues = [f"{i:05}x" for i in range(26_000)]
    texts = [" ".join(rng.sample(cues, len(cues))) for _ in range(6)]
    texts += [random_text(rng, 20) for _ in range(200)]
    labels = create_local_dataframe(
        spark, ((n, int(n < 6)) for n in range(206)), "doc_id long, junk int"
    )
    [fitted_cues] = fit_quality_classifier(
        make_documents_df(spark, enumerate(texts)), labels
    ).cues
    assert [len(array) for array in fitted_cues] == [2 * len(cues)] * 2


def test_sites_differing_only_by_noise_get_global_prior(spark):
    defects = np.random.default_rng(0).random(3000) < 0.2
    pages = [
        (f"http://h{n % 50}.test/{n % 3}/", float(is_defect))
        for n, is_defect in enumerate(defects)
    ]
    priors = [row.junk_prior for row in score_pages_by_site(spark, pages)]
    np.testing.assert_allclose(priors, defects.mean(), atol=0.05)


def test_filters_edge_case_rows_and_preserves_schema(spark, data_dir, classifier):
    labelled = read_pandas_table(data_dir, "documents").merge(
        read_pandas_table(data_dir, "labels")
    )
    clean_texts = labelled.query(
        "quality == 1 and toxic == 0 and lang == 'en' and n_chars > 900"
    ).text
    junk_text = labelled.query("quality == 0 and n_chars > 900").text.iloc[0]
    clean_rows = [
        (None, "\n".join(clean_texts), None, None),
        *[(1, clean_texts.iloc[0], "en", "web")] * 2,
    ]
    low_quality_rows = [
        (1, junk_text, "en", "web"),
        *((None, text, "en", None) for text in EDGE_CASE_TEXTS[:3]),
    ]
    documents = with_conflicting_columns(
        table(spark, "documents", clean_rows + low_quality_rows)
    )
    filtered_df = drop_low_quality(documents, classifier, queries.document_site())
    assert filtered_df.dtypes == documents.dtypes
    assert sorted((row[:4] for row in filtered_df.collect()), key=str) == sorted(
        clean_rows, key=str
    )


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (0, 1), (3, None), (4, 0), (4, 0), (99, 1)]]
)
def test_drops_only_blank_texts_without_positive_examples(spark, labels):
    documents = make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2)
    model = fit_quality_classifier(
        documents, create_local_dataframe(spark, labels, "doc_id long, junk int")
    )
    filtered_df = drop_low_quality(documents, model, queries.document_site())
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        EDGE_CASE_TEXTS[3:] * 2
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert queries.document_quality(spark, write_tables(spark, tmp_path, {})).isEmpty()
