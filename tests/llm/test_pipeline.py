"""End-to-end tests that the corpus pipeline drops injected bad documents and retains clean ones."""

import random
import re
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
import offblock
from offblock.llm.tables import read_table, store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
    words_of,
    write_tables,
)
from tests.support import read_pandas_table, sample_dir

# IDs of the injected test documents, whose texts are derived from the sample data.
ORIGINAL, COPY, NEAR_COPY, HALF_COPY, QUOTING, TOXIC, BLANK = range(10**6, 10**6 + 7)


@pytest.fixture(scope="module")
def stages(spark):
    """Return the pipeline input and each stage's output as pandas DataFrames, keyed by name."""
    rng = random.Random(11)
    data_dir = sample_dir("sf0.01")
    labelled = read_pandas_table(data_dir, "documents").merge(
        read_pandas_table(data_dir, "labels")
    )
    words = " ".join(
        labelled.query("quality == 1 and toxic == 0 and lang == 'en'").text
    ).split()
    words = [word for word in words if re.fullmatch("[A-Za-z]+[.,]?", word)]
    first, second, third, fourth = (
        " ".join(rng.choices(words, k=150)) for _ in range(4)
    )
    benchmark_text = read_pandas_table(data_dir, "benchmark").text[0]
    injected_texts = {
        ORIGINAL: f"{first} {second}",
        COPY: f"{first} {second}",
        NEAR_COPY: f"{first} and {second}",
        HALF_COPY: f"{first} {third}",
        QUOTING: f"{fourth} {benchmark_text} {third}",
        TOXIC: labelled.query("quality == 1 and toxic == 1").text.iloc[0],
        BLANK: None,
    }
    rows = [(doc_id, text, "en", None) for doc_id, text in injected_texts.items()]
    sample_df = read_table(spark, data_dir, "documents")
    injected_df = table(spark, "documents", [*rows, rows[0]])
    docs = with_conflicting_columns(
        sample_df.unionByName(injected_df, allowMissingColumns=True)
    )
    results = {"input": docs.toArrow().to_pandas()}
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, data_dir))
        results[name] = docs.toArrow().to_pandas()
    return results


def test_each_filter_removes_expected_injected_documents(stages):
    remaining_ids = {
        name: sorted(docs.doc_id[docs.doc_id >= ORIGINAL])
        for name, docs in stages.items()
    }
    assert remaining_ids["quality"] == [
        ORIGINAL,
        ORIGINAL,
        COPY,
        NEAR_COPY,
        HALF_COPY,
        QUOTING,
    ]
    assert remaining_ids["near_duplicates"] == [ORIGINAL, HALF_COPY, QUOTING]
    assert remaining_ids["decontamination"] == [ORIGINAL, HALF_COPY]


def test_clean_documents_pass_quality_filter(stages):
    clean = read_pandas_table(sample_dir("sf0.01"), "labels").query(
        "quality == 1 and toxic == 0"
    )
    assert clean.doc_id.isin(stages["quality"].doc_id).mean() >= 0.98


def test_stages_preserve_columns_and_row_values(stages):
    *unsharded, sharded = stages.values()
    for docs in [*unsharded, sharded.drop(columns="shard")]:
        assert list(docs.columns) == list(stages["input"].columns)
        assert pd.concat([stages["input"], docs]).duplicated().tail(len(docs)).all()


def test_mixing_preserves_word_count_and_sharding_retains_all_rows(stages):
    decontaminated, mixed, sharded = (
        stages[name] for name in ("decontamination", "mixing", "sharding")
    )
    word_counts = [
        sum(len(text.split()) for text in docs.text) for docs in (decontaminated, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.02)
    assert set(mixed.doc_id) < set(decontaminated.doc_id)
    assert 1 < mixed.doc_id.value_counts().max() <= 3
    assert (
        Counter(sharded.doc_id) == Counter(mixed.doc_id)
        and sharded.shard.nunique() > 60
    )


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, random_text(random.Random(1), 400_000)]]
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, texts):
    rows = [(None if i % 2 else i, text, None, None) for i, text in enumerate(texts)]
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, {"documents": rows * 2})
    )
    expected = {tuple(words_of(text)) for text in texts} - {()}
    assert sorted(tuple(words_of(row.text)) for row in result_df.collect()) == sorted(
        expected
    )


def test_other_modules_do_not_import_llm_package():
    modules = Path(offblock.__file__).parent.rglob("*.py")
    non_llm_modules = (path for path in modules if path.parent.name != "llm")
    assert not [
        path for path in non_llm_modules if re.search(r"\bllm\b", path.read_text())
    ]
