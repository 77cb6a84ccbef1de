"""Tests tokenization, column packing, sampling and connected components against plain Python."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from offblock.concurrency import map_concurrently
from offblock.llm.components import connected_components
from offblock.llm.parcels import pack_columns, unpack_columns
from offblock.llm.tables import sample_ids, store
from offblock.llm.words import NON_BLANK, Words, slice_by_bytes
from offblock.sources.tables import create_local_dataframe
from tests.llm.support import reference_connected_components, words_of

hypothesis_settings = settings(deadline=None, database=None)
text_lists = st.lists(st.none() | st.text("aAbé \t\n\x00😀", max_size=40), min_size=1)


@hypothesis_settings
@given(text_lists)
def test_fingerprints_are_equal_iff_words_are_equal(texts):
    tokenized = Words.of(pa.array(["before", *texts], pa.string())[1:], NON_BLANK)
    assert tokenized.per_text.tolist() == [len(words_of(text)) for text in texts]
    expected_words = [word for text in texts for word in words_of(text)]
    fingerprints = tokenized.fingerprints().tolist()
    assert (
        len(set(expected_words))
        == len(set(fingerprints))
        == len(set(zip(expected_words, fingerprints, strict=True)))
    )


@hypothesis_settings
@given(text_lists, st.integers(1, 100))
def test_slices_cover_every_text_once(texts, slice_bytes):
    slices = slice_by_bytes(pa.array(texts, pa.string()), slice_bytes)
    assert [text for text_slice in slices for text in texts[text_slice]] == texts


@hypothesis_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_pack_columns_round_trip(columns):
    columns += [sorted(column) for column in columns]
    packed = pack_columns([np.array(column, np.int64) for column in columns])
    assert [column.tolist() for column in unpack_columns(packed)] == columns


@pytest.mark.parametrize("by", [[], ["lang"]])
def test_sample_ids_selects_lowest_hashes_per_group(spark, by):
    df = spark.range(6000).selectExpr(
        "nullif(id DIV 2, 7) AS doc_id", "id < 20 AS lang"
    )
    ranked_pdf = (
        df.dropna().distinct().withColumn("draw", F.hex(xxhash64("doc_id"))).toPandas()
    )
    ranked_pdf = ranked_pdf.sort_values("draw", key=lambda hashes: hashes.str.zfill(16))
    expected_pdf = (ranked_pdf.groupby(by) if by else ranked_pdf).head(50)
    assert sorted(sample_ids(df, 50, by).toPandas().doc_id) == sorted(
        expected_pdf.doc_id
    )


def test_concurrent_writes_restore_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    stored_dfs = map_concurrently(
        spark, range(12), lambda size: store(spark.range(size**5).distinct())
    )
    assert [df.count() for df in stored_dfs.values()] == [
        size**5 for size in stored_dfs
    ]
    assert spark.conf.get(conf_key) == "false"


def test_connected_components_on_path_star_and_random_graphs(spark, tmp_path):
    rng = random.Random(3)
    edges = [
        *pairwise(range(200)),
        *pairwise(rng.sample(range(1000, 1200), 200)),
        *((2999, leaf) for leaf in range(2000, 2900)),
        *((rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)),
    ]
    expected_roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_local_dataframe(
        spark, [*edges, *edges[:9], (-1, -1), (-2, None)], "a long, b long"
    )
    roots = connected_components(edges_df, str(tmp_path)).collect()
    assert sorted(roots) == sorted(
        pair for pair in expected_roots.items() if pair[0] != pair[1]
    )
    assert len(list(tmp_path.iterdir())) < 40
