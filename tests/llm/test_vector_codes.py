"""Test vector encoding in the Walsh-Hadamard domain against a brute-force codebook search."""

import hashlib
import math
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from offblock.llm import queries, statements
from offblock.llm.vector_codes import (
    Codebooks,
    QuantisationConfig,
    decode_vectors,
    encode_vectors,
    nearest_entries,
    train_codebooks,
    walsh_transform,
    with_group_error,
)
from offblock.operators.checks import InputValidationError
from offblock.sources.tables import create_local_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, read_pandas_table, sample_dir

INVALID_VECTORS = [
    (-1, None, 1),
    (-2, [1.0, None], 1),
    (-3, [math.nan], 1),
    (-4, [-math.inf], None),
]


def make_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, schema)
    ).coalesce(3)


def reference_quantization(rows, config):
    """Return the codebooks and each row's code and error, computed by brute force."""
    rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector, _ in rows
    ]
    width = math.ceil(max(len(vector) for _, vector in rows) / config.parts)

    def split_vector(vector):
        padded = vector + [0] * (width * config.parts - len(vector))
        return [padded[i : i + width] for i in range(0, len(padded), width)]

    def find_nearest(subvector, codebook):
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, e)), i)
            for i, e in enumerate(codebook)
        )

    seeds = sorted(rows, key=lambda row: (row[0] is None, row))[: config.entries]
    codebooks = [
        list(codebook)
        for codebook in zip(*(split_vector(vector) for _, vector in seeds))
    ]
    split_rows = [split_vector(vector) for _, vector in rows]
    for _ in range(config.refinements):
        for codebook, subvectors in zip(codebooks, zip(*split_rows)):
            assignments = [
                find_nearest(subvector, codebook)[1] for subvector in subvectors
            ]
            for entry in set(assignments):
                members = [
                    subvector
                    for subvector, assigned in zip(subvectors, assignments)
                    if assigned == entry
                ]
                codebook[entry] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
    matches = [
        list(zip(*map(find_nearest, split_row, codebooks))) for split_row in split_rows
    ]
    return codebooks, [(bytes(code), sum(distances)) for distances, code in matches]


def assert_matches_reference(spark, rows, config):
    vectors_df = make_vectors_df(spark, [*rows, *INVALID_VECTORS])
    codebooks = train_codebooks(vectors_df, config)
    encoded_df = with_group_error(
        encode_vectors(vectors_df, codebooks, ["label"]), "label"
    )
    expected_codebooks, expected = reference_quantization(rows, config)
    error_by_label = Counter()
    for (*_, label), (_, error) in zip(rows, expected):
        error_by_label[label] += error

    def null_on_overflow(value):
        return value if value < 2**63 else None

    assert codebooks.entries.tolist() == expected_codebooks
    assert Counter(map(tuple, encoded_df.collect())) == Counter(
        (
            vec_id,
            label,
            code,
            null_on_overflow(error),
            null_on_overflow(error_by_label[label]),
        )
        for (vec_id, _, label), (code, error) in zip(rows, expected)
    )


@pytest.mark.parametrize("width", [1, 2, 4, 8, 32])
def test_walsh_transform_is_orthogonal_and_sequency_ordered(width):
    basis = walsh_transform(np.eye(width, dtype=np.int64)).T
    assert (basis @ basis.T == width * np.eye(width)).all()
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(width))


@settings(deadline=None, database=None)
@given(
    st.integers(1, 11),
    st.integers(1, 20),
    st.sampled_from([2, 9, 10**6]),
    st.integers(0),
)
def test_pruned_search_returns_first_nearest_entry(width, num_entries, bound, seed):
    values = np.random.default_rng(seed).integers(
        -bound, bound, (num_entries + 30, width)
    )
    entries = values[:num_entries]
    subvectors = values[num_entries:]
    distances = ((subvectors[:, None] - entries) ** 2).sum(axis=2)
    coefficients = walsh_transform(subvectors)
    indices, scaled_distances = nearest_entries(coefficients, walsh_transform(entries))
    assert indices.tolist() == distances.argmin(axis=1).tolist()
    assert (
        scaled_distances.tolist()
        == (coefficients.shape[1] * distances.min(axis=1)).tolist()
    )


def test_sample_encoding_matches_brute_force(spark):
    data_dir = sample_dir("sf0.001")
    embeddings = read_pandas_table(data_dir, "embeddings").sort_values("vec_id")
    rows = [
        (row.vec_id, row.embedding.tolist(), row.label)
        for row in embeddings.itertuples()
    ]
    codebooks, expected = reference_quantization(rows, QuantisationConfig())
    result = queries.compressed_vectors(spark, data_dir).orderBy("vec_id").toPandas()
    assert list(zip(result.code, result.error)) == [
        (code.hex(), error) for code, error in expected
    ]
    assert result.label_error.equals(
        result.error.groupby(embeddings.label.values).transform("sum")
    )
    serialised = ",".join(
        str(value) for codebook in codebooks for entry in codebook for value in entry
    )
    assert set(result.codebooks_sha256) == {
        hashlib.sha256(serialised.encode()).hexdigest()
    }


@pytest.mark.parametrize("case", ["sample", "odd"])
def test_query_matches_reference_sql(spark, tmp_path, case):
    data_dir = sample_dir("sf0.01")
    rng = random.Random(5)
    if case == "odd":
        vectors = ([rng.randint(-2, 2) / 200 for _ in range(48)] for _ in range(150))
        rows = [
            (9 * n, vector, rng.choice([None, 1, 2]))
            for n, vector in enumerate(vectors)
        ]
        vectors_df = make_vectors_df(spark, [*INVALID_VECTORS, *rows]).select(
            "vec_id", "embedding", "label"
        )
        pq.write_table(vectors_df.toArrow(), tmp_path / "embeddings.parquet")
        data_dir = str(tmp_path)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(statements.COMPRESSED_VECTORS).to_arrow_table()
    assert_same_rows(queries.compressed_vectors(spark, data_dir), expected)


def test_codebooks_round_trip_and_reject_overwrite_and_corruption(spark, tmp_path):
    rows = [(n, [n / 7, -n / 3, 1e15], None) for n in range(20)]
    trained = train_codebooks(
        make_vectors_df(spark, rows[:9]), QuantisationConfig(2, entries=4, scale=1000)
    )
    path = tmp_path / "code books.json"
    unseen_df = make_vectors_df(spark, rows[9:])
    trained.save(spark, str(path))
    loaded = Codebooks.load(spark, str(path))
    assert_same_rows(
        encode_vectors(unseen_df, loaded), encode_vectors(unseen_df, trained)
    )
    with pytest.raises(InputValidationError, match="exists"):
        loaded.save(spark, str(path))

    # Deliberately corrupt a copy so that the digest check fails.
    (tmp_path / "damaged.json").write_text(path.read_text().replace("-", ""))
    with pytest.raises(InputValidationError, match="digest"):
        Codebooks.load(spark, str(tmp_path / "damaged.json"))


def test_handles_ties_duplicates_nulls_and_variable_lengths(spark, as_if_large):
    rng = random.Random(11)

    def make_vector():
        return [rng.randint(-3, 3) / 200 for _ in range(rng.choice([0, 4, 13, 13]))]

    ids = [None, 5, 5, *range(300)]
    rows = [
        (n, rng.choice([make_vector(), [0.01] * 13]), rng.choice([None, 1, 1, 2]))
        for n in ids
    ]
    assert_matches_reference(
        spark, rows + rows[:9], QuantisationConfig(parts=3, entries=12, refinements=3)
    )


def test_large_components_are_encoded_exactly(spark):
    rows = [(1, [0.5, 0.5, 0.0], 1), (2, [-0.25, 0.0, 1.0], 1), (3, [9e6, 0.0, 3.0], 1)]
    assert_matches_reference(
        spark, rows, QuantisationConfig(parts=1, entries=2, refinements=0)
    )
    rows += [(n, [3e16, -3e16, n * 1e15], 2) for n in range(4, 9)]
    assert_matches_reference(spark, rows, QuantisationConfig(parts=1, entries=3))


def test_small_input_round_trips_within_quantisation_step(spark):
    rows = [(1, [0.3, -0.7] * 1000, None), (2, [-0.001, 2.0] * 1000, None)]
    vectors_df = make_vectors_df(spark, rows)
    codebooks = train_codebooks(vectors_df)
    decoded_df = decode_vectors(
        encode_vectors(vectors_df, codebooks), codebooks
    ).orderBy("vec_id")
    reconstructed = [row.embedding for row in decoded_df.collect()]
    np.testing.assert_allclose(
        reconstructed, [vector for _, vector, _ in rows], atol=0.5 / 256
    )
    with pytest.raises(PySparkException, match="hold 2000 components"):
        encode_vectors(
            make_vectors_df(spark, [(3, [0.0] * 2001, None)]), codebooks
        ).collect()


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS])
def test_returns_no_codes_without_valid_vectors(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    encoded_df = encode_vectors(vectors_df, train_codebooks(vectors_df), ["label"])
    assert with_group_error(encoded_df, "label").isEmpty()


def test_config_rejects_more_than_256_entries():
    with pytest.raises(ValueError, match="256"):
        QuantisationConfig(entries=257)


def test_incompatible_codes_decode_to_null_without_shifting_other_rows(spark):
    codebooks = Codebooks(np.array([[[0], [2]], [[4], [6]]]), scale=1)
    codes = [b"\x01", b"\x01\x00", b"\x00\x01\x01", b"\x00\x02", b"", b"\x00\x01", None]
    codes_df = create_local_dataframe(
        spark, enumerate(codes), "vec_id long, code binary"
    ).coalesce(1)
    decoded = [row.embedding for row in decode_vectors(codes_df, codebooks).collect()]
    assert decoded == [None, [2.5, 4.5], None, None, None, [0.5, 6.5]]


def test_reencoding_overwrites_output_columns_and_preserves_others(spark):
    stale_columns = dict.fromkeys(
        ["code", "error", "label_error", "_group"], lit("stale")
    )
    vectors_df = make_vectors_df(spark, [(1, [0.0], 7), (2, [1.0], 7)]).withColumns(
        stale_columns
    )
    codebooks = Codebooks(np.array([[[0]]]), scale=3)
    encoded_df = encode_vectors(
        vectors_df, codebooks, keep=["vec_id", "label", "group", "row", *stale_columns]
    )
    assert sorted(with_group_error(encoded_df, "label").collect()) == [
        (1, 7, "extra", "extra", "stale", b"\0", 0, 9),
        (2, 7, "extra", "extra", "stale", b"\0", 9, 9),
    ]
