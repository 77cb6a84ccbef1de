"""Test generic DataFrame operators against Python and NumPy references and on skewed data."""

from collections import Counter
from fractions import Fraction
from hashlib import md5
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, spark_partition_id, when
from offblock.operators.checks import (
    InputValidationError,
    require_columns,
    require_unique_key,
)
from offblock.operators.grouping import ExactQuantile, aggregate_groups, group_stats
from offblock.operators.joins import BROADCAST_BYTES_CONF, Lookup
from offblock.operators.ordered import scan_in_order, with_row_number
from offblock.operators.sampling import (
    StratifiedShuffle,
    allocate_proportionally,
    is_holdout,
    assign_sample_folds,
)
from offblock.operators.selection import with_equal_frequency_bins
from offblock.sources.schemas import AIRPORT_TYPES
from offblock.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, physical_plan

hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "a", "b"]),
            st.integers(-5, 5),
            st.none() | st.booleans(),
        ),
        min_size=12,
        max_size=60,
    )
)
def test_scan_in_order_matches_python_reference(spark, records):
    rows = [
        (group, position, amount, note)
        for position, (group, amount, note) in enumerate(records)
    ]
    df = create_local_dataframe(
        spark, rows, "group string, position int, amount int, note boolean"
    )
    result_df = scan_in_order(
        df, ["group"], ["position"], running=["amount"], previous=["note"]
    )

    expected = []
    for _, grouped in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        group_rows = list(grouped)
        sums = list(accumulate(row[2] for row in group_rows))
        lagged_notes = [None, *(row[3] for row in group_rows)]
        expected += [
            (*row, sums[i], sums[-1], lagged_notes[i])
            for i, row in enumerate(group_rows)
        ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


@pytest.mark.usefixtures("as_if_large")
def test_row_number_distributes_single_group_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "24")
    ranked_df = with_row_number(spark.range(24_000), [], [-col("id")])
    correct_df = ranked_df.filter(col("place") + col("id") == col("places"))
    assert correct_df.count() == 24_000
    assert largest_partition_share(correct_df) < 0.2


def test_custom_aggregates_preserve_column_order_and_null_group(spark):
    rows = [(None, 1.0), (None, 4.0), ("a", None), ("b", 2.0)]
    aggs = {
        "median": ExactQuantile("v", 0.5),
        "n": count("*"),
        "top": ExactQuantile("v", 1),
    }
    result_df = aggregate_groups(
        create_local_dataframe(spark, rows, "k string, v double"), ["k"], aggs
    )
    assert result_df.columns == ["k", "median", "n", "top"]
    assert set(result_df.collect()) == {
        (None, 2.5, 2, 4.0),
        ("a", None, 1, None),
        ("b", 2.0, 1, 2.0),
    }


def test_group_stats_handles_single_value_and_all_null_groups(spark):
    df = create_local_dataframe(
        spark, [("a", 7.0), ("b", None), (None, 1.0)], "k string, v double"
    )
    assert set(group_stats(df, "k", col("v"), "v").collect()) == {
        ("a", 1, 7.0, 7.0, 7.0, None, 7.0),
        ("b", 0, None, None, None, None, 0.0),
    }


class TestLookup:
    @pytest.fixture
    def rows(self, spark):
        join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
        return spark.range(9000, numPartitions=16).withColumn("key", join_key)

    @pytest.fixture
    def lookup(self, spark):
        lookup_df = spark.range(5000).selectExpr("int(id) AS key", "hex(id) AS v")
        return Lookup.of(lookup_df, "key")

    @pytest.mark.usefixtures("as_if_large")
    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, rows, lookup, how):
        assert_same_rows(lookup.attach(rows, how), rows.join(lookup.table, "key", how))

    @pytest.mark.usefixtures("as_if_large")
    def test_salting_spreads_hot_and_null_keys_across_partitions(self, rows, lookup):
        assert largest_partition_share(lookup.attach(rows)) < 0.3

    @pytest.mark.usefixtures("as_if_large")
    def test_respects_broadcast_threshold(self, rows, lookup, configure):
        configure(BROADCAST_BYTES_CONF, str(lookup.size_in_bytes))
        assert "Broadcast" in physical_plan(lookup.attach(rows))
        configure(BROADCAST_BYTES_CONF, str(lookup.size_in_bytes - 1))
        assert "Broadcast" not in physical_plan(lookup.attach(rows))

    def test_size_estimate_includes_string_length(self, spark):
        df = create_local_dataframe(
            spark, [("k", ["x" * 10_000, None])], "key string, v array<string>"
        )
        assert Lookup.of(df, "key").size_in_bytes > 10_000


class TestSampling:
    @staticmethod
    def labelled(spark, size, num_partitions=4):
        label = (col("id") % 7 < 2).cast("int")
        return spark.range(size, numPartitions=num_partitions).withColumn(
            "label", label
        )

    @pytest.mark.parametrize("size", [0, 1, 7, 60_000])
    def test_holdout_takes_first_rows_of_each_class_in_hash_order(self, spark, size):
        df = self.labelled(spark, size)
        holdout_df = df.filter(
            is_holdout(StratifiedShuffle(df, "label", "id", "s"), Fraction(3, 10))
        )
        assert "Exchange" not in physical_plan(holdout_df)

        expected = []
        for label in (False, True):
            ids = [row_id for row_id in range(size) if (row_id % 7 < 2) == label]
            ids.sort(key=lambda row_id: md5(f"s:{row_id}".encode()).hexdigest())
            expected += ids[: (3 * len(ids) + 5) // 10]
        assert sorted(holdout_df.toArrow()["id"].to_pylist()) == sorted(expected)

    def test_samples_are_nested_stratified_and_independent_of_partitioning(self, spark):
        def with_folds(df):
            folds = assign_sample_folds(
                StratifiedShuffle(df, "label", "id", "s"), [70, 210], 3
            )
            return df.select("id", "label", *folds).toDF(
                "id", "label", "small", "large"
            )

        folds_df = with_folds(self.labelled(spark, 700))
        assert_same_rows(
            folds_df, with_folds(self.labelled(spark, 700, 1).orderBy(desc("id")))
        )
        rows = folds_df.collect()
        assert all(row.large is not None for row in rows if row.small is not None)
        fold_counts = Counter(
            (row.label, row.small) for row in rows if row.small is not None
        )
        assert fold_counts == {
            (0, 0): 17,
            (0, 1): 17,
            (0, 2): 16,
            (1, 0): 7,
            (1, 1): 7,
            (1, 2): 6,
        }

    @example(sample=1, zeros=14, ones=14)
    @given(
        sample=st.integers(0, 20), zeros=st.integers(10, 40), ones=st.integers(10, 40)
    )
    def test_allocation_sums_to_sample_size_and_ties_go_to_label_1(
        self, sample, zeros, ones
    ):
        positives = (2 * sample * ones + zeros + ones) // (2 * (zeros + ones))
        assert allocate_proportionally(sample, {0: zeros, 1: ones}) == {
            0: sample - positives,
            1: positives,
        }

    @pytest.mark.parametrize("row_id", [5, None])
    def test_rejects_duplicate_or_null_ids(self, spark, row_id):
        df = create_local_dataframe(spark, [(row_id, 1)] * 10, "id long, label int")
        with pytest.raises(InputValidationError):
            is_holdout(StratifiedShuffle(df, "label", "id", "s"), Fraction(1, 2))


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [5],
        [1, 2, 3],
        [-(2**63), -1, 0, 2**40, 2**63 - 1],
        range(2**62, 2**62 + 90_000, 3),
    ],
)
def test_equal_frequency_bins_depend_on_rank_not_value(spark, ids):
    binned_df = with_equal_frequency_bins(
        create_local_dataframe(spark, [(row_id,) for row_id in ids], "id long"),
        "id",
        100,
    )
    assert "Exchange" not in physical_plan(binned_df)
    assert dict(binned_df.collect()) == {
        row_id: 100 * i // len(ids) for i, row_id in enumerate(ids)
    }


def test_schema_check_reports_all_errors(spark):
    with pytest.raises(
        InputValidationError, match="iata_code is int.*airport_type is missing"
    ):
        require_columns(
            create_local_dataframe(spark, [], "iata_code int"), AIRPORT_TYPES
        )


@pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
def test_key_check_rejects_duplicates_and_nulls(spark, keys):
    with pytest.raises(InputValidationError, match="filled and unique"):
        require_unique_key(
            create_local_dataframe(spark, [(key,) for key in keys], "k string"), "k"
        )
