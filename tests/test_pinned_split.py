"""Test that a pinned split preserves train/test assignments and loads without a shuffle."""

import pytest
from pyspark.sql.functions import col, lit, when

from offblock.cli import main
from offblock.jobs.pinned_split import PinnedSplit
from offblock.operators.checks import InputValidationError
from offblock.operators.differences import diff_cells
from offblock.plans.splits import build_modelling_split
from offblock.sources import bucketed
from offblock.sources.bucketed import (
    ROWS_PER_BUCKET,
    BucketedTable,
    compute_num_buckets,
)
from offblock.sources.tables import load_table, create_local_dataframe
from tests.support import assert_same_rows, physical_plan, run_reference_sql


@pytest.fixture(scope="module")
def flights(spark, small_dir):
    return load_table(spark, small_dir, "flights")


@pytest.fixture(scope="module")
def pinned(spark, flights, tmp_path_factory):
    pinned = PinnedSplit(spark, str(tmp_path_factory.mktemp("pinned") / "it's a split"))
    pinned.pin(flights)
    return pinned


def test_split_loads_without_shuffle_broadcast_or_sort(spark, flights, pinned, split):
    pinned.update(flights)
    for loaded_df, original_df in zip(pinned.for_modelling(), split, strict=True):
        assert_same_rows(loaded_df, original_df)
    plan = physical_plan(pinned.rows())
    assert "ShuffledHashJoin" in plan and "Exchange" not in plan and "Sort" not in plan
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_new_and_corrected_flights_do_not_change_split_assignments(
    flights, pinned, split
):
    corrected_df = flights.withColumn("dep_delay", lit(None).cast("double"))
    extended_df = corrected_df.union(
        flights.withColumn("flight_id", -1 - col("flight_id"))
    )
    pinned.update(extended_df)
    test_ids = split.test.select("flight_id")
    assert (
        not build_modelling_split(extended_df)
        .test.join(split.train, "flight_id", "left_semi")
        .isEmpty()
    )
    assert_same_rows(pinned.for_modelling().test.select("flight_id"), test_ids)
    changes = pinned.changes().filter("split = 'test'").first()
    assert changes[1:] == (test_ids.count(), split.test.filter("label = 1").count(), 0)


def test_deleted_flight_keeps_assignment_but_is_excluded_from_training(
    flights, pinned, split
):
    deleted_id = split.train.first().flight_id
    pinned.update(flights.filter(col("flight_id") != deleted_id))
    [row] = pinned.rows().filter(col("flight_id") == deleted_id).collect()
    assert (row.split, row.origin) == ("train", None)
    assert pinned.for_modelling().train.count() == split.train.count() - 1


def test_incremental_loads_preserve_split_ratio_and_assignments(
    spark, flights, tmp_path
):
    pinned_split = PinnedSplit(spark, str(tmp_path))
    ids = sorted(row.flight_id for row in flights.select("flight_id").collect())
    pinned_split.pin(flights.filter(col("flight_id") < ids[40]))
    before = set()
    for num_flights in (44, 48, 300):
        pinned_split.update(flights.filter(col("flight_id") < ids[num_flights]))
        before |= set(
            pinned_split.rows().select("flight_id", "split", "saved_label").collect()
        )
        num_added = pinned_split.admit()
        after = set(
            pinned_split.rows().select("flight_id", "split", "saved_label").collect()
        )
        assert before < after and len(after - before) == num_added
        for label in (0, 1):
            splits = [row.split for row in after if row.saved_label == label]
            assert splits.count("test") == (3 * len(splits) + 5) // 10
    assert pinned_split.admit() == 0
    assert "Exchange" not in physical_plan(pinned_split.rows())


def test_both_tables_are_rebucketed_when_flights_exceed_bucket_capacity(
    spark, flights, split, tmp_path, monkeypatch
):
    pinned_split = PinnedSplit(spark, str(tmp_path))
    pinned_split.pin(flights)
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", flights.count() // 12)
    pinned_split.update(flights)
    tables = (
        BucketedTable(spark, str(table_dir), "flight_id")
        for table_dir in tmp_path.iterdir()
    )
    assert [table.buckets for table in tables] == [16, 16]
    assert_same_rows(pinned_split.for_modelling().test, split.test)
    assert "Exchange" not in physical_plan(pinned_split.rows())


def test_diff_cells_classifies_changes_as_filled_emptied_or_altered(spark):
    before = [
        (1, None, "x", "only"),
        (2, 5, "y", "here"),
        (3, None, "gone", ""),
        (4, 1, None, ""),
    ]
    after = [(1, 7, "x"), (2, 6, None), (4, 1, None), (5, 1, "new")]
    diff_df = diff_cells(
        create_local_dataframe(
            spark, before, "id int, `a.b` int, change string, note string"
        ),
        create_local_dataframe(spark, after, "id int, `a.b` long, change string"),
        "id",
    )
    assert sorted(diff_df.collect()) == [
        (1, "a.b", "filled", None, "7"),
        (2, "a.b", "altered", "5", "6"),
        (2, "change", "emptied", "y", None),
        (3, "change", "emptied", "gone", None),
    ]


def test_corrections_since_any_version_require_no_shuffle(
    spark, flights, split, tmp_path
):
    pinned_dir = str(tmp_path / "pinned")
    output_dir = str(tmp_path / "out")
    pinned_split = PinnedSplit(spark, pinned_dir)
    flight = split.test.first()
    pinned_split.pin(flights)
    pinned_split.update(flights)
    assert pinned_split.corrections().isEmpty()
    for miles in (1, 2):
        distance_delta = when(col("flight_id") == flight.flight_id, miles).otherwise(0)
        pinned_split.update(
            flights.withColumn("distance", col("distance") + distance_delta)
        )

    def expected_corrections(miles):
        values = str(flight.distance + miles), str(flight.distance + 2)
        return [(flight.flight_id, "test", "distance", "altered", *values)]

    assert pinned_split.corrections().collect() == expected_corrections(1)
    assert "Exchange" not in physical_plan(pinned_split.corrections())
    main(
        ["corrections", "--pinned", pinned_dir, "--output", output_dir, "--since", "1"]
    )
    assert spark.read.parquet(
        f"{output_dir}/corrections"
    ).collect() == expected_corrections(0)
    with pytest.raises(InputValidationError, match="no version 0"):
        pinned_split.corrections(since=0)


def test_split_cannot_be_pinned_twice(flights, pinned):
    with pytest.raises(InputValidationError, match="already"):
        pinned.pin(flights)


def test_version_with_duplicate_keys_is_not_published(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id")
    df = spark.range(5)
    with pytest.raises(InputValidationError, match="no table"):
        table.read()
    table.publish(df, buckets=2)
    with pytest.raises(InputValidationError, match="unique"):
        table.publish(df.union(df), buckets=4)
    reopened = BucketedTable(spark.newSession(), str(tmp_path), "id")
    assert (reopened.buckets, reopened.read().count()) == (2, 5)


def test_bucket_count_scales_with_row_count():
    row_counts = [
        0,
        8 * ROWS_PER_BUCKET,
        8 * ROWS_PER_BUCKET + 1,
        1000 * ROWS_PER_BUCKET,
    ]
    assert [compute_num_buckets(row_count) for row_count in row_counts] == [
        8,
        8,
        16,
        1024,
    ]


def test_pin_command_creates_split_once_and_updates_on_rerun(
    spark, odd_dir, tmp_path, capsys
):
    for _ in range(2):
        main(["pin", "--data", odd_dir, "--output", str(tmp_path)])
    assert "relabelled" in capsys.readouterr().out
    assert [path.name for path in (tmp_path / "split_ids").iterdir()] == ["1"]
    loaded_df = PinnedSplit(spark, str(tmp_path)).rows()
    assert_same_rows(loaded_df, run_reference_sql(odd_dir, "saved_split_flights"))

    main(["pin", "--data", odd_dir, "--output", str(tmp_path), "--admit"])
    expected = run_reference_sql(odd_dir, "extended_split")
    extended_df = PinnedSplit(spark, str(tmp_path)).rows()
    assert_same_rows(extended_df.select(expected.column_names), expected)
