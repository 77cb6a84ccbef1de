"""Streaming results are independent of input order, batching and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from offblock.ml.classifiers import RandomForest
from offblock.operators.checks import InputValidationError
from offblock.plans.features import PRE_DEPARTURE_FEATURES, build_flight_trainer
from offblock.sources.tables import load_table, create_local_dataframe
from offblock.streaming.forecasts import ForecastOutcomes, ModelMonitor, RequestScorer
from offblock.streaming.keyed_table import KeyedTable
from offblock.streaming.reports import (
    CurrentFlights,
    CurrentMeanDelays,
    DailyDelayRates,
)
from tests import odd_tables
from tests.support import assert_same_rows, run_reference_sql, stop

NUM_DELIVERIES = 3

JOBS = {
    "stream_upsert_flights": CurrentFlights,
    "stream_destination_delay_rates": DailyDelayRates,
    "stream_mean_lookups": CurrentMeanDelays,
    "stream_score_outcomes": ForecastOutcomes,
    "stream_model_monitor": ModelMonitor,
}


def run_with_crash_recovery(make_job, input_dir):
    """Run a job incrementally on shuffled edge-case feeds.

    The first attempt at the second delivery crashes after processing, before the commit.
    """
    tables = odd_tables.make_all_tables()
    data_dir = odd_tables.write_tables(input_dir, {"flights": tables["flights"]})
    for rows in tables.values():
        random.Random(1).shuffle(rows)

    for part in range(NUM_DELIVERIES):
        job = make_job()
        for feed in job.feeds:
            path = input_dir / f"{feed}.parquet" / f"{part}.parquet"
            odd_tables.write_rows(path, feed, tables[feed][part::NUM_DELIVERIES])
        if part == 1:
            crash_after_processing(make_job(), data_dir)
        result_df = job.catch_up(data_dir)
    return result_df


def crash_after_processing(job, data_dir):
    original_process = job.process

    def process_and_crash(batch, batch_id):
        original_process(batch, batch_id)
        stop()

    job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up(data_dir)


@pytest.mark.parametrize("query", JOBS)
def test_streaming_result_matches_batch_sql(spark, odd_dir, tmp_path, query):
    result_df = run_with_crash_recovery(
        lambda: JOBS[query](spark, str(tmp_path / "out")), tmp_path / "in"
    )
    assert_same_rows(result_df, run_reference_sql(odd_dir, query))


def test_crash_between_table_writes_loses_no_data(
    spark, odd_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "add", stop)
        CurrentMeanDelays(spark, str(tmp_path)).catch_up(odd_dir)
    result_df = CurrentMeanDelays(spark, str(tmp_path)).catch_up(odd_dir)
    assert_same_rows(result_df, run_reference_sql(odd_dir, "stream_mean_lookups"))


def test_request_scorer_matches_batch_scoring(spark, odd_dir, split, tmp_path):
    trainer = build_flight_trainer(
        load_table(spark, odd_dir, "airport_types"), PRE_DEPARTURE_FEATURES
    )
    model = trainer.fit(RandomForest(trees=3, max_depth=4), split.train)
    output_dir = str(tmp_path / "out")
    result_df = run_with_crash_recovery(
        lambda: RequestScorer(spark, output_dir, model), tmp_path / "in"
    )

    valid_ids = run_reference_sql(odd_dir, "pre_departure_features")[
        "request_id"
    ].to_pylist()
    is_valid = col("request_id").isin(valid_ids)
    requests_df = load_table(spark, odd_dir, "flight_requests").distinct()
    scored_df = model.transform(requests_df.filter(is_valid)).withColumn(
        "status", lit("scored")
    )
    rejected_df = requests_df.filter(~is_valid).withColumn("status", lit("rejected"))
    expected_df = scored_df.unionByName(rejected_df, allowMissingColumns=True)
    assert_same_rows(result_df, expected_df.select(*result_df.columns))


def test_request_scorer_rejects_model_requiring_outcome_columns(spark, trainer, split):
    with pytest.raises(InputValidationError, match="taxi_in"):
        RequestScorer(spark, "unused", trainer.features.fit(split.train))


def test_keyed_table_upserts_match_dict_and_reads_scan_few_versions(spark, tmp_path):
    schema = "key int, value int"
    rng = random.Random(2)
    table = KeyedTable(spark, str(tmp_path), StructType.fromDDL(schema), ["key"])
    expected = dict.fromkeys(range(6), -1)
    table.seed(create_local_dataframe(spark, expected.items(), schema))
    for batch_id in range(9):
        changes = {
            key: rng.choice([None, batch_id])
            for key in rng.sample(range(12), batch_id % 4)
        }
        table.upsert(create_local_dataframe(spark, changes.items(), schema), batch_id)
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())

    table.upsert(create_local_dataframe(spark, [(0, 99)], schema), batch_id=8)
    (tmp_path / "10").mkdir()
    (tmp_path / "10" / "half-written.parquet").write_bytes(b"")
    assert dict(table.read().collect()) == expected
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "0",
        "8",
        "9",
    }


def test_key_lookup_prunes_seed_range_partitions(spark, tmp_path):
    df = spark.range(-500, 9500).selectExpr("id AS key", "id * 2 AS value")
    table = KeyedTable(spark, str(tmp_path), df.schema, ["key"])
    table.seed_in_ranges(df, rows_per_range=1000)
    assert_same_rows(table.read(), df)
    assert len(table.read().inputFiles()) == 10

    result_df = table.before(
        0, create_local_dataframe(spark, [(-7,), (9400,), (10**12,)], "key long")
    )
    assert sorted(result_df.collect()) == [(-7, -14), (9400, 18800)]
    assert {path.split("/")[-2] for path in result_df.inputFiles()} == {
        "key_range=0",
        "key_range=9",
    }
    assert (
        table.before(
            0, create_local_dataframe(spark, [(10**12,)], "key long")
        ).inputFiles()
        == []
    )


def test_late_update_lookup_prunes_range_partitions_of_large_version(spark, tmp_path):
    df = spark.range(10_000).selectExpr(
        "-id AS key", "id DIV 2 AS flight", "0 AS value"
    )
    table = KeyedTable(
        spark,
        str(tmp_path),
        df.schema,
        ["key"],
        ranged_by="flight",
        rows_per_range=1000,
    )
    table.upsert(df, batch_id=0)
    table.upsert(df.filter("key = -7").withColumn("value", lit(1)), batch_id=1)
    assert table.read().count() == 10_000 and len(table.read().inputFiles()) == 10

    result_df = table.before(
        2, create_local_dataframe(spark, [(3,), (4999,)], "flight long")
    )
    assert sorted(result_df.collect()) == [
        (-9999, 4999, 0),
        (-9998, 4999, 0),
        (-7, 3, 1),
        (-6, 3, 0),
    ]
    assert len(result_df.inputFiles()) == 2


def test_cleanup_of_superseded_versions_does_not_break_replay(spark, tmp_path):
    schema = "key int, amount long"

    def run_batches(batch_ids):
        table = KeyedTable(spark, str(tmp_path), StructType.fromDDL(schema), ["key"], 0)
        for batch_id in batch_ids:
            table.add(
                create_local_dataframe(spark, [(batch_id % 2, 1)], schema), batch_id
            )
        return dict(table.read().collect()), sorted(
            int(path.name) for path in tmp_path.iterdir()
        )

    assert run_batches(range(4)) == ({0: 2, 1: 2}, [2, 3, 4])
    # The second run replays the last batch and retains the first run's versions.
    assert run_batches(range(3, 9)) == ({0: 5, 1: 4}, [2, 3, 4, 8, 9])


def test_backlog_processing_respects_files_per_batch(spark, odd_dir, tmp_path):
    scores = odd_tables.make_all_tables()["flight_scores"]
    for part in range(5):
        path = tmp_path / "flight_scores.parquet" / f"{part}.parquet"
        odd_tables.write_rows(path, "flight_scores", scores[part::5])
    result_df = ModelMonitor(spark, str(tmp_path / "out")).catch_up(
        str(tmp_path), files_per_batch=2
    )
    assert len(list((tmp_path / "out" / "progress" / "commits").glob("[0-9]*"))) == 3
    assert_same_rows(result_df, run_reference_sql(odd_dir, "stream_model_monitor"))
