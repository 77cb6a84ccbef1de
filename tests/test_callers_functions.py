"""Test per-group and per-value user-defined functions against plain Python loops."""

import math
import operator
import random
import statistics

import pytest
from pyspark.ml import PipelineModel

from offblock.ml.value_stage import (
    ValueRule,
    ValueStage,
    apply_rule,
    map_distinct_values,
)
from offblock.operators.group_functions import GroupAggregator, apply_per_group
from offblock.operators.joins import BROADCAST_BYTES_CONF
from offblock.plans.delay_burden import DELAY_STATS_AGGREGATOR, WORST_DECILE_AGGREGATOR
from offblock.plans.delay_recovery import (
    DELAY_COLUMNS,
    LINEAR_FIT_AGGREGATOR,
    MEAN_ERROR_AGGREGATOR,
)
from offblock.sources.model_store import load_model, save_model
from offblock.sources.tables import create_local_dataframe
from tests.support import physical_plan

SMALL_BATCH_OPTIONS = {"values_per_piece": 50, "states_per_merge": 4}


def reference_summary(delays):
    late = sorted((delay for delay in delays if delay > 0), reverse=True)
    return (
        len(delays),
        min(delays, default=None),
        max(delays, default=None),
        statistics.fmean(delays) if delays else None,
        statistics.stdev(delays) if len(delays) > 1 else None,
        math.fsum(delays),
        len(late),
        sum(late[: math.ceil(len(late) / 10)]) / sum(late) if late else None,
    )


def initials(name):
    return None if name is None else [word[0] for word in name.split()]


def describe(value):
    return repr(value)


@pytest.fixture(scope="module")
def delays():
    rng = random.Random(4)
    return {
        "hot": [rng.expovariate(0.02) - 10 for _ in range(1500)]
        + [300.0] * 400
        + [None],
        None: [1e9 + rng.random() for _ in range(51)],
        "tied": [5.0] * 11,
        "early": [-3.0, 0.0, -0.0],
        "single": [None, 2.0],
        "unknown": [None, None],
    }


@pytest.fixture(scope="module")
def rows(spark, delays):
    # These column names collide with the operator's internal column names.
    pairs = [(key, delay) for key, values in delays.items() for delay in values]
    return create_local_dataframe(spark, pairs, "value string, count double")


def test_summaries_match_reference_and_are_identical_after_repartition(
    rows, delays, as_if_large
):
    def summarise(df):
        summary_df = apply_per_group(
            df,
            ["value"],
            "count",
            [DELAY_STATS_AGGREGATOR, WORST_DECILE_AGGREGATOR],
            **SMALL_BATCH_OPTIONS,
        )
        return {key: tuple(summary) for key, *summary in summary_df.collect()}

    summaries = summarise(rows)
    assert summaries.keys() == delays.keys()
    for key, values in delays.items():
        expected = reference_summary([value for value in values if value is not None])
        assert summaries[key] == pytest.approx(expected)
    assert summarise(rows.repartition(5)) == summaries


def test_chunks_are_bounded_and_merged_in_order(spark):
    words = [f"{number:04}" for number in range(1000)]
    df = create_local_dataframe(
        spark, [(1, None, word) for word in words * 2], "a int, b date, word string"
    )

    def describe_chunk(chunk):
        total = chunk.below + chunk.counts.sum() + chunk.above
        return [(chunk.values[0], len(chunk.values), chunk.below, int(total))]

    schema = "pieces array<struct<first: string, size: int, below: long, total: long>>"
    aggregator = GroupAggregator(
        describe_chunk, operator.add, lambda chunks: [chunks], schema
    )
    [row] = apply_per_group(
        df, ["a", "b"], "word", [aggregator], **SMALL_BATCH_OPTIONS
    ).collect()
    assert row == (
        1,
        None,
        [(words[offset], 50, 2 * offset, 2000) for offset in range(0, 1000, 50)],
    )


def test_rejects_one_state_per_merge(rows):
    with pytest.raises(ValueError, match="two states"):
        apply_per_group(
            rows, ["value"], "count", [DELAY_STATS_AGGREGATOR], states_per_merge=1
        )


def test_loaded_stage_matches_row_wise_calls_without_shuffle(spark, tmp_path):
    rules = [
        ValueRule("initials", "name", initials, "array<string>"),
        ValueRule("name", "initials", describe, "string"),
        ValueRule("spelled", "number", describe, "string"),
    ]
    save_model(spark, PipelineModel([ValueStage(rules)]), str(tmp_path), "stage")
    names = [None, "", "a b", "Ü x y", "a b"]
    numbers = [None, 0.0, -0.0, math.nan, 0.0]
    df = create_local_dataframe(
        spark, zip(names, numbers), "name string, number double"
    ).coalesce(1)
    result_df = load_model(spark, str(tmp_path), "stage").transform(df)
    assert result_df.drop("number").collect() == [
        (describe(initials(name)), initials(name), describe(number))
        for name, number in zip(names, numbers)
    ]
    assert "Exchange" not in physical_plan(result_df)


def test_function_is_called_once_per_distinct_value_in_batch(spark):
    call_counter = iter(range(1, 5001))
    df = spark.range(5000, numPartitions=1).selectExpr("nullif(id % 7, 0) AS value")
    calls_df = df.select(
        map_distinct_values(lambda value: next(call_counter), "long", df.value).alias(
            "call"
        )
    )
    assert calls_df.groupBy().max("call").first()[0] == 7


@pytest.mark.parametrize("broadcast_bytes", ["-1", "100000"])
def test_costly_function_is_called_once_per_distinct_value_in_table(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_CONF, broadcast_bytes)
    call_counter = spark.sparkContext.accumulator(0)

    def to_string(value):
        call_counter.add(1)
        return str(value)

    df = spark.range(900, numPartitions=6).selectExpr(
        "id", "if(id % 3 > 0, id % 7, NULL) AS x"
    )
    result_df = apply_rule(df, ValueRule("x", "x", to_string, "string", costly=True))
    assert sorted(result_df.collect()) == [
        (n, str(n % 7 if n % 3 else None)) for n in range(900)
    ]
    assert result_df.distinct().count() == 900 and call_counter.value == 8


def test_loaded_costly_stage_matches_row_wise_calls(spark, tmp_path):
    rules = [
        ValueRule("initials", "name", initials, "array<string>", costly=True),
        ValueRule("name", "initials", describe, "string", costly=True),
        ValueRule("value", "value", describe, "string", costly=True),
    ]
    save_model(spark, PipelineModel([ValueStage(rules)]), str(tmp_path), "stage")
    stage = load_model(spark, str(tmp_path), "stage")
    rows = [
        *zip(
            range(5),
            [None, "", "a b", "Ü x y", "a b"],
            [None, 0.0, -0.0, math.nan, 0.0],
        )
    ]
    df = create_local_dataframe(spark, rows, "id int, name string, value double")
    expected = [
        (n, describe(initials(name)), describe(x), initials(name))
        for n, name, x in rows
    ]
    assert sorted(stage.transform(df).collect()) == expected
    stream_df = (
        spark.readStream.format("rate").load().selectExpr("'a' AS name", "value")
    )
    assert stage.transform(stream_df).isStreaming


def test_large_map_results_are_not_broadcast(spark, configure, as_if_large):
    configure(BROADCAST_BYTES_CONF, "5000")
    rule = ValueRule(
        "notes", "id", lambda n: [("a", "x" * 5000)], "map<string,string>", True
    )
    assert "Broadcast" not in physical_plan(apply_rule(spark.range(2), rule))


def test_two_column_aggregator_matches_reference_regression_across_chunks(
    spark, as_if_large
):
    rng = random.Random(5)
    dep_delays = [float(rng.randrange(-5, 200)) for _ in range(900)]
    pairs = [
        (dep_delay, 0.9 * dep_delay + rng.randrange(-9, 5)) for dep_delay in dep_delays
    ] * 2
    rows = [(None, *pair) for pair in [*pairs, (None, 1.0), (1.0, None)]]
    rows += [("flat", 0.1, float(arr_delay)) for arr_delay in range(70)] + [
        ("unknown", None, 3.0)
    ]
    flights_df = create_local_dataframe(
        spark, rows, "key string, dep_delay double, arr_delay double"
    )
    result_df = apply_per_group(
        flights_df,
        ["key"],
        DELAY_COLUMNS,
        [LINEAR_FIT_AGGREGATOR, MEAN_ERROR_AGGREGATOR],
        **SMALL_BATCH_OPTIONS,
    )
    slope, intercept = statistics.linear_regression(*zip(*pairs))
    mae = statistics.fmean(
        abs(arr_delay - intercept - slope * dep_delay) for dep_delay, arr_delay in pairs
    )
    assert {row.key: row[1:] for row in result_df.collect()} == {
        None: pytest.approx((len(pairs), slope, intercept, mae)),
        "flat": (70, None, None, None),
        "unknown": (0, None, None, None),
    }
