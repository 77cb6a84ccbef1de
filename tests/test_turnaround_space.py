"""Turnaround forecast inputs are computed in steps that leave little temporary data on disk."""

import random
from datetime import date

from offblock.plans.congestion import congestion_features
from offblock.plans.turnaround import with_turnaround_inputs
from offblock.sources.tables import load_table
from tests import odd_tables
from tests.support import assert_same_rows, run_reference_sql
from tests.test_scratch_space import measure_leftover_bytes


def test_turnaround_inputs_leave_minimal_shuffle_data(spark, small_dir):
    flights_df = load_table(spark, small_dir, "flights")
    enriched_df, shuffle_bytes, _ = measure_leftover_bytes(
        spark, lambda: with_turnaround_inputs(flights_df)
    )
    assert shuffle_bytes < 2000 and enriched_df.count() == flights_df.count()


def test_congestion_windows_span_midnight(spark, tmp_path):
    rng = random.Random(3)
    days = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 2)]
    times = [0, 1, 59, 100, 101, 300, 401, 1959, 2000, 2258, 2259, 2300, 2359, 2400]
    delays = [
        None,
        -1500.0,
        -241.0,
        -61.5,
        0.0,
        0.25,
        0.75,
        59.0,
        180.0,
        1379.0,
        2900.0,
    ]
    # Synthetic flights whose intervals start or end near midnight, or days behind schedule.
    flights = [
        odd_tables.flight(rng, flight_id, days)
        | {"crs_dep_time": rng.choice(times), "dep_delay": rng.choice(delays)}
        for flight_id in range(1500)
    ]
    data_dir = odd_tables.write_tables(tmp_path, {"flights": flights})
    result_df = congestion_features(load_table(spark, data_dir, "flights"))
    assert_same_rows(result_df, run_reference_sql(data_dir, "congestion_features"))
