"""Data quality audits for the assumptions behind cleaning, lookups and imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    when,
)

from offblock.functions.conditions import count_nulls, first_matching_name
from offblock.operators import profiling
from offblock.plans import rules
from offblock.plans.features import AIRPORT_ROLES
from offblock.plans.feeds import get_new_flight_reports
from offblock.plans.splits import is_test_row
from offblock.sources.tables import create_local_dataframe
from offblock.sources.workspace import checkpoint

# Delay causes are whole minutes; their sum matches the arrival delay if within this tolerance.
CAUSE_TOLERANCE_MINUTES = 0.5


def cleaning_report(flights: DataFrame) -> DataFrame:
    """Count flights, delayed flights and null inputs per cleaning rule and for retained rows."""
    drop_reasons = rules.cleaning_rules()
    counts = flights.groupBy(
        first_matching_name(drop_reasons, otherwise="kept").alias("outcome")
    ).agg(
        count("*").alias("flights"),
        F.sum(rules.is_delayed()).alias("delayed_flights"),
        F.sum(count_nulls(rules.OUTCOME_INPUTS)).alias("null_inputs"),
    )
    outcome_rows = [(outcome,) for outcome in (*drop_reasons, "kept")]
    outcomes = create_local_dataframe(
        flights.sparkSession, outcome_rows, "outcome string"
    )
    # Safe to broadcast: each side has at most four rows, one per outcome.
    return outcomes.join(broadcast(counts), "outcome", "left").fillna(0)


def airport_lookup_audit(flights: DataFrame, airport_types: DataFrame) -> DataFrame:
    """Report traffic counts and lookup status for every airport that has flights."""
    traffic = (
        flights.unpivot([], list(AIRPORT_ROLES), "role", "airport")
        .groupBy("airport")
        .agg(
            count_if(col("role") == "origin").alias("departures"),
            count_if(col("role") == "dest").alias("arrivals"),
        )
    )
    lookup_counts = airport_types.groupBy(col("iata_code").alias("airport")).agg(
        count("*").alias("listed_rows"),
        count_distinct("airport_type").alias("listed_types"),
        count_if(col("airport_type").isin(*rules.AIRPORT_SIZES)).alias("sized_rows"),
    )
    status_conditions = {
        "missing": col("listed_rows") == 0,
        "unusable": col("sized_rows") == 0,
        "conflict": col("listed_types") > 1,
        "repeated": col("listed_rows") > 1,
    }
    return (
        traffic.join(lookup_counts, "airport", "left")
        .fillna(0)
        .withColumn("status", first_matching_name(status_conditions, otherwise="ok"))
        .drop("sized_rows")
    )


def delay_cause_audit(flights: DataFrame) -> DataFrame:
    """Check per carrier that only late arrivals have causes and that they sum to the delay."""
    is_late = rules.is_late_arrival() == 1
    null_count = count_nulls(rules.DELAY_CAUSES)
    has_causes = null_count < len(rules.DELAY_CAUSES)
    # Null if any cause is null, so those rows count as neither a match nor a mismatch.
    abs_diff = F.abs(sum(map(col, rules.DELAY_CAUSES)) - col("arr_delay"))
    is_disrupted = (col("cancelled") == 1) | (col("diverted") == 1)
    conditions = {
        "late_arrivals": is_late,
        "no_causes": is_late & ~has_causes,
        "partial_causes": is_late & has_causes & (null_count > 0),
        "sum_matches": is_late & (abs_diff <= CAUSE_TOLERANCE_MINUTES),
        "sum_differs": is_late & (abs_diff > CAUSE_TOLERANCE_MINUTES),
        "unexpected_causes": ~is_late & has_causes,
        "disrupted_with_causes": is_disrupted & has_causes,
    }
    return flights.groupBy("unique_carrier").agg(
        count("*").alias("flights"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def duplicate_flight_audit(flights: DataFrame) -> DataFrame:
    """Count departures duplicated under multiple IDs, and the resulting leakage, per carrier.

    Includes flights that cleaning removes. A test row whose departure also appears in the training
    set inflates every model's evaluation metrics.
    """
    departure_key = [
        "unique_carrier",
        "flight_num",
        "origin",
        *rules.DATE_PARTS,
        "crs_dep_time",
    ]
    is_test = when(rules.is_usable(), is_test_row(flights))
    record_count = col("records")
    leaked_count = when(col("trained_on"), col("tested")).otherwise(0)
    return (
        flights.withColumn("label", rules.is_delayed())
        .select(*departure_key, is_test.alias("is_test"))
        .groupBy(*departure_key)
        .agg(
            count("*").alias("records"),
            count_if("is_test").alias("tested"),
            bool_or(~col("is_test")).alias("trained_on"),
        )
        .groupBy("unique_carrier")
        .agg(
            F.sum(record_count).alias("flights"),
            count("*").alias("departures"),
            count_if(record_count > 1).alias("repeated_departures"),
            F.sum(leaked_count).alias("leaked_test_rows"),
        )
    )


def input_drift(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """Measure drift in the model inputs between historical and newly reported flights."""
    new_inputs = checkpoint(
        get_new_flight_reports(flights, reports).select(*rules.MODEL_INPUTS)
    )
    return profiling.drift(flights.select(*rules.MODEL_INPUTS), new_inputs)
