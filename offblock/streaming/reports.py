"""Streaming jobs on the flight reports feed, where later reports supersede earlier ones.

The latest report for each flight is kept in a table rather than in Spark's state store, because
this state never expires and starts out as large as the flight history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import StructType

from offblock.concurrency import run_concurrently
from offblock.ml.encoders import unpivot_measures
from offblock.operators.grouping import explode_records
from offblock.plans import rules
from offblock.plans.features import MEAN_DELAY_ENCODINGS
from offblock.plans.feeds import REPORT_ORDER, get_latest_reports
from offblock.sources.schemas import FLIGHT_REPORTS, FLIGHTS
from offblock.sources.tables import load_table
from offblock.sources.workspace import checkpoint
from offblock.streaming.job import StreamJob

# Decimal sums make retracting a delay exact, regardless of when or in which batch it was added.
_MINUTES_TYPE = "decimal(38, 15)"


class _ReportJob(StreamJob):
    """Tracks the given columns of each flight's latest report."""

    feeds = ("flight_reports",)

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        schema = StructType(
            [FLIGHT_REPORTS[name] for name in (*columns, *REPORT_ORDER)]
        )
        self._flights = self._table(
            "flights", schema, ["flight_id"], ranged_by="flight_id"
        )

    def prepare(self, reports_df: DataFrame) -> DataFrame:
        return reports_df.select(*self._flights.schema.names)

    def _record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the batch and return a changelog: ``sign`` is 1 for new rows, -1 for replaced."""
        latest_df = checkpoint(get_latest_reports(batch_df))
        stored_df = self._flights.before(batch_id, latest_df.select("flight_id"))
        changes_df = checkpoint(_get_changed_flights(latest_df, stored_df))
        self._flights.upsert(changes_df.select("new.*"), batch_id)
        signed_records = explode_records(
            {"sign": 1, "row": col("new")}, {"sign": -1, "row": col("old")}
        )
        return (
            changes_df.select(signed_records)
            .filter(isnotnull("row"))
            .select("sign", "row.*")
        )


class CurrentFlights(_ReportJob):
    """Maintains a copy of the flight history with each flight's latest report upserted."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, FLIGHTS.names)

    def seed(self, data_dir: str) -> None:
        self._flights.seed(
            _with_null_report_columns(load_table(self.spark, data_dir, "flights"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = checkpoint(get_latest_reports(batch_df))
        # A report always supersedes a historical row, so batches never need to read the seed.
        report_order_table = self._flights.narrowed(*REPORT_ORDER)
        stored_df = report_order_table.before(
            batch_id, latest_df.select("flight_id"), with_seed=False
        )
        self._flights.upsert(
            _get_changed_flights(latest_df, stored_df).select("new.*"), batch_id
        )

    def result(self) -> DataFrame:
        return self._flights.read().select(*FLIGHTS.names, "report_id")


class DailyDelayRates(_ReportJob):
    """Counts flights and late departures per day and destination.

    A correction retracts the flight from its previous group and adds it to the new one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark, folder, ["flight_id", *rules.DATE_PARTS, "dest", "dep_delay"]
        )
        self._rates = self._table(
            "daily_rates",
            "flight_date date, dest string, flights long, late_flights long",
            ["flight_date", "dest"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = (
            self._record(batch_df, batch_id)
            .groupBy(rules.flight_date().alias("flight_date"), "dest")
            .agg(
                F.sum("sign").alias("flights"),
                F.sum(col("sign") * rules.is_late_departure()).alias("late_flights"),
            )
        )
        self._rates.add(checkpoint(increments_df), batch_id)

    def result(self) -> DataFrame:
        rates_df = self._rates.read().filter(col("flights") > 0)
        return rates_df.withColumn("late_rate", col("late_flights") / col("flights"))


class CurrentMeanDelays(_ReportJob):
    """Maintains mean delays per origin, destination and aircraft across history and reports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        encoding_columns = sorted(
            {column for encoding in MEAN_DELAY_ENCODINGS for column in encoding}
        )
        super().__init__(
            spark, folder, ["flight_id", "crs_elapsed_time", *encoding_columns]
        )
        self._sums = self._table(
            "mean_lookups",
            f"lookup string, lookup_key string, flights long, delay_count long, minutes {_MINUTES_TYPE}",
            ["lookup", "lookup_key"],
        )

    def seed(self, data_dir: str) -> None:
        flights_df = load_table(self.spark, data_dir, "flights")
        run_concurrently(
            self.spark,
            lambda: self._flights.seed_in_ranges(_with_null_report_columns(flights_df)),
            lambda: self._sums.seed(
                _aggregate_signed_delays(flights_df.withColumn("sign", lit(1)))
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sums.add(
            checkpoint(_aggregate_signed_delays(self._record(batch_df, batch_id))),
            batch_id,
        )

    def result(self) -> DataFrame:
        mean_delay = try_divide(col("minutes").cast("double"), "delay_count")
        active_df = self._sums.read().filter(col("flights") > 0)
        return active_df.select(
            "lookup", "lookup_key", "delay_count", mean_delay.alias("mean_delay")
        )


def _with_null_report_columns(flights_df: DataFrame) -> DataFrame:
    return flights_df.withColumns(dict.fromkeys(REPORT_ORDER, lit(None)))


def _get_changed_flights(latest_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the ``new`` row and the ``old`` row, if any, for flights with a first or newer report."""

    def nest_as_struct(df: DataFrame, name: str) -> DataFrame:
        order_key = struct(*REPORT_ORDER).alias(f"{name}_order")
        return df.select("flight_id", struct("*").alias(name), order_key)

    joined_df = nest_as_struct(latest_df, "new").join(
        nest_as_struct(stored_df, "old"), "flight_id", "left"
    )
    is_newer = isnull("old.report_id") | (col("new_order") > col("old_order"))
    return joined_df.filter(is_newer).select("new", "old")


def _aggregate_signed_delays(signed_flights_df: DataFrame) -> DataFrame:
    sign = col("sign")
    delays_df = unpivot_measures(
        signed_flights_df.filter(rules.is_usable()), MEAN_DELAY_ENCODINGS, "sign"
    )
    return delays_df.groupBy("lookup", "lookup_key").agg(
        F.sum(sign).alias("flights"),
        F.sum(sign * isnotnull("value").cast("int")).alias("delay_count"),
        F.sum(zeroifnull(sign * col("value")).cast(_MINUTES_TYPE)).alias("minutes"),
    )
