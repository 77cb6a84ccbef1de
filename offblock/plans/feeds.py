"""Deduplication, upsert and validation for the flight report and forecast request streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull

from offblock.functions.conditions import any_of, first_matching_name
from offblock.operators.grouping import latest_per_key
from offblock.operators.joins import Lookup
from offblock.plans import rules
from offblock.sources.schemas import SCHEDULE_COLUMNS
from offblock.sources.workspace import checkpoint

# Deduplication keeps the report that sorts highest by these columns for each flight.
REPORT_ORDER = ("reported_at", "report_id")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each flight, regardless of arrival order or duplicates."""
    return latest_per_key(reports, ["flight_id"], REPORT_ORDER)


def upsert_reports(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the flight table with each flight's latest report upserted by ``flight_id``."""
    latest_df = checkpoint(get_latest_reports(reports).select(*flights.columns))
    reported_ids = Lookup.of(latest_df.select("flight_id"), "flight_id")
    return reported_ids.attach(flights, "left_anti").unionByName(latest_df)


def get_new_flight_reports(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the latest report for each flight that is not in the flight table."""
    return get_latest_reports(reports).join(flights, "flight_id", "left_anti")


def request_rejection_reason() -> Column:
    """Return a request's rejection reason, or null if it is valid. Only ``tail_num`` is optional."""
    required_columns = (name for name in SCHEDULE_COLUMNS if name != "tail_num")
    rejection_conditions = {
        "missing_value": any_of(map(isnull, required_columns)),
        "bad_value": ~rules.has_valid_schedule(),
    }
    return first_matching_name(rejection_conditions)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add the ``fault`` column. Duplicate requests are identical rows."""
    return requests.distinct().withColumn("fault", request_rejection_reason())
