"""Declared schemas of the flight tables. Non-nullable fields are always populated."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT, _TIME = StringType(), TimestampNTZType()


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _nullable_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


# Flight fields, keyed by their header name in the on-time performance CSV files.
_FLIGHT_FIELDS = {
    "": _required_field("flight_id", _LONG),
    "Year": _required_field("flight_year", _INT),
    "Month": _required_field("flight_month", _INT),
    "DayofMonth": _required_field("day_of_month", _INT),
    "DayOfWeek": _required_field("day_of_week", _INT),
    "DepTime": _nullable_field("dep_time", _DOUBLE),
    "CRSDepTime": _required_field("crs_dep_time", _INT),
    "ArrTime": _nullable_field("arr_time", _DOUBLE),
    "CRSArrTime": _required_field("crs_arr_time", _INT),
    "UniqueCarrier": _required_field("unique_carrier", _TEXT),
    "FlightNum": _required_field("flight_num", _INT),
    "TailNum": _nullable_field("tail_num", _TEXT),
    "ActualElapsedTime": _nullable_field("actual_elapsed_time", _DOUBLE),
    "CRSElapsedTime": _nullable_field("crs_elapsed_time", _DOUBLE),
    "AirTime": _nullable_field("air_time", _DOUBLE),
    "ArrDelay": _nullable_field("arr_delay", _DOUBLE),
    "DepDelay": _nullable_field("dep_delay", _DOUBLE),
    "Origin": _required_field("origin", _TEXT),
    "Dest": _required_field("dest", _TEXT),
    "Distance": _required_field("distance", _INT),
    "TaxiIn": _nullable_field("taxi_in", _DOUBLE),
    "TaxiOut": _nullable_field("taxi_out", _DOUBLE),
    "Cancelled": _required_field("cancelled", _INT),
    "CancellationCode": _nullable_field("cancellation_code", _TEXT),
    "Diverted": _required_field("diverted", _INT),
    "CarrierDelay": _nullable_field("carrier_delay", _DOUBLE),
    "WeatherDelay": _nullable_field("weather_delay", _DOUBLE),
    "NASDelay": _nullable_field("nas_delay", _DOUBLE),
    "SecurityDelay": _nullable_field("security_delay", _DOUBLE),
    "LateAircraftDelay": _nullable_field("late_aircraft_delay", _DOUBLE),
}

FLIGHTS = StructType(list(_FLIGHT_FIELDS.values()))
FLIGHT_HEADER_NAMES = {field.name: header for header, field in _FLIGHT_FIELDS.items()}

# Columns that are known before departure.
SCHEDULE_COLUMNS = (
    "flight_year",
    "flight_month",
    "day_of_month",
    "day_of_week",
    "crs_dep_time",
    "crs_arr_time",
    "unique_carrier",
    "flight_num",
    "tail_num",
    "crs_elapsed_time",
    "origin",
    "dest",
    "distance",
)

FLIGHT_LINES = StructType(
    [
        _required_field("file_name", _TEXT),
        _required_field("line_no", _LONG),
        _required_field("line_text", _TEXT),
    ]
)

FLIGHT_REPORTS = StructType(
    [
        _required_field("report_id", _LONG),
        _required_field("reported_at", _TIME),
        _required_field("received_at", _TIME),
        *FLIGHTS,
    ]
)

FLIGHT_REQUESTS = StructType(
    [
        _required_field("request_id", _LONG),
        _required_field("requested_at", _TIME),
        _required_field("flight_id", _LONG),
        *(_nullable_field(name, FLIGHTS[name].dataType) for name in SCHEDULE_COLUMNS),
    ]
)

FLIGHT_SCORES = StructType(
    [
        _required_field("score_id", _LONG),
        _required_field("flight_id", _LONG),
        _required_field("model", _TEXT),
        _nullable_field("label", _INT),
        _nullable_field("score", _DOUBLE),
        _nullable_field("prediction", _INT),
        _required_field("scored_at", _TIME),
    ]
)

AIRPORT_TYPES = StructType(
    [_nullable_field("iata_code", _TEXT), _nullable_field("airport_type", _TEXT)]
)

ERROR_COSTS = StructType(
    [
        _required_field("scenario", _TEXT),
        _required_field("label", _INT),
        _required_field("prediction", _INT),
        _required_field("cost", _DOUBLE),
    ]
)

SCHEMAS_BY_TABLE = {
    "flights": FLIGHTS,
    "flight_lines": FLIGHT_LINES,
    "flight_reports": FLIGHT_REPORTS,
    "flight_requests": FLIGHT_REQUESTS,
    "flight_scores": FLIGHT_SCORES,
    "airport_types": AIRPORT_TYPES,
    "error_costs": ERROR_COSTS,
}
