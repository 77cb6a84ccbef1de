"""Pure-Python reference for raw flight file validation, used to verify the Spark version."""

import csv
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import NamedTuple

from pyspark.sql.types import DataType

from offblock.sources.schemas import FLIGHT_HEADER_NAMES, FLIGHTS
from tests.support import read_pandas_table

Files = Mapping[str, Sequence[str]]


class ValidationResult(NamedTuple):
    file_name: str
    line_no: int
    line_text: str
    outcome: str
    flight: dict | None


def read_sample_files(data_dir: str) -> Files:
    """Return the lines of each file in the ``flight_lines`` table."""
    lines = read_pandas_table(data_dir, "flight_lines").sort_values("line_no")
    return {
        name: group.line_text.tolist() for name, group in lines.groupby("file_name")
    }


def write_files(output_dir: Path, files: Files) -> str:
    """Write the files under the output directory and return its path."""
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def validate_lines(files: Files) -> Iterator[ValidationResult]:
    """Yield a validation result for every line after each file's header."""
    seen_ids = set()
    for name, (header, *lines) in sorted(files.items()):
        for line_no, line in enumerate(lines, 2):
            outcome, flight = _read(next(csv.reader([header])), line)
            if flight and flight["flight_id"] in seen_ids:
                outcome, flight = "repeated_id", None
            elif flight:
                seen_ids.add(flight["flight_id"])
            yield ValidationResult(name, line_no, line, outcome, flight)


def _read(header: list[str], line: str) -> tuple[str, dict | None]:
    if not line:
        return "empty_lines", None
    fields = next(csv.reader([line]))
    if len(fields) != len(header):
        return "field_count", None
    raw_values = dict(zip(header, fields))
    try:
        flight = {
            field.name: _parse_value(
                raw_values.get(FLIGHT_HEADER_NAMES[field.name]), field.dataType
            )
            for field in FLIGHTS
        }
    except ValueError:
        return "bad_number", None
    if any(flight[field.name] is None for field in FLIGHTS if not field.nullable):
        return "missing_value", None
    return ("accepted", flight) if _is_valid_flight(flight) else ("bad_value", None)


def _parse_value(text: str | None, data_type: DataType) -> object:
    type_name = data_type.typeName()
    if text in (None, "", "NA", "NaN"):
        return None
    if type_name == "string":
        return text
    if (
        type_name == "double"
        and re.fullmatch(r"[0-9.eE+-]+", text)
        and math.isfinite(float(text))
    ):
        return float(text)
    limit = {"integer": 2**31, "long": 2**63, "double": 0}[type_name]
    if re.fullmatch(r"[+-]?[0-9]+", text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)


def _is_valid_flight(flight: dict) -> bool:
    try:
        date(flight["flight_year"], flight["flight_month"], flight["day_of_month"])
    except ValueError:
        return False
    times = (flight["crs_dep_time"], flight["crs_arr_time"])
    has_valid_times = all(0 <= time <= 2400 and time % 100 < 60 for time in times)
    return (
        has_valid_times and 1 <= flight["day_of_week"] <= 7 and flight["distance"] >= 1
    )
