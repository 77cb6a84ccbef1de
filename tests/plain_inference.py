"""Pure-Python reference for CSV loading with schema inference, used to verify the Spark version."""

import csv
import math
import re
from collections import Counter
from typing import NamedTuple

from tests.plain_intake import Files

TYPES = [None, "bigint", "double", "string"]


class LoadResult(NamedTuple):
    types: list[tuple]
    rejected: list[tuple]
    loaded: list[tuple]


def reference_load(files: Files) -> LoadResult:
    """Return the type report, rejected lines, and (file, line number, fields) per loaded line."""
    columns, rejected, loaded = [], [], []
    for file_name, (header, *lines) in sorted(
        item for item in files.items() if item[1]
    ):
        column_names, rows = next(csv.reader([header])) or [""], []
        for line_no, line in enumerate(lines, 2):
            if line in ("", header):
                continue
            # The sentinel line is merged into the first record only if a quote is unclosed.
            fields, *remaining = csv.reader([line, "next"])
            if remaining and len(fields) == len(column_names):
                rows.append(fields)
                loaded.append((file_name, line_no, dict(zip(column_names, fields))))
            else:
                reason = "field_count" if remaining else "unclosed_quote"
                rejected.append((file_name, line_no, line, reason))
        for position, column_name in enumerate(column_names):
            type_counts = Counter(
                _infer_type_index(fields[position]) for fields in rows
            )
            columns.append(
                (
                    file_name,
                    position,
                    column_name or f"Unnamed: {position}",
                    type_counts,
                )
            )

    def get_widest_type(counters: list[Counter]) -> str | None:
        return TYPES[
            max(
                (type_index for type_counts in counters for type_index in type_counts),
                default=0,
            )
        ]

    types = []
    for file_name, position, column_name, type_counts in columns:
        same_name_counts = [
            other_counts
            for _, _, other_name, other_counts in columns
            if other_name == column_name
        ]
        counts = (type_counts[type_index] for type_index in range(len(TYPES)))
        types.append(
            (
                file_name,
                position,
                column_name,
                *counts,
                get_widest_type([type_counts]),
                get_widest_type(same_name_counts),
            )
        )
    return LoadResult(types, rejected, loaded)


def _infer_type_index(field: str) -> int:
    if field in ("", "NA", "NaN"):
        return 0
    if re.fullmatch("[+-]?[0-9]+", field) and -(2**63) <= int(field) < 2**63:
        return 1
    try:
        return (
            2
            if set(field) <= set("0123456789.eE+-") and math.isfinite(float(field))
            else 3
        )
    except ValueError:
        return 3
