"""Schema inference and loading for CSV files without a declared schema.

Spark's built-in inference applies one file's header to all files, matches columns by position, and
does not report why a column was inferred as a string. This module assigns each value the narrowest
type in ``SPARK_TYPES_BY_KIND`` that can represent it. Merging two types yields the wider one, so
results can be merged across tasks, files and the whole table in any order.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    isnull,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from offblock.functions.conditions import first_matching_name
from offblock.functions.csv_fields import (
    has_open_quote,
    split_fields,
    without_null_tokens,
)
from offblock.operators.checks import InputValidationError
from offblock.operators.joins import Lookup
from offblock.sources.tables import create_local_dataframe
from offblock.sources.workspace import checkpoint

# Spark SQL type for each kind of value, ordered from narrowest to widest.
SPARK_TYPES_BY_KIND = {
    "null": None,
    "integer": "bigint",
    "decimal": "double",
    "text": "string",
}

# A headerless file turns every value in its first line into a column. This limit fails such loads.
MAX_COLUMNS = 4096

# A column with at most this fraction of text values is usually numeric with a few bad records.
MAX_TYPE_MISMATCH_RATIO = 0.01

_TEXT_TYPE_INDEX = list(SPARK_TYPES_BY_KIND).index("text")
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_LINEAGE_COLUMNS = {"file_name": "_file_name", "line_no": "_line_no"}


def infer_type_index(field: Column) -> Column:
    """Return the index of the field's narrowest type in ``SPARK_TYPES_BY_KIND``, without trimming."""
    is_integer = field.rlike(_INTEGER_PATTERN) & field.try_cast("bigint").isNotNull()
    is_decimal = field.rlike(_DECIMAL_PATTERN) & (
        F.abs(field.try_cast("double")) < math.inf
    )
    is_null = without_null_tokens(field).isNull()
    return when(is_null, 0).when(is_integer, 1).when(is_decimal, 2).otherwise(3)


@dataclass(frozen=True)
class UndeclaredFiles:
    """CSV files without a declared schema: their ``headers`` and parsed ``data`` lines."""

    headers: DataFrame
    data: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "UndeclaredFiles":
        """Parse numbered lines, skipping empty lines and repeats of the file's header."""
        line_text = col("line_text")
        header_lines = lines.filter(col("line_no") == 1)
        headers = checkpoint(
            header_lines.select("file_name", line_text.alias("header"))
        )
        headers_with_width = headers.withColumn(
            "width", size(split_fields(col("header")))
        )
        joined_df = Lookup.of(headers_with_width, "file_name").attach(lines, "inner")
        parsed_df = joined_df.filter(
            (line_text != "") & (line_text != col("header"))
        ).select(
            # Using a generator keeps a filter on the fields from splitting the line a second time.
            "*",
            explode(array(split_fields(line_text))).alias("fields"),
        )
        reject_conditions = {
            "unclosed_quote": has_open_quote(line_text),
            "field_count": size("fields") != col("width"),
        }
        reject_reason = first_matching_name(reject_conditions).alias("fault")
        return cls(headers, parsed_df.select(*lines.columns, "fields", reject_reason))

    def rejected(self) -> DataFrame:
        """Return the lines that cannot be loaded, with the rejection ``reason``."""
        reason = col("fault").alias("reason")
        return self.data.filter("fault IS NOT NULL").select(
            *_LINEAGE_COLUMNS, "line_text", reason
        )

    def infer_types(self) -> DataFrame:
        """Infer column types from all valid lines, returning one row per file and ``position``.

        Each row has the ``column_name``, the value count per kind, the ``file_type`` inferred for
        that file, and the ``table_type`` merged across all columns with that name. A type is null
        if all values are null. An empty column name becomes ``Unnamed: <position>``.
        """
        exploded_fields = posexplode("fields").alias("position", "field")
        values_df = self._loaded().select("file_name", exploded_fields)
        type_index = infer_type_index(col("field")).alias("kind")
        counts_df = values_df.groupBy("file_name", "position", type_index).count()

        exploded_header = posexplode(split_fields(col("header"))).alias(
            "position", "name"
        )
        column_name = coalesce(
            nullif("name", lit("")), concat(lit("Unnamed: "), "position")
        )
        count_exprs = (
            F.sum(when(col("kind") == index, col("count")).otherwise(0)).alias(
                f"{kind}_values"
            )
            for index, kind in enumerate(SPARK_TYPES_BY_KIND)
        )
        file_types = checkpoint(
            self.headers.select("file_name", exploded_header)
            .withColumn("name", column_name)
            .unionByName(counts_df, allowMissingColumns=True)
            .groupBy("file_name", "position")
            .agg(
                F.max("name").alias("column_name"),
                *count_exprs,
                F.max("kind").alias("file_type"),
            )
        )

        table_types = file_types.groupBy("column_name").agg(
            F.max("file_type").alias("table_type")
        )
        merged_df = Lookup.of(table_types, "column_name").attach(file_types)
        type_names = lit(list(SPARK_TYPES_BY_KIND.values()))
        type_name_exprs = {
            name: get(type_names, name) for name in ("file_type", "table_type")
        }
        return merged_df.withColumns(type_name_exprs).select(
            *file_types.columns, "table_type"
        )

    def strays(
        self, types_df: DataFrame, tolerance: float = MAX_TYPE_MISMATCH_RATIO
    ) -> DataFrame:
        """Return each text ``value`` in a numeric column, with its file, line, position and column.

        A column is considered numeric if the fraction of text among its non-null values, across
        all files, is at most ``tolerance``. ``types_df`` is the result of ``infer_types``.
        """
        mismatches_df = self._with_strays(types_df, tolerance)
        return mismatches_df.select(*_LINEAGE_COLUMNS, inline("strays"))

    def without_strays(
        self, types_df: DataFrame, tolerance: float = MAX_TYPE_MISMATCH_RATIO
    ) -> "UndeclaredFiles":
        """Return a copy in which lines with type mismatches are rejected as ``stray_text``.

        Rerunning inference on the result gives the affected columns a numeric type.
        """
        reject_reason = coalesce("fault", when(size("strays") > 0, "stray_text"))
        flagged_df = self._with_strays(types_df, tolerance).withColumn(
            "fault", reject_reason
        )
        return replace(self, data=flagged_df.select(*self.data.columns))

    def table(self, types_df: DataFrame, max_columns: int = MAX_COLUMNS) -> DataFrame:
        """Return valid lines cast to the types from ``infer_types``, with file and line number.

        Columns are matched by name and ordered by first occurrence. A column missing from a file
        is null for its rows, and an all-null column is typed as string. A name that is duplicated
        within a header, or differs from an earlier one only in case, gets a suffix: ``.1``,
        ``.2`` and so on.
        """
        name_window = Window.partitionBy("file_name", "column_name").orderBy("position")
        column_key = ["column_name", "repeat"]
        numbered_df = types_df.withColumn("repeat", row_number().over(name_window))
        first_occurrence = F.min(struct("file_name", "position")).alias("introduced")
        distinct_columns = numbered_df.groupBy(*column_key, "table_type").agg(
            first_occurrence
        )
        columns = distinct_columns.orderBy("introduced").take(max_columns + 1)
        if len(columns) > max_columns:
            raise InputValidationError(
                f"The headers name more than {max_columns} different columns"
            )

        slot_rows = (
            (column.column_name, column.repeat, slot)
            for slot, column in enumerate(columns)
        )
        slots_df = create_local_dataframe(
            types_df.sparkSession, slot_rows, "column_name string, repeat int, slot int"
        )
        position_by_slot = map_from_entries(collect_list(struct("slot", "position")))
        positions = transform(
            sequence(lit(0), lit(len(columns))), lambda slot: position_by_slot[slot]
        )
        file_layouts = numbered_df.join(broadcast(slots_df), column_key).groupBy(
            "file_name"
        )
        file_layouts = checkpoint(file_layouts.agg(positions.alias("positions")))

        joined_df = Lookup.of(file_layouts, "file_name").attach(self._loaded())
        aligned_values = transform(
            "positions", lambda pos: without_null_tokens(get("fields", pos))
        )
        cast_exprs = (
            f"CAST(texts[{slot}] AS {column.table_type or 'string'})"
            for slot, column in enumerate(columns)
        )
        names = _deduplicate_column_names(
            [*_LINEAGE_COLUMNS.values(), *(column.column_name for column in columns)]
        )
        return (
            joined_df.withColumn("texts", aligned_values)
            .selectExpr(*_LINEAGE_COLUMNS, *cast_exprs)
            .toDF(*names)
        )

    def _with_strays(self, types_df: DataFrame, tolerance: float) -> DataFrame:
        """Add each line's type mismatches as ``strays``.

        The value counts identify which positions to check in each file, so lines are not regrouped.
        """
        if not 0 <= tolerance < 1:
            raise InputValidationError(
                f"The tolerance is a share from 0 to below 1, not {tolerance}"
            )
        text_count = F.sum("text_values")
        non_null_count = text_count + F.sum("integer_values") + F.sum("decimal_values")
        text_ratios = types_df.groupBy("column_name").agg(
            try_divide(text_count, non_null_count).alias("share")
        )
        numeric_columns = Lookup.of(
            text_ratios.filter(col("share") <= tolerance), "column_name"
        )
        mixed_by_file = numeric_columns.attach(
            types_df.filter("text_values > 0"), "left_semi"
        ).groupBy("file_name")
        candidates = collect_list(struct("position", "column_name")).alias("suspects")
        joined_df = Lookup.of(
            checkpoint(mixed_by_file.agg(candidates)), "file_name"
        ).attach(self.data)
        cells = transform(
            "suspects",
            lambda column: column.withField("value", get("fields", column["position"])),
        )
        mismatches = F.filter(
            cells, lambda cell: infer_type_index(cell["value"]) == _TEXT_TYPE_INDEX
        )
        return joined_df.withColumn("strays", when(isnull("fault"), mismatches))

    def _loaded(self) -> DataFrame:
        return self.data.filter("fault IS NULL")


def _deduplicate_column_names(names: Iterable[str]) -> Iterator[str]:
    seen = set()
    for name in names:
        candidates = (f"{name}.{suffix}" if suffix else name for suffix in count())
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen.add(unique_name.lower())
        yield unique_name
