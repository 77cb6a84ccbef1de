"""Cell-level diffs between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from offblock.functions.conditions import any_of, first_matching_name


def diff_cells(
    before_df: DataFrame, after_df: DataFrame, key: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per changed cell, comparing the columns present in both versions.

    Each row has the unique ``key``, the ``keep_cols`` from ``before_df``, the ``column_name``, and
    the ``old_value`` and ``new_value`` as strings. ``change`` is ``filled``, ``emptied`` or
    ``altered``. A deleted row has all its values reported as emptied; inserted rows are ignored.

    Only changed rows are exploded into cells. Identically bucketed inputs are not shuffled.
    """
    compared_cols = [
        name for name in before_df.columns if name != key and name in after_df.columns
    ]
    old, new = col("_old"), col("_new")
    is_changed = {name: ~old[name].eqNullSafe(new[name]) for name in compared_cols}

    def build_cell_diff(name: str) -> Column:
        change_types = {"filled": old[name].isNull(), "emptied": new[name].isNull()}
        cell_diff = struct(
            lit(name).alias("column_name"),
            first_matching_name(change_types, "altered").alias("change"),
            old[name].cast("string").alias("old_value"),
            new[name].cast("string").alias("new_value"),
        )
        return when(is_changed[name], cell_diff)

    old_df = before_df.select(key, *keep_cols, struct("*").alias("_old"))
    # Both sides are wide, and a sort-merge join can spill to disk whereas a hash join cannot.
    new_df = after_df.select(key, struct("*").alias("_new")).hint("merge")
    changed_df = old_df.join(new_df, key, "left").filter(any_of(is_changed.values()))
    return changed_df.select(
        key,
        *keep_cols,
        inline(array_compact(array(*map(build_cell_diff, compared_cols))))
    )
