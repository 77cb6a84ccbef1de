"""User-defined Python aggregations that scale to groups of any size.

``applyInPandas`` would send an entire group to one worker. This module counts duplicate values
first, then splits each group's distinct values into chunks of bounded size. Each chunk is
aggregated independently, and the partial states are merged with a tree reduction. Chunks carry
their offset within the group, so rank statistics such as a median or top-decile share are exact.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from offblock.functions.conditions import count_nulls
from offblock.operators.joins import Lookup
from offblock.operators.ordered import scan_in_order
from offblock.shipping import register_pickle_by_value
from offblock.sources.workspace import checkpoint

VALUES_PER_CHUNK = 16_384
STATES_PER_MERGE = 64


@dataclass(frozen=True)
class ValueChunk:
    """A contiguous, ascending range of a group's distinct ``values`` and their ``counts``.

    ``below`` and ``above`` count the group's values, including duplicates, that sort before and
    after this chunk. ``known`` holds the group's results from earlier aggregators. For
    multi-column input, ``values`` is a record array with one field per column.
    """

    values: np.ndarray
    counts: np.ndarray
    below: int
    above: int
    known: Mapping[str, Any]


@dataclass(frozen=True)
class GroupAggregator:
    """A three-phase Python aggregation whose output schema is the DDL string ``columns``.

    ``partial`` reduces a chunk to a small, picklable state. ``merge`` combines the states of two
    adjacent value ranges, with the lower range first. ``finish`` converts the group's final state
    into one value per output column.
    """

    partial: Callable[[ValueChunk], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Sequence]
    columns: str


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    value_cols: str | Sequence[str],
    aggregators: Sequence[GroupAggregator],
    values_per_piece: int = VALUES_PER_CHUNK,
    states_per_merge: int = STATES_PER_MERGE,
) -> DataFrame:
    """Apply the aggregators to each group's values and return one row per group.

    Null is a valid grouping key. Null values are ignored, and an all-null group produces one empty
    chunk. Chunk boundaries and merge order depend only on the values, so even floating-point sums
    are deterministic regardless of row order and partitioning. The input is scanned once.

    If ``value_cols`` is a list, each value is a record of those columns, as needed for a regression
    or weighted quantile. Records sort lexicographically, and those containing a null are ignored.
    """
    if values_per_piece < 1 or states_per_merge < 2:
        raise ValueError("A piece needs a value, and a merge two states")
    chunks = checkpoint(
        _split_into_chunks(
            rows, keys, _build_value_struct(value_cols), values_per_piece
        )
    )
    max_chunk_id = chunks.agg(F.max("piece")).first()[0] or 0
    results = None
    for aggregator in aggregators:
        input_chunks = (
            chunks if results is None else Lookup.of(results, "group").attach(chunks)
        )
        states = _compute_partial_states(input_chunks, aggregator)
        aggregated = _merge_and_finalize(
            states, aggregator, max_chunk_id, states_per_merge
        )
        if results is not None:
            joined = results.toDF("group", "earlier").join(aggregated, "group")
            aggregated = joined.select(
                "group", struct("earlier.*", "known.*").alias("known")
            )
        results = checkpoint(aggregated)
    return results.select("group.*", "known.*")


def _build_value_struct(value_cols: str | Sequence[str]) -> Column:
    if isinstance(value_cols, str):
        return col(value_cols)
    return when(count_nulls(value_cols) == 0, struct(*value_cols))


def _to_numpy(values: pa.Array) -> np.ndarray:
    if not pa.types.is_struct(values.type):
        return values.to_numpy(zero_copy_only=False)
    names = [field.name for field in values.type]
    return np.rec.fromarrays(
        [_to_numpy(field) for field in values.flatten()], names=names
    )


def _split_into_chunks(
    rows: DataFrame, keys: Sequence[str], value: Column, chunk_size: int
) -> DataFrame:
    is_not_null = col("value").isNotNull()
    counts = rows.groupBy(*keys, value.alias("_value")).agg(count(value).alias("_rows"))
    values = counts.select(struct(*keys), "_value", "_rows").toDF(
        "group", "value", "count"
    )
    flagged = values.withColumn("distinct", is_not_null.cast("long"))
    ranked = scan_in_order(flagged, ["group"], ["value"], running=["count", "distinct"])
    chunk_id = expr(f"greatest(running_distinct - 1, 0) DIV {chunk_size}").alias(
        "piece"
    )
    entries = sort_array(collect_list(when(is_not_null, struct("value", "count"))))
    return ranked.groupBy("group", chunk_id).agg(
        entries["value"].alias("values"),
        entries["count"].alias("counts"),
        F.min(col("running_count") - col("count")).alias("below"),
        F.min(col("total_count") - col("running_count")).alias("above"),
    )


def _compute_partial_states(
    chunks: DataFrame, aggregator: GroupAggregator
) -> DataFrame:
    partial = aggregator.partial

    def aggregate_chunk(batch: pa.RecordBatch, idx: int) -> bytes:
        values, counts = (
            _to_numpy(batch[name][idx].values) for name in ("values", "counts")
        )
        below, above = (batch[name][idx].as_py() for name in ("below", "above"))
        prior_results = (
            batch["known"][idx].as_py() if "known" in batch.column_names else {}
        )
        return cloudpickle.dumps(
            partial(ValueChunk(values, counts, below, above, prior_results))
        )

    register_pickle_by_value(
        ValueChunk, aggregator.partial, aggregator.merge, aggregator.finish
    )
    return _map_rows(chunks, aggregate_chunk, "state binary")


def _merge_and_finalize(
    states: DataFrame, aggregator: GroupAggregator, max_chunk_id: int, fan_in: int
) -> DataFrame:
    """Tree-reduce the partial states and return each group's results in the ``known`` struct."""
    merge = aggregator.merge
    finish = aggregator.finish

    def merge_states(batch: pa.RecordBatch, idx: int) -> object:
        return reduce(merge, map(pickle.loads, batch["states"][idx].as_py()))

    def collect_adjacent_states(level_df: DataFrame) -> DataFrame:
        sorted_states = sort_array(collect_list(struct("piece", "state")))["state"]
        grouped = level_df.groupBy("group", expr(f"piece DIV {fan_in}").alias("merge"))
        return grouped.agg(sorted_states).toDF("group", "piece", "states")

    def merge_and_serialize(batch: pa.RecordBatch, idx: int) -> bytes:
        return cloudpickle.dumps(merge_states(batch, idx))

    def finalize(batch: pa.RecordBatch, idx: int) -> tuple:
        return tuple(finish(merge_states(batch, idx)))

    while max_chunk_id := max_chunk_id // fan_in:
        states = _map_rows(
            collect_adjacent_states(states), merge_and_serialize, "state binary"
        )
    result_ddl = f"known struct<{aggregator.columns}>"
    return _map_rows(collect_adjacent_states(states), finalize, result_ddl).drop(
        "piece"
    )


def _map_rows(
    rows: DataFrame, func: Callable[[pa.RecordBatch, int], object], result_ddl: str
) -> DataFrame:
    """Apply ``func`` to each row and return ``group``, ``piece`` and the result column."""
    [field] = StructType.fromDDL(result_ddl)
    name = field.name
    arrow_type = to_arrow_type(field.dataType)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(
                [func(batch, idx) for idx in range(len(batch))], arrow_type
            )
            yield batch.select(["group", "piece"]).append_column(name, results)

    return rows.mapInArrow(
        map_batches, rows.select("group", "piece").schema.toNullable().add(field)
    )
