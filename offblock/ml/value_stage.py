"""A pipeline stage that applies user-defined scalar Python functions to columns."""

from collections.abc import Callable, Sequence
from pkgutil import resolve_name
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, first, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import AtomicType, DataType, FractionalType

from offblock.ml.persistence import StagePersistenceMixin
from offblock.ml.stages import get_import_path
from offblock.operators.joins import Lookup
from offblock.shipping import register_pickle_by_value
from offblock.sources.workspace import materialize

_ARGUMENT, _RESULT = "_argument", "_result"


class ValueRule(NamedTuple):
    """Derives the ``output`` column, of DDL type ``result_type``, from each value of ``source``.

    A ``costly`` function is called once per distinct value in the table, rather than in each batch.
    """

    output: str
    source: str
    function: Callable[[Any], Any]
    result_type: str
    costly: bool = False


def map_distinct_values(
    func: Callable[[Any], Any], result_type: str, column: Column
) -> Column:
    """Apply ``func`` to each value of a column, with ``None`` for null in inputs and outputs.

    The function must be pure, because it is called once per distinct value in each Arrow batch.
    Only this column is sent to Python. Unlike a join with a table of all distinct values, this
    needs no second scan or shuffle at any cardinality, and it supports streaming DataFrames.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_values(values: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in values.to_pylist()], arrow_type)

    def apply(batch: pa.Array) -> pa.Array:
        if pa.types.is_nested(batch.type):
            return map_values(batch)
        encoded = batch.dictionary_encode(null_encoding="encode")
        return map_values(encoded.dictionary).take(encoded.indices)

    register_pickle_by_value(func)
    return arrow_udf(apply, spark_type)(column)


def apply_rule(df: DataFrame, rule: ValueRule) -> DataFrame:
    """Add or replace the rule's output column.

    For a costly rule, the results for all distinct values are eagerly materialized and joined back.
    Small results are broadcast; otherwise hot keys are salted. Streaming DataFrames and nested
    types cannot be joined this way and fall back to per-batch evaluation.
    """
    source_col = col(rule.source)
    [source_field] = df.select(source_col).schema
    if (
        not rule.costly
        or df.isStreaming
        or not isinstance(source_field.dataType, AtomicType)
    ):
        return df.withColumn(
            rule.output,
            map_distinct_values(rule.function, rule.result_type, source_col),
        )

    # A struct makes the join key null-safe. Casting to string keeps -0.0 distinct from 0.0.
    join_key = (
        source_col.cast("string")
        if isinstance(source_field.dataType, FractionalType)
        else source_col
    )
    keyed_df = df.withColumn(_ARGUMENT, struct(join_key.alias("value")))
    distinct_df = keyed_df.groupBy(_ARGUMENT).agg(first(source_col).alias("value"))
    # Repartition explicitly: Spark would coalesce small data into one task, however slow the UDF.
    repartitioned_df = distinct_df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    result_col = map_distinct_values(
        rule.function, rule.result_type, col("value")
    ).alias(_RESULT)
    lookup = Lookup.of(
        materialize(repartitioned_df.select(_ARGUMENT, result_col), "results"),
        _ARGUMENT,
    )
    return (
        lookup.attach(keyed_df)
        .withColumn(rule.output, col(_RESULT))
        .drop(_ARGUMENT, _RESULT)
    )


class ValueStage(Transformer, StagePersistenceMixin):
    """Applies value rules in order, so a rule can read the output of an earlier one.

    Functions are persisted by import path, not as code or as a table of results. They must be
    defined at the top level of a module that is also importable wherever the stage is loaded.
    """

    valueRules = Param(
        Params._dummy(), "valueRules", "output, source, function and type of each"
    )

    def __init__(self, rules: Sequence[ValueRule] = ()) -> None:
        super().__init__()
        serializable_rules = (
            rule._replace(function=get_import_path(rule.function)) for rule in rules
        )
        self._set(valueRules=[list(rule) for rule in serializable_rules])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for serialized_rule in self.getOrDefault(self.valueRules):
            rule = ValueRule(*serialized_rule)
            dataset = apply_rule(
                dataset, rule._replace(function=resolve_name(rule.function))
            )
        return dataset
