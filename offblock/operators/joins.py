"""Skew-tolerant joins against lookup tables of unknown size."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_BYTES_CONF = "spark.offblock.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_SHARE = 0.002

_SALT_COL = "_salt"
_WORD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key, and its estimated size.

    Small tables are broadcast. Larger ones use a salted shuffle join that spreads the rows of
    each hot key across all partitions.
    """

    table: DataFrame
    keys: Sequence[str]
    size_in_bytes: int

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> "Lookup":
        """Create a lookup, scanning the table once to estimate its size."""
        return cls(table, keys, table.agg(_estimate_table_bytes(table)).first()[0] or 0)

    @classmethod
    def each_of(
        cls, table: DataFrame, name_column: str, names: Iterable[str], *keys: str
    ) -> dict[str, "Lookup"]:
        """Split a table into one lookup per name, estimating all sizes in a single scan."""
        name_expr = col(name_column)
        names = list(names)
        grouped = table.filter(name_expr.isin(names)).groupBy(name_expr)
        sizes = dict(
            grouped.agg(_estimate_table_bytes(table.drop(name_column))).collect()
        )
        return {
            name: cls(
                table.filter(name_expr == name).drop(name_column),
                keys,
                sizes.get(name, 0),
            )
            for name in names
        }

    def renamed(self, **new_names: str) -> "Lookup":
        """Return a copy with renamed columns and join keys, for reuse in another role."""
        keys = [new_names.get(key, key) for key in self.keys]
        return Lookup(
            self.table.withColumnsRenamed(new_names), keys, self.size_in_bytes
        )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup to ``df`` with a ``left``, ``inner``, ``left_semi`` or ``left_anti`` join.

        Null keys never match.
        """
        threshold = df.sparkSession.conf.get(
            BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)
        )
        if self.size_in_bytes <= int(threshold):
            return df.join(broadcast(self.table), list(self.keys), how)
        return _salted_join(df, self.table, self.keys, how)


def _estimate_table_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression estimating the table's uncompressed in-memory size."""
    return F.sum(_estimate_value_bytes(struct(*table.columns), table.schema))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0),
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        payload_bytes = key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    else:
        return lit(_WORD_BYTES)
    return _WORD_BYTES + coalesce(payload_bytes, lit(0))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that replicates each hot key's lookup row once per salt value.

    The frequent-items sketch returns at most ``1 / HOT_KEY_SHARE`` keys, including every key above
    that frequency. The salt is derived from the input partition ID, which is stable across retries
    and also spreads out duplicate rows.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*keys)
    hot_keys = df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE)
    is_hot = key_hash.isin(hot_keys.first()[0])

    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    # Align the join key types, since equal values of different types hash differently.
    dtypes = dict(df.dtypes)
    aligned = lookup_df.withColumns({key: col(key).cast(dtypes[key]) for key in keys})
    replicated = aligned.withColumn(_SALT_COL, explode(all_salts))
    return (
        df.withColumn(_SALT_COL, salt)
        .join(replicated, [*keys, _SALT_COL], how)
        .drop(_SALT_COL)
    )
