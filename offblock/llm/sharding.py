"""Balanced, stable sharding using Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table. Shards claim
their next preferred free slot in round-robin order, so slot counts differ by at most one. A shard's
order is independent of the others, so adding or removing one moves few rows between other shards
(Eisenbud et al., "Maglev", 2016). Rows are assigned using only built-in DataFrame functions.
"""

import hashlib
import math
from collections.abc import Iterable
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    split,
    struct,
    xxhash64,
)

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2_000_003


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot. With 100 slots per shard, the imbalance is at most 1%."""
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or not all(
        size % n for n in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"The table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 1 <= len(shards) <= size:
        raise ValueError("There must be at least one shard, and a slot for each")
    next_slot = {shard: _shard_hash("offset", shard) % size for shard in shards}
    stride = {shard: _shard_hash("stride", shard) % (size - 1) + 1 for shard in shards}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shards), size):
        while next_slot[shard] in slot_to_shard:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % size
        slot_to_shard[next_slot[shard]] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def _shard_hash(salt: str, shard: int) -> int:
    return int.from_bytes(
        hashlib.blake2b(f"{salt} {shard}".encode(), digest_size=8).digest()
    )


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: Column | None = None,
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a ``shard`` column by hashing ``key``, without a shuffle.

    The key defaults to ``doc_id``, falling back to ``text`` for null ids, so duplicate texts with
    different ids are distributed independently. Rows with equal keys share a shard, as do rows with
    a null key. Long texts get no special handling, and empty input gives empty output. An existing
    ``shard`` column is replaced. The broadcast lookup table has ``table_size`` rows.
    """
    if key is None:
        key = coalesce(col("doc_id").cast("string"), "text")
    slot_to_shard = split(
        lit(",".join(map(str, build_lookup_table(shards, table_size)))), ","
    )
    slots = df.sparkSession.range(1, numPartitions=1).select(posexplode(slot_to_shard))
    lookup_df = slots.select(
        col("pos").alias("slot"), col("col").cast("int").alias("shard")
    )
    slot = pmod(xxhash64(key), lit(table_size)).alias("slot")
    joined = df.select(struct("*").alias("row"), slot).join(
        broadcast(lookup_df), "slot"
    )
    row_with_shard = col("row").withField("shard", col("shard"))
    return joined.select(row_with_shard.alias("row")).select("row.*")


def repartition_by_shard(
    df: DataFrame,
    shards: Iterable[int],
    key: Column | None = None,
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Apply ``assign_shards`` and repartition by shard. Large shards span several partitions."""
    return assign_shards(df, shards, key, table_size).hint("rebalance", "shard")


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write sharded rows to a new directory, partitioned by shard, and return a file manifest.

    The manifest has columns ``shard``, ``file`` and ``rows``. Empty shards produce no files.
    """
    sharded_df.write.partitionBy("shard").parquet(output_dir)
    written = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
    files = written.select(
        "shard", written.metadataColumn("_metadata")["file_name"].alias("file")
    )
    return files.groupBy("shard", "file").agg(count("*").alias("rows"))
