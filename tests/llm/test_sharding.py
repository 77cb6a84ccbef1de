"""Tests that shard assignment is balanced, stable under resharding, and needs no Python workers."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from offblock.llm.sharding import (
    repartition_by_shard,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import physical_plan


@pytest.mark.parametrize(("shards", "size"), [(1, 2), (7, 7), (10, 101), (64, 65_537)])
def test_slot_counts_per_shard_differ_by_at_most_one(shards, size):
    slot_counts = Counter(build_lookup_table(range(shards), size))
    assert len(slot_counts) == shards and slot_counts.total() == size
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_lookup_table_matches_round_robin_reference():
    shards, size = [2, 3, 11, 40], 101

    def build_preference_list(shard):
        hash_keys = (f"{prefix} {shard}".encode() for prefix in ("offset", "stride"))
        offset, stride = (
            int(hashlib.blake2b(key, digest_size=8).hexdigest(), 16)
            for key in hash_keys
        )
        return [
            (offset + rank * (stride % (size - 1) + 1)) % size for rank in range(size)
        ]

    expected = [None] * size
    for i in range(size):
        shard = shards[i % len(shards)]
        assert sorted(build_preference_list(shard)) == list(range(size))
        expected[
            next(
                slot for slot in build_preference_list(shard) if expected[slot] is None
            )
        ] = shard
    assert build_lookup_table(reversed(shards), size) == expected


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(3, 100), (3, 1), (0, 7), (8, 7), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), size)


def test_assigns_shards_by_broadcast_join_without_shuffle_or_python_workers(spark):
    documents = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )
    sharded_df = assign_shards(documents, range(10), table_size=1009)
    plan = physical_plan(sharded_df)
    assert "BroadcastHashJoin" in plan and plan.count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "RDD"))

    sharded_pdf = sharded_df.withColumn(
        "hash", xxhash64(col("doc_id").cast("string"))
    ).toPandas()
    lookup_table = build_lookup_table(range(10), 1009)
    assert sharded_pdf.shard.tolist() == [
        lookup_table[hash_value % 1009] for hash_value in sharded_pdf.hash
    ]
    assert sharded_pdf.shard.value_counts().between(1800, 2200).all()


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000]
    documents = make_documents_df(
        spark, [*enumerate(texts), *((None, text) for text in texts)] * 2
    )
    partitioned_df = repartition_by_shard(
        documents.withColumn("Shard", lit("old")), [3, 5, 8]
    )
    manifest = write_shards(partitioned_df, str(tmp_path / "shards")).toPandas()
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.columns == [*documents.columns, "shard"]
    rows = written_df.collect()
    assert Counter(row[:-1] for row in rows) == Counter(documents.collect())
    assert len(set(rows)) == 2 * len(texts)
    assert manifest.groupby("shard").rows.sum().to_dict() == Counter(
        row.shard for row in rows
    )


def test_empty_input_writes_no_files(spark, tmp_path):
    partitioned_df = repartition_by_shard(make_documents_df(spark, []), range(4))
    assert write_shards(partitioned_df, str(tmp_path / "shards")).isEmpty()
