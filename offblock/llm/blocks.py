"""A corpus stored as blocks of dictionary-encoded words, for operators that do per-word lookups.

Each block deduplicates its lookup requests. This limits skew: even the most frequent word or
passage in the corpus sends at most one entry per block to the task that handles it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from offblock.llm.arrays import to_list_array
from offblock.llm.parcels import (
    PARCEL_SCHEMA,
    Columns,
    ShuffleRoute,
    argsort_by_address,
    unpack_parcels,
    pack_columns,
    unpack_columns,
)
from offblock.llm.tables import store
from offblock.llm.words import NON_BLANK, Words, slice_by_bytes


@dataclass(frozen=True)
class BlockSizing:
    """Limits on how much data a task holds at once. They do not affect results."""

    block_bytes: int = 6 * 1024 * 1024
    part_entries: int = 1_000_000
    fan_out: int = 384
    groups_per_task: int = 2

    def parts(self, n_entries: int) -> int:
        """Return the number of partitions needed for ``n_entries`` entries."""
        return max(1, math.ceil(n_entries / self.part_entries))

    def in_groups(self, df: DataFrame, key: str, n_groups: int) -> GroupedData:
        """Group by ``key`` with a few groups per task, for any group count or session config."""
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            1, min(n_groups, 2 * cores), math.ceil(n_groups / self.groups_per_task)
        )
        return df.repartition(n_tasks, key).groupBy(key)


class BlockEntries(NamedTuple):
    """A block's distinct entries, their target partitions, and the entry index of each position.

    ``kept`` holds intermediate arrays that are not shuffled and are appended after the responses.
    """

    parts: np.ndarray
    columns: Columns
    of_position: np.ndarray
    kept: tuple[np.ndarray, ...] = ()


@dataclass(frozen=True)
class Blocks:
    """A materialised table of ``block`` ids, document ``labels`` and each packed ``body``."""

    rows: DataFrame
    count: int
    words: int
    distinct_words: int
    sizing: BlockSizing

    @classmethod
    def of(
        cls, documents: DataFrame, label: Column, sizing: BlockSizing, scratch_dir: str
    ) -> "Blocks":
        """Tokenise each ``text`` on whitespace and encode it into blocks, without a shuffle.

        A body has three columns: the word count of each document, the block's vocabulary
        (fingerprints of its distinct words), and the vocabulary index of each word.
        """
        labelled = documents.select(label.alias("label"), "text")

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slice_by_bytes(batch["text"], sizing.block_bytes):
                    yield _encode_block(batch[row_slice])

        schema = f"labels array<{labelled.dtypes[0][1]}>, body binary, words long, different long"
        packed = labelled.mapInArrow(encode_blocks, schema)
        rows = store(
            packed.withColumn("block", monotonically_increasing_id()), scratch_dir
        )
        totals = rows.agg(F.count("*"), F.sum("words"), F.sum("different")).first()
        return cls(rows, *(total or 0 for total in totals), sizing)

    def joined_by(self, other: "Blocks") -> "Blocks":
        """Return the union with ``other``, renumbering the blocks to keep their ids unique."""
        even_blocks = self.rows.withColumn("block", 2 * col("block"))
        rows = even_blocks.unionByName(
            other.rows.withColumn("block", 2 * col("block") + 1)
        )
        n_words = self.words + other.words
        n_distinct = self.distinct_words + other.distinct_words
        return Blocks(rows, self.count + other.count, n_words, n_distinct, self.sizing)

    def gather(
        self,
        n_partitions: int,
        map_fn: Callable[[int, Columns], tuple[np.ndarray, Columns]],
        reduce_fn: Callable[[int, Iterator[Columns]], Iterator[pa.RecordBatch]],
        schema: str,
        batch_size: float = math.inf,
    ) -> DataFrame:
        """Shuffle the entries that ``map_fn`` emits for each block to their target partitions.

        ``reduce_fn`` runs on every partition, even if empty, and receives its entries in tables of
        about ``batch_size`` rows.
        """
        route = ShuffleRoute(self.count, n_partitions, self.sizing.fan_out)

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, body in zip(
                    batch["block"].to_pylist(), batch["body"], strict=True
                ):
                    yield route.send(
                        block_id, *map_fn(block_id, unpack_columns(body.as_py()))
                    )

        def reduce_partition(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from reduce_fn(key[0].as_py(), unpack_parcels(batches, batch_size))

        mapped = self.rows.select("block", "body").mapInArrow(map_blocks, PARCEL_SCHEMA)
        all_partitions = self.rows.sparkSession.range(
            n_partitions, numPartitions=1
        ).toDF("address")
        parcels = route.relay(mapped).unionByName(
            all_partitions, allowMissingColumns=True
        )
        return self.sizing.in_groups(parcels, "address", n_partitions).applyInArrow(
            reduce_partition, schema
        )

    def consult(
        self,
        n_partitions: int,
        request_fn: Callable[[Columns], BlockEntries],
        lookup_fn: Callable[[int, Columns], Columns],
        finalise_fn: Callable[[pa.Array, Columns, Columns], pa.Table],
        schema: str,
        scratch_dir: str,
        batch_size: float = math.inf,
    ) -> DataFrame:
        """Run a partitioned lookup and join the responses back to each block.

        ``request_fn`` builds the requests for each body. Each partition resolves them with
        ``lookup_fn``, about ``batch_size`` at a time. ``finalise_fn`` then receives a block's
        labels, body and per-position responses (an empty column list if it made no requests).
        """
        response_route = ShuffleRoute(n_partitions, self.count, self.sizing.fan_out)

        def tag_requests(block_id: int, body: Columns) -> tuple[np.ndarray, Columns]:
            requests = request_fn(body)
            return requests.parts, [
                np.full(len(requests.parts), block_id),
                _assign_request_ids(requests),
                *requests.columns,
            ]

        def serve_requests(
            partition_id: int, tables: Iterator[Columns]
        ) -> Iterator[pa.RecordBatch]:
            for block_ids, request_ids, *request_columns in tables:
                yield response_route.send(
                    partition_id,
                    block_ids,
                    [request_ids, *lookup_fn(partition_id, request_columns)],
                )

        def join_responses(block: pa.Table, parcels: pa.Table) -> pa.Table:
            body = unpack_columns(block["body"][0].as_py())
            tables = unpack_parcels(parcels.to_batches())
            aligned = next(
                (_align_responses(request_fn(body), *table) for table in tables), []
            )
            pa.default_memory_pool().release_unused()
            return finalise_fn(block["labels"][0].values, body, aligned)

        response_parcels = self.gather(
            n_partitions, tag_requests, serve_requests, PARCEL_SCHEMA, batch_size
        )
        responses = store(response_route.relay(response_parcels), scratch_dir)
        responses_by_block = self.sizing.in_groups(responses, "address", self.count)
        cogrouped = self.sizing.in_groups(self.rows, "block", self.count).cogroup(
            responses_by_block
        )
        return cogrouped.applyInArrow(join_responses, schema)


def _align_responses(
    requests: BlockEntries, request_ids: np.ndarray, *responses: np.ndarray
) -> Columns:
    row_by_request_id = np.empty_like(request_ids)
    row_by_request_id[request_ids] = np.arange(len(request_ids))
    row_indices = row_by_request_id[_assign_request_ids(requests)][requests.of_position]
    return [*(column[row_indices] for column in responses), *requests.kept]


def _assign_request_ids(requests: BlockEntries) -> np.ndarray:
    """Assign request ids that are consecutive within each parcel, so they compress well."""
    request_ids = np.empty(len(requests.parts), np.int64)
    request_ids[argsort_by_address(requests.parts)] = np.arange(len(request_ids))
    return request_ids


def _encode_block(documents: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(documents["text"], NON_BLANK)
    encoded = pa.array(words.fingerprints()).dictionary_encode()
    tokens = encoded.indices.to_numpy()
    # Give frequent words the smallest ids for better compression.
    by_frequency = np.argsort(-np.bincount(tokens))
    vocabulary = encoded.dictionary.to_numpy()[by_frequency]
    return pa.record_batch(
        {
            "labels": to_list_array(documents["label"], [len(documents)]),
            "body": [
                pack_columns(
                    [words.per_text, vocabulary, np.argsort(by_frequency)[tokens]]
                )
            ],
            "words": [len(words)],
            "different": [len(vocabulary)],
        }
    )
