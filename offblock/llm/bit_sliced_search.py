"""Exact top-k inner-product search on a bit-sliced index.

Each index block stores one bitmap per bit of each quantised dimension, with one position per row.
Bitwise adders (AND, OR, XOR) combine them into the bit slices of all rows' scores, processing 64
rows per machine word. The top rows are then selected starting from the most significant slice, and
only their scores are decoded (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    octet_length,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from offblock.llm.arrays import to_list_array, list_element_indices
from offblock.llm.tables import store

SCALE = 1024

_WORDS_PER_BATCH = 512
_LANE_BYTES = 16 * 1024 * 1024
_OVERFLOW_MESSAGE = "A vector is too long for 64-bit scores; lower the scale"


@dataclass(frozen=True)
class BitSlicedIndex:
    """A bit-sliced vector index. ``blocks`` is a plain DataFrame that can be saved and reloaded."""

    blocks: DataFrame
    scale: int = SCALE

    @classmethod
    def of(
        cls, vectors: DataFrame, scale: int = SCALE, block_rows: int = 8192
    ) -> "BitSlicedIndex":
        """Index (``vec_id``, ``embedding``) rows, quantising each component x to floor(scale * x).

        Rows with a null id or vector, or with a null or non-finite component, are skipped. Shorter
        vectors are zero-padded. Duplicate rows are all indexed, and other columns are ignored.
        Empty input gives an empty index. A quantised component over 62 bits raises an error.
        """

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                id_order = np.argsort(batch["vec_id"].to_numpy())
                for row_indices in np.array_split(
                    id_order, math.ceil(len(batch) / block_rows)
                ):
                    yield _build_bit_sliced_block(batch.take(row_indices))

        schema = (
            "ids array<long>, floors array<long>, reaches array<long>, slices binary"
        )
        return cls(
            store(_quantise_vectors(vectors, scale).mapInArrow(build_blocks, schema)),
            scale,
        )

    def top_k(
        self, queries: DataFrame, k: int = 10, group_size: int = 1024
    ) -> DataFrame:
        """Return up to ``k`` highest-scoring rows for each query (``vec_id``, ``embedding``).

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the integer ``score``. Ties
        are broken by the smaller id, and rows with the query's own id are excluded. Queries are
        filtered like indexed rows and deduplicated by id, keeping the smallest vector. Raises an
        error if a query's inner product with a block could overflow 64 bits.

        Nothing is broadcast: each task scores about ``group_size`` queries against a few blocks.
        """
        queries_by_id = _quantise_vectors(queries, self.scale).groupBy("vec_id")
        unique_queries = store(queries_by_id.agg(F.min("values").alias("values")))
        n_groups = max(1, math.ceil(unique_queries.count() / group_size))
        n_blocks, n_bytes = self.blocks.agg(
            count("*"), F.sum(octet_length("slices"))
        ).first()
        spark = queries.sparkSession
        cores = spark.sparkContext.defaultParallelism
        n_lanes = max(
            1,
            math.ceil((n_bytes or 0) / _LANE_BYTES),
            min(n_blocks, 2 * cores // n_groups),
        )

        def search_tile(tile_blocks: pa.Table, tile_queries: pa.Table) -> pa.Table:
            query_ids = tile_queries["vec_id"].to_numpy()
            weights = _to_matrix(tile_queries["values"].combine_chunks())
            results = [np.zeros((3, 0), np.int64)]
            for row in range(len(tile_blocks)):
                results.extend(
                    _search_block(tile_blocks.slice(row, 1), query_ids, weights, k)
                )
            return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

        def group_by_tile(df: DataFrame, lane: Column, group: Column) -> GroupedData:
            # Tiles are small but compute-heavy, so their partitions must not be coalesced.
            n_tasks = min(
                4 * n_lanes * n_groups,
                int(spark.conf.get("spark.sql.shuffle.partitions")),
            )
            keyed = df.withColumn("lane", lane).withColumn("group", group)
            return keyed.repartition(n_tasks, "lane", "group").groupBy("lane", "group")

        left = group_by_tile(
            self.blocks,
            _hash_partition_id(n_lanes, "ids"),
            _explode_partition_ids(n_groups),
        )
        right = group_by_tile(
            unique_queries,
            _explode_partition_ids(n_lanes),
            _hash_partition_id(n_groups, "vec_id"),
        )
        candidates = left.cogroup(right).applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)


def _hash_partition_id(n_partitions: int, column: str) -> Column:
    return pmod(xxhash64(column), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    components = col("embedding").cast("array<double>")
    is_valid = col("vec_id").isNotNull() & forall(
        components, lambda x: F.abs(x) < math.inf
    )
    in_range = forall(components, lambda x: F.abs(x) * scale < 2.0**62)
    values = when(in_range, transform(components, lambda x: floor(x * scale)))
    overflow_error = raise_error(lit(_OVERFLOW_MESSAGE))
    return vectors.filter(is_valid).select(
        col("vec_id").cast("long"), values.otherwise(overflow_error).alias("values")
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[list_element_indices(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack each row of a bit matrix into 64-bit words."""
    padded = np.zeros((len(bits), 64 * math.ceil(bits.shape[1] / 64)), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _members(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and position of every set bit, in ascending order."""
    return np.nonzero(np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little"))


def _build_bit_sliced_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build one index block, subtracting each dimension's minimum so values are non-negative."""
    values = _to_matrix(batch["values"])
    min_values = values.min(axis=0)
    deltas = (values - min_values).T
    bit_depth = max(1, int(deltas.max()).bit_length())
    slices = np.stack([_pack_bitmaps(deltas >> bit & 1) for bit in range(bit_depth)])
    return pa.record_batch(
        {
            "ids": to_list_array(batch["vec_id"], [len(batch)]),
            "floors": to_list_array(min_values, [len(min_values)]),
            "reaches": to_list_array(np.abs(values).max(axis=0), [len(min_values)]),
            "slices": [slices.tobytes()],
        }
    )


def _search_block(
    block: pa.Table, query_ids: np.ndarray, query_weights: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield the query ids, row ids and scores of the block's top ``k`` rows for each query."""
    row_ids = block["ids"][0].values.to_numpy()
    min_values = block["floors"][0].values.to_numpy()
    n_words = math.ceil(len(row_ids) / 64)
    slices = np.frombuffer(block["slices"][0].as_py(), np.uint64).reshape(
        -1, len(min_values), n_words
    )
    query_weights = np.pad(query_weights, ((0, 0), (0, len(min_values))))[
        :, : len(min_values)
    ]
    if (
        np.abs(query_weights) @ block["reaches"][0].values.to_numpy().astype(float)
        >= 2**63
    ).any():
        raise OverflowError(_OVERFLOW_MESSAGE)
    batch_size = max(1, _WORDS_PER_BATCH // n_words)
    for start in range(0, len(query_ids), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        weights = query_weights[start : start + batch_size]
        score_slices = _weighted_sums(slices, weights)
        query_idx, row_idx = _top_k_rows(
            score_slices, _pack_bitmaps(row_ids != batch_ids[:, None]), k
        )
        # Correct for the subtracted minimums and the all-ones offset that each complement adds.
        corrections = weights @ min_values + np.minimum(weights, 0).sum(axis=1) * (
            2 ** len(slices) - 1
        )
        scores = corrections[query_idx]
        for bit, bitmap in enumerate(score_slices[:64]):
            scores += (
                bitmap.view(np.int64)[query_idx, row_idx >> 6] >> (row_idx & 63) & 1
            ) << bit
        yield np.stack([batch_ids[query_idx], row_ids[row_idx], scores])


def _weighted_sums(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Compute the bit slices of each query's weighted sum, least significant first.

    Uses shift-and-add multiplication: each set bit of a weight adds the dimension's slices,
    shifted left by that bit's position. A negative weight adds their complements instead.
    """
    bit_depth, n_dims, n_words = slices.shape
    operands = np.concatenate(
        [slices, ~slices, np.zeros((bit_depth, 1, n_words), np.uint64)], axis=1
    )
    operand_idx = np.arange(n_dims) + n_dims * (weights < 0)
    zero_idx = 2 * n_dims
    magnitudes = np.abs(weights)
    terms = []
    for bit in range(int(magnitudes.max()).bit_length()):
        is_set = magnitudes >> bit & 1
        terms.append(
            np.sort(np.where(is_set, operand_idx, zero_idx))[
                :, : is_set.sum(axis=1).max()
            ].T
        )
    sums, carries = [], []
    zero = np.zeros((1, len(weights), n_words), np.uint64)
    while carries or len(sums) < bit_depth + len(terms):
        addends = [
            operands[len(sums) - bit][term]
            for bit, term in enumerate(terms)
            if len(term) and 0 <= len(sums) - bit < bit_depth
        ]
        total, carries = _carry_save_add(np.concatenate(carries + addends or [zero]))
        sums.append(total)
    return sums


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance, returning the sum and the carries into the next bit."""
    carries = []
    while (n_triples := len(bitmaps) // 3) > 0:
        first = bitmaps[:n_triples]
        second = bitmaps[n_triples : 2 * n_triples]
        bitmaps = bitmaps[2 * n_triples :]
        carry = first & second
        first ^= second
        carry |= np.bitwise_and(first, bitmaps[:n_triples], out=second)
        bitmaps[:n_triples] ^= first
        carries.append(carry)
    if len(bitmaps) == 2:
        return bitmaps[0] ^ bitmaps[1], [*carries, bitmaps[:1] & bitmaps[1:]]
    return bitmaps[0].copy(), carries


def _top_k_rows(
    score_slices: list[np.ndarray], candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query index and row index of each query's top ``k`` candidates."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bitmap in reversed(score_slices):
        tentative = selected | tied & bitmap
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
    # The remaining rows have equal scores and are sorted by id, so the first ones win the tie.
    remaining_slots = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
    query_idx, row_idx = _members(tied)
    keep_mask = (
        list_element_indices(np.bincount(query_idx))[1] < remaining_slots[query_idx]
    )
    return tuple(
        np.hstack([_members(selected), [query_idx[keep_mask], row_idx[keep_mask]]])
    )
