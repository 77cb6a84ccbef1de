"""Shuffle integer tables as parcels: compressed blocks of thousands of entries per Spark row.

Using one row per shingle or n-gram would make the shuffle several times larger than the corpus.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from offblock.llm.arrays import hash_partition, run_start_mask

Columns = list[np.ndarray]

PARCEL_SCHEMA = "lane long, address long, body binary"
ENTRIES_PER_BATCH = 1_000_000

_COLUMN_HEADER = "<qq?B"


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress integer columns, delta-encoding sorted ones and splitting all into byte streams."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for column in columns:
        values = column.astype(np.int64, copy=False)
        min_value = int(values.min()) if len(values) else 0
        is_sorted = bool((values[1:] >= values[:-1]).all())
        values = np.diff(values, prepend=min_value) if is_sorted else values - min_value
        byte_width = (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        header = struct.pack(
            _COLUMN_HEADER, len(values), min_value, is_sorted, byte_width
        )
        chunks.append(compressor.compress(header))
        for byte_index in range(byte_width):
            chunks.append(
                compressor.compress(values.view(np.uint8)[byte_index::8].copy())
            )
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack_columns(body: bytes) -> Columns:
    """Decompress the output of ``pack_columns`` into signed 64-bit integer columns."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(body)
    columns, offset = [], 0
    while offset < len(data):
        size, min_value, is_sorted, byte_width = struct.unpack_from(
            _COLUMN_HEADER, data, offset
        )
        offset += struct.calcsize(_COLUMN_HEADER)
        values = np.zeros(size, np.int64)
        for byte_index in range(byte_width):
            values.view(np.uint8)[byte_index::8] = np.frombuffer(
                data, np.uint8, size, offset
            )
            offset += size
        columns.append(
            (np.cumsum(values) if is_sorted and byte_width else values) + min_value
        )
    return columns


def unpack_parcels(
    batches: Iterable[pa.RecordBatch], batch_size: float = math.inf
) -> Iterator[Columns]:
    """Decompress parcels and yield their contents as tables of about ``batch_size`` entries."""
    buffered, num_entries = [], 0
    for batch in batches:
        for body in batch["body"].drop_null():
            buffered.append(unpack_columns(body.as_py()))
            num_entries += len(buffered[-1][0])
            if num_entries >= batch_size:
                yield _flush_tables(buffered)
                num_entries = 0
    if buffered:
        yield _flush_tables(buffered)


def _flush_tables(tables: list[Columns]) -> Columns:
    concatenated = [np.concatenate(chunks) for chunks in zip(*tables, strict=True)]
    tables.clear()
    return concatenated


def argsort_by_address(addresses: np.ndarray) -> np.ndarray:
    """Return a stable argsort by address. Downcast because NumPy sorts narrow ints in linear time."""
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-stage shuffle from ``senders`` source partitions to ``receivers`` destinations.

    Each sender emits at most ``fan_out`` parcels, which keeps them large. With more receivers than
    that, entries are regrouped in intermediate stages: one for up to ``fan_out ** 2`` receivers,
    two for up to ``fan_out ** 3``.
    """

    senders: int
    receivers: int
    fan_out: int

    @property
    def hops(self) -> int:
        """The number of shuffle stages."""
        return next(hops for hops in count(1) if self.fan_out**hops >= self.receivers)

    def send(
        self, sender: int, addresses: np.ndarray, columns: Columns, hop: int = 1
    ) -> pa.RecordBatch:
        """Pack entries into ``PARCEL_SCHEMA`` rows for the next hop towards their addresses."""
        lane = 0
        if hop < self.hops:
            num_buckets = math.ceil(self.receivers ** (1 / self.hops)) ** hop
            lane = hash_partition(
                np.array([sender]), math.ceil(self.senders / num_buckets)
            )[0]
            addresses, columns = hash_partition(addresses, num_buckets), [
                addresses,
                *columns,
            ]
        order = argsort_by_address(addresses)
        starts = np.flatnonzero(run_start_mask(addresses[order]))
        bodies = [
            pack_columns([column[rows] for column in columns])
            for rows in np.split(order, starts)[1:]
        ]
        return pa.record_batch(
            {
                "lane": np.full(len(starts), lane, np.int64),
                "address": addresses[order[starts]],
                "body": pa.array(bodies, pa.binary()),
            }
        )

    def relay(self, parcels: DataFrame) -> DataFrame:
        """Run the intermediate shuffles, after which each parcel holds entries for one address."""
        for hop in range(2, self.hops + 1):
            parcels = parcels.groupBy("lane", "address").applyInArrow(
                self._resend(hop), PARCEL_SCHEMA
            )
        return parcels

    def _resend(self, hop: int) -> Callable:
        def repack_parcels(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for addresses, *columns in unpack_parcels(batches, ENTRIES_PER_BATCH):
                yield self.send(key[0].as_py(), addresses, columns, hop)

        return repack_parcels
