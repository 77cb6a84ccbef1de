"""Compact storage for training rows that is fast to read into NumPy.

A plain checkpoint uses eight bytes per value, and every pass converts each value to Arrow again.
Since most features have low cardinality, each batch is instead converted once and stored as a
compressed, dictionary-encoded Arrow stream. The encoding is lossless and preserves row order.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from offblock.shipping import register_pickle_by_value
from offblock.sources.workspace import checkpoint, with_shuffle_cleanup

Batches = Iterator[pa.RecordBatch]
# The feature matrix (one column per feature), the labels and, if present, the weights.
Matrices = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class PackedRows:
    """Rows with the given ``schema``, stored as binary ``blocks`` that ``read`` deserialises."""

    blocks: DataFrame
    schema: StructType
    read: Callable[[pa.Buffer], pa.RecordBatch]

    @classmethod
    def of(cls, rows: DataFrame) -> "PackedRows":
        """Pack and checkpoint the rows, preserving their partitioning and order."""
        register_pickle_by_value(_packed)
        blocks = checkpoint(
            with_shuffle_cleanup(rows.mapInArrow(_packed, "block binary"))
        )
        return cls(blocks, rows.schema, _deserialize_batch)

    def part(
        self, flag_col: str, value: bool, columns: Mapping[str, str]
    ) -> "PackedRows":
        """Filter on ``flag_col == value`` and select ``columns``, a map of new to old names."""
        read = self.read
        output_cols = list(columns)
        source_cols = list(columns.values())

        def read_filtered(block: pa.Buffer) -> pa.RecordBatch:
            batch = read(block)
            indices = pc.indices_nonzero(pc.equal(batch[flag_col], value))
            projected = batch.select(source_cols).rename_columns(output_cols)
            return (
                projected if len(indices) == len(projected) else projected.take(indices)
            )

        fields = [
            StructField(new, self.schema[old].dataType) for new, old in columns.items()
        ]
        return PackedRows(self.blocks, StructType(fields), read_filtered)

    def coalesce(self, partitions: int) -> "PackedRows":
        """Coalesce the rows into at most the given number of partitions."""
        return replace(self, blocks=self.blocks.coalesce(partitions))

    def mapInArrow(
        self, function: Callable[[Batches], Batches], schema: StructType | str
    ) -> DataFrame:
        """Like ``DataFrame.mapInArrow``, but the JVM passes the blocks to Python undecoded."""
        read = self.read

        def decode_and_apply(batches: Batches) -> Batches:
            encoded_batches = (
                read(block.as_buffer()) for batch in batches for block in batch["block"]
            )
            return function(
                _decode_batch(batch) for batch in encoded_batches if len(batch)
            )

        return self.blocks.mapInArrow(decode_and_apply, schema)

    def unpacked(self) -> DataFrame:
        """Unpack the rows into a regular DataFrame."""
        return self.mapInArrow(iter, self.schema)

    def extremes(self) -> DataFrame:
        """Return two rows per block, holding the minimum and maximum of each column."""

        def compute_min_max(batches: Batches) -> Batches:
            for batch in batches:
                columns = [
                    pa.array(pc.min_max(col).values(), col.type)
                    for col in batch.columns
                ]
                yield pa.record_batch(columns, batch.schema.names)

        return self.mapInArrow(compute_min_max, self.schema)


@dataclass(frozen=True)
class Examples:
    """Labelled ``rows`` and the ``matrices`` function that converts each batch to NumPy arrays."""

    rows: DataFrame | PackedRows
    matrices: Callable[[pa.RecordBatch], Matrices]

    @classmethod
    def of_arrays(cls, rows: DataFrame, width: int) -> "Examples":
        """Create examples from rows with a ``width``-element feature array, label and optional weight."""

        def to_matrices(batch: pa.RecordBatch) -> Matrices:
            features, *other_cols = batch.columns
            return np.asarray(features.flatten()).reshape(len(batch), width), *map(
                np.asarray, other_cols
            )

        return cls(rows, to_matrices)

    def map(
        self, function: Callable[[Iterator[Matrices]], Batches], schema: str
    ) -> DataFrame:
        """Apply ``function`` to the matrices of each partition."""
        to_matrices = self.matrices
        register_pickle_by_value(_packed, to_matrices, function)
        return self.rows.mapInArrow(
            lambda batches: function(map(to_matrices, batches)), schema
        )


def _packed(batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        encoded = pa.record_batch(
            [_dictionary_encode(col) for col in batch.columns], batch.schema.names
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
            writer.write_batch(encoded)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _dictionary_encode(column: pa.Array) -> pa.Array:
    if not pa.types.is_floating(column.type):
        return column
    encoded = column.dictionary_encode()
    index_type = pa.from_numpy_dtype(np.min_scalar_type(len(encoded.dictionary)))
    return pa.DictionaryArray.from_arrays(
        encoded.indices.cast(index_type), encoded.dictionary
    )


def _deserialize_batch(block: pa.Buffer) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(block, options=options).read_next_batch()


def _decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    columns = [
        col.dictionary_decode() if pa.types.is_dictionary(col.type) else col
        for col in batch.columns
    ]
    return pa.record_batch(columns, batch.schema.names)
