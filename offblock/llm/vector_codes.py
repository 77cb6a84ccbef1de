"""Product quantisation of vectors to one byte per subvector, in exact integer arithmetic.

Each vector is split into subvectors (``parts``), and each subvector is replaced by the index of the
nearest centroid (``entries``) in its codebook. The search runs on integer Walsh-Hadamard
transforms. These scale every squared distance by the same integer, which preserves the nearest
centroid, and in sequency order the leading coefficients tend to account for most of the distance.
A candidate is pruned as soon as its partial distance exceeds the best known full distance.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    floor,
    forall,
    size,
    struct,
    transform,
    try_sum,
    when,
)

from offblock.llm.arrays import (
    matrix_to_list_array,
    run_start_mask,
    list_element_indices,
)
from offblock.llm.tables import store
from offblock.operators.checks import InputValidationError
from offblock.operators.joins import Lookup
from offblock.sources.workspace import (
    path_exists,
    read_json_record,
    temporary_dir,
    write_json_record,
)

_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class QuantisationConfig:
    """Product quantisation settings: ``parts`` subvectors with ``entries`` centroids each.

    A component x is quantised to floor(``scale`` * x). Training runs ``refinements`` k-means
    iterations.
    """

    parts: int = 16
    entries: int = 64
    refinements: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError("A code needs a part, and a byte names 1 to 256 entries")


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` with shape (subvector, centroid, dimension)."""

    entries: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """Digest that identifies the codebooks, so codes are never decoded with the wrong ones."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a JSON file atomically. Never overwrites, as stored codes may depend on it."""
        if path_exists(spark, path):
            raise InputValidationError(f"{path} exists already")
        record = {
            "scale": self.scale,
            "sha256": self.sha256,
            "entries": self.entries.tolist(),
        }
        write_json_record(spark, path, record)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load saved codebooks to encode new vectors consistently or to decode stored codes."""
        record = read_json_record(spark, path)
        codebooks = cls(np.array(record["entries"], np.int64), record["scale"])
        if codebooks.sha256 != record["sha256"]:
            raise InputValidationError(
                f"The entries in {path} do not match their digest"
            )
        return codebooks

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid index and squared distance for each subvector.

        ``parts`` has shape (subvector, row, dimension).
        """
        entries, width = self.entries, _padded_width(parts.shape[2])
        max_abs = max(max(int(arr.max()), -int(arr.min())) for arr in (parts, entries))
        if len(parts) * (2 * max_abs * width) ** 2 >= 2**63:
            parts, entries = parts.astype(object), entries.astype(object)
        assignments = map(
            nearest_entries, walsh_transform(parts), walsh_transform(entries)
        )
        codes, scaled_distances = map(np.array, zip(*assignments, strict=True))
        return codes, scaled_distances // width


def train_codebooks(
    vectors: DataFrame, config: QuantisationConfig = QuantisationConfig()
) -> Codebooks:
    """Train codebooks on all rows (``vec_id``, ``embedding``); other columns are ignored.

    Centroids are initialised from the vectors with the smallest ids, with nulls last and ties
    broken by vector value. Each iteration assigns every subvector to its nearest centroid and
    updates each centroid to the floor of its cluster mean; an empty cluster keeps its centroid.
    Tasks emit only partial sums, never vectors.

    A row is skipped if its vector is null or has a null or non-finite component. Duplicate rows
    all count. Vectors are zero-padded to equal-width subvectors that fit the longest vector. With
    fewer rows than centroids, there is one centroid per row; with no rows, a single zero centroid.
    """
    with temporary_dir(vectors.sparkSession, "codebooks") as temp_dir:
        quantised = store(_quantise_vectors(vectors, config.scale), temp_dir)
        max_dim = quantised.agg(F.max(size("values"))).first()[0] or 1
        seed_rows = quantised.orderBy(asc_nulls_last("kept.vec_id"), "values").limit(
            config.entries
        )
        seeds = [row["values"] for row in seed_rows.collect()] or [[]]
        width = math.ceil(max_dim / config.parts)
        centroids = _split_subvectors(
            pa.array(seeds, pa.list_(pa.int64())), config.parts, width
        )
        codebooks = Codebooks(centroids, config.scale)
        for _ in range(config.refinements):
            codebooks = _refine_codebooks(codebooks, quantised.select("values"))
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``vec_id``, the ``keep`` columns and each vector's ``code``, without a shuffle.

    A code has one byte per subvector; ties go to the lowest centroid index. ``error`` is the
    squared distance from the integer vector to its centroids, or null on 64-bit overflow.

    Invalid rows are skipped as in ``train_codebooks``, and empty input gives empty output.
    Duplicate rows and null ids are encoded normally. A vector with more dimensions than the
    codebooks raises an error. A ``keep`` column named ``code`` or ``error`` is overwritten.
    """
    passthrough_cols = [
        name for name in keep if name.lower() not in ("vec_id", "code", "error")
    ]
    quantised = _quantise_vectors(vectors, codebooks.scale, passthrough_cols)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, subvectors in _iter_subvector_blocks(batches, codebooks):
            codes, distances = codebooks.assign(subvectors)
            errors = [
                error if error < 2**63 else None
                for error in distances.sum(axis=0).tolist()
            ]
            code_bytes = [code.tobytes() for code in codes.T.astype(np.uint8)]
            yield pa.record_batch(
                {
                    "kept": block["kept"],
                    "code": code_bytes,
                    "error": pa.array(errors, pa.int64()),
                }
            )

    schema = quantised.select("kept").schema.add("code", "binary").add("error", "long")
    return quantised.mapInArrow(encode, schema).select("kept.*", "code", "error")


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return ``vec_id`` and the ``embedding`` reconstructed from each ``code``, without a shuffle.

    Rows with a null code are dropped. The embedding is null if the code is invalid for these
    codebooks because it has the wrong length or an out-of-range centroid index.
    """
    num_subvectors, num_centroids, _ = codebooks.entries.shape

    def decode(column: pa.Array) -> pa.Array:
        code_bytes = column.to_pylist()
        is_valid = np.array([len(code) == num_subvectors for code in code_bytes], bool)
        padded = b"".join(
            code[:num_subvectors].ljust(num_subvectors, b"\0") for code in code_bytes
        )
        centroid_ids = np.frombuffer(padded, np.uint8).reshape(-1, num_subvectors)
        is_valid &= centroid_ids.max(axis=1) < num_centroids
        centroids = codebooks.entries[
            np.arange(num_subvectors), centroid_ids * is_valid[:, None]
        ]
        decoded = matrix_to_list_array(
            (centroids.reshape(len(column), -1) + 0.5) / codebooks.scale
        )
        return decoded.take(pa.array(np.arange(len(column)), mask=~is_valid))

    embedding = arrow_udf(decode, "array<double>")("code").alias("embedding")
    return codes.filter("code IS NOT NULL").select("vec_id", embedding)


def with_group_error(codes: DataFrame, group_col: str) -> DataFrame:
    """Add ``<group_col>_error``, the sum of ``error`` per group. Null keys form their own group.

    As with ``error``, the sum is null on 64-bit overflow. An existing column with the same name is
    overwritten, and all other columns are unchanged.
    """
    output_col = f"{group_col}_error"
    stored_codes = store(codes.drop(output_col))
    keyed = stored_codes.select(
        struct(group_col).alias("group"), "error", struct("*").alias("row")
    )
    total = when(count("error") == count("*"), try_sum("error")).alias(output_col)
    totals = store(keyed.groupBy("group").agg(total))
    return Lookup.of(totals, "group").attach(keyed).select("row.*", output_col)


def walsh_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalised Walsh-Hadamard transform along the last axis.

    The axis is zero-padded to a power of two. The output is in sequency order: coefficient k
    corresponds to the Walsh function with k sign changes.
    """
    *batch_shape, width = values.shape
    coeffs = np.zeros((*batch_shape, _padded_width(width), 1), values.dtype)
    coeffs[..., :width, 0] = values
    while coeffs.shape[-2] > 1:
        # Merging two halves of sequency k gives 2k or 2k + 1, depending on the boundary signs.
        left = coeffs[..., 0::2, :]
        right = coeffs[..., 1::2, :].copy()
        right[..., 1::2] *= -1
        coeffs = np.stack([left + right, left - right], axis=-1).reshape(
            *left.shape[:-1], -1
        )
    return coeffs[..., 0, :]


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of the nearest row of ``entries`` per ``parts`` row.

    Ties go to the lowest index. Each time the number of dimensions processed doubles, the full
    distance to the current best candidate is computed, which tightens the pruning bound.
    """

    def full_distances(centroid_ids: np.ndarray) -> np.ndarray:
        return ((parts - entries[centroid_ids]) ** 2).sum(axis=1)

    partial_dists = (parts[:, :1] - entries[:, 0]) ** 2
    best_ids = partial_dists.argmin(axis=1)
    upper_bounds = full_distances(best_ids)
    rows, candidates = np.nonzero(partial_dists <= upper_bounds[:, None])
    partial_dists = partial_dists[rows, candidates]
    for dim in range(1, parts.shape[1]):
        partial_dists += (
            parts[:, dim].take(rows) - entries[:, dim].take(candidates)
        ) ** 2
        if dim & (dim + 1) == 0:
            min_dists = np.minimum.reduceat(
                partial_dists, np.flatnonzero(run_start_mask(rows))
            )
            min_indices = np.flatnonzero(partial_dists == min_dists.take(rows))
            best_ids = candidates[min_indices[run_start_mask(rows[min_indices])]]
            upper_bounds = np.minimum(upper_bounds, full_distances(best_ids))
        active = np.flatnonzero(partial_dists <= upper_bounds.take(rows))
        rows = rows.take(active)
        candidates = candidates.take(active)
        partial_dists = partial_dists.take(active)
    return best_ids, upper_bounds


def _padded_width(width: int) -> int:
    return 1 << (width - 1).bit_length()


def _quantise_vectors(
    vectors: DataFrame, scale: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Scale and floor valid vectors to integers, clamping components to the 64-bit range."""
    components = col("embedding").cast("array<double>")
    values = transform(components, lambda x: floor(x * scale)).alias("values")
    valid_vectors = vectors.filter(forall(components, lambda x: F.abs(x) < math.inf))
    return valid_vectors.select(struct("vec_id", *keep).alias("kept"), values)


def _split_subvectors(vectors: pa.ListArray, parts: int, width: int) -> np.ndarray:
    """Zero-pad and split vectors into an array of shape (subvector, row, dimension)."""
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max() > parts * width:
        raise ValueError(
            f"The codebooks hold {parts * width} components, not {lengths.max()}"
        )
    matrix = np.zeros((len(vectors), parts * width), np.int64)
    matrix[list_element_indices(lengths)] = vectors.flatten().to_numpy()
    return matrix.reshape(-1, parts, width).transpose(1, 0, 2)


def _iter_subvector_blocks(
    batches: Iterator[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    num_subvectors, _, width = codebooks.entries.shape
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            block = batch.slice(start, _ROWS_PER_BATCH)
            yield block, _split_subvectors(block["values"], num_subvectors, width)


def _refine_codebooks(codebooks: Codebooks, quantised: DataFrame) -> Codebooks:
    shape = codebooks.entries.shape

    def sum_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sum the high and low 32 bits of each component separately to avoid overflow.
        sums = {name: np.zeros(shape, np.int64) for name in ("high", "low", "members")}
        for _, subvectors in _iter_subvector_blocks(batches, codebooks):
            assignments = (
                np.arange(len(subvectors))[:, None],
                codebooks.assign(subvectors)[0],
            )
            for total, increments in zip(
                sums.values(), (*np.divmod(subvectors, 2**32), 1), strict=True
            ):
                np.add.at(total, assignments, increments)
        slots = np.flatnonzero(sums["members"])
        yield pa.record_batch(
            {"slot": slots} | {name: sums[name].take(slots) for name in sums}
        )

    partial_sums = quantised.mapInArrow(
        sum_clusters, "slot long, high long, low long, members long"
    )
    totals = (
        F.sum(col(name).cast("decimal(38, 0)")) for name in partial_sums.columns[1:]
    )
    centroids = codebooks.entries.flatten()
    for slot, high, low, cluster_size in (
        partial_sums.groupBy("slot").agg(*totals).collect()
    ):
        centroids[slot] = (int(high) * 2**32 + int(low)) // int(cluster_size)
    return replace(codebooks, entries=centroids.reshape(shape))
