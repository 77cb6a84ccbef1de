"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

Shingles are sorted by ascending document frequency, so two similar sets must overlap in a prefix
of that order. A rare shingle in the prefix is a signature on its own. Frequent shingles would
produce too many candidates, so they are indexed only in pairs or triples, and the prefix is
extended to compensate (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

Identical sets are deduplicated first. Candidates that share a signature are verified in ``panels``.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, first, zeroifnull

from offblock.llm.arrays import to_list_array, list_sums, list_element_indices
from offblock.llm.blocks import Blocks, BlockEntries, BlockSizing
from offblock.llm.components import connected_components
from offblock.llm.panels import CandidateVerifier
from offblock.llm.parcels import Columns
from offblock.llm.tables import document_key, store, replicate_documents
from offblock.llm.words import shingle_sets
from offblock.sources.workspace import temporary_dir

# Computing shingles and signatures needs about 20x the block size in memory.
DEFAULT_SIZING = BlockSizing(
    block_bytes=3 * 1024 * 1024, part_entries=600_000, groups_per_task=6
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents by the Jaccard similarity of their ``width``-word shingles.

    Documents match when their similarity is at least ``threshold``. A shingle whose document
    frequency exceeds k of the ``class_bounds`` is indexed in combinations of k + 1.
    ``panel_seats`` is the approximate number of sets per verification batch; a large set counts as
    several. These last two settings affect performance only, never the result.
    """

    width: int = 5
    threshold: float = 0.8
    class_bounds: tuple[int, ...] = (64, 1024)
    panel_seats: int = 512

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizing: BlockSizing = DEFAULT_SIZING,
    count_links: bool = True,
) -> DataFrame:
    """Cluster ``documents`` by Jaccard similarity, returning one row per input row.

    Only ``doc_id`` and ``text`` are read. ``n_shingles`` is the size of the row's shingle set,
    ``n_links`` the number of other rows it matches, and ``component_id`` the smallest ``doc_id``
    in its connected component. ``key`` and ``component_key`` are the ``document_key`` of the row
    and of that document.

    Counting links takes one pass over a tight cluster of near-duplicates, but compares its less
    similar members with all others. With ``count_links=False``, ``n_links`` is omitted and the same
    components are found in one pass over any such cluster.

    Words are split on ASCII whitespace and only A-Z is lowercased. Null or blank text has an empty
    set and matches nothing. Duplicate rows match each other. Rows with a null id are matched
    normally, and a component with only null ids has a null ``component_id``. Long texts are not
    split or truncated, and empty input returns an empty result.
    """
    with temporary_dir(documents.sparkSession, "jaccard") as scratch_dir:
        profiles = _build_set_profiles(documents, similarity, sizing, scratch_dir)
        distinct_sets = store(_deduplicate_sets(profiles), scratch_dir)
        verifier = CandidateVerifier(
            distinct_sets, similarity.ratio, similarity.panel_seats, scratch_dir
        )
        verified_links = (
            verifier.all_links() if count_links else verifier.spanning_links()
        )
        roots = connected_components(
            verified_links.select("first", "leader"), scratch_dir
        )
        set_results = distinct_sets.join(roots.toDF("first", "root"), "first", "left")
        count_cols = []
        if count_links:
            link_counts = verified_links.groupBy("first").agg(
                F.sum("links").alias("links")
            )
            set_results = set_results.join(link_counts, "first", "left")
            count_cols = [
                zeroifnull(zeroifnull("links") + col("copies") - 1).alias("n_links")
            ]
        component_key = coalesce("root", "first", "key")
        return store(
            profiles.join(set_results.drop("n_shingles"), "digest", "left").select(
                "key.doc_id",
                "n_shingles",
                component_key["doc_id"].alias("component_id"),
                *count_cols,
                "key",
                component_key.alias("component_key"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, with all its columns.

    Null and blank texts match nothing, so they are all kept, except that duplicate rows appear once.
    """
    components = jaccard_join(documents, similarity, count_links=False)
    is_canonical = bool_or(col("key") == col("component_key"))
    copy_counts = components.groupBy("key").agg(
        count("*").alias("rows"), is_canonical.alias("copies")
    )
    return replicate_documents(documents, document_key("text"), copy_counts)


def prefix_signatures(
    shingles: np.ndarray, doc_freqs: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a set's prefix-filter signatures. Every matching set shares at least one of them.

    ``shingles`` must be sorted, and ``doc_freqs`` gives an upper bound on each one's document
    frequency. Set sizes are grouped into power-of-two bands. A pair is compared in the band of its
    smaller set, so a set emits signatures for every band that it or a smaller match can fall into.
    """
    ratio, size = similarity.ratio, len(shingles)
    min_overlap = math.ceil(ratio * size)
    freq_order = np.argsort(doc_freqs, kind="stable")
    signatures = []
    for band in range(min_overlap.bit_length() - 1, size.bit_length()):
        # Shingles combine only within a hash bucket. Larger sets use more buckets to limit combinations.
        num_buckets = max(1, int((1 - ratio) * 2**band / 2))
        max_arity = len(similarity.class_bounds) + 1
        while (slack := num_buckets * math.comb(max_arity, 2)) >= ratio * 2**band:
            max_arity -= 1
        max_prefix = freq_order[: size - min_overlap + 1 + slack]
        arities = np.minimum(
            np.searchsorted(similarity.class_bounds, doc_freqs[max_prefix]) + 1,
            max_arity,
        )
        group_ids = arities * num_buckets + (shingles[max_prefix] % num_buckets).astype(
            np.int64
        )
        group_order = np.argsort(group_ids, kind="stable")
        rank_in_group = np.empty(len(max_prefix), np.int64)
        rank_in_group[group_order] = list_element_indices(np.bincount(group_ids))[1]
        # End the prefix once a matching set cannot miss enough shingles to break every combination.
        required_misses = np.cumsum(rank_in_group >= arities - 1)
        prefix = group_order[
            group_order <= np.searchsorted(required_misses, size - min_overlap + 1)
        ]
        prefix = prefix[doc_freqs[max_prefix[prefix]] > 1]
        sums = _combination_sums(
            shingles[max_prefix[prefix]], group_ids[prefix], arities[prefix]
        )
        signatures.append(sums + np.uint64(band))
    return np.concatenate(signatures)


def _combination_sums(
    shingles: np.ndarray, group_ids: np.ndarray, arities: np.ndarray
) -> np.ndarray:
    """Sum each k-combination of shingles in a group of arity k. ``group_ids`` must be sorted."""
    rank_in_group = list_element_indices(np.bincount(group_ids))[1]
    sums = shingles
    min_indices = np.arange(len(shingles))
    completed = [shingles[:0]]
    for num_chosen in range(1, arities.max(initial=0) + 1):
        is_complete = arities[min_indices] == num_chosen
        completed.append(sums[is_complete])
        parent_indices, steps = list_element_indices(
            np.where(is_complete, 0, rank_in_group[min_indices])
        )
        min_indices = min_indices[parent_indices] - steps - 1
        sums = sums[parent_indices] + shingles[min_indices]
    return np.concatenate(completed)


def _build_set_profiles(
    documents: DataFrame,
    similarity: SimilarityConfig,
    sizing: BlockSizing,
    scratch_dir: str,
) -> DataFrame:
    """Compute each row's set size and digest, plus its signatures and shingles if it could match."""
    with temporary_dir(documents.sparkSession, "shingle-counts") as counts_dir:
        blocks = Blocks.of(documents, document_key("text"), sizing, counts_dir)
        num_partitions = sizing.parts(blocks.words)

        def extract_shingles(body: Columns) -> tuple[np.ndarray, np.ndarray]:
            lengths, vocabulary, tokens = body
            return shingle_sets(vocabulary[tokens], lengths, similarity.width)

        def build_requests(body: Columns) -> BlockEntries:
            # The partition id plus 32 bits is enough for a key: a collision can only inflate a count.
            shingles, offsets = extract_shingles(body)
            shingle_keys = (shingles % np.uint64(num_partitions << 32)).view(np.int64)
            unique_keys, inverse, counts = np.unique(
                shingle_keys, return_inverse=True, return_counts=True
            )
            return BlockEntries(
                unique_keys >> 32, [unique_keys, counts], inverse, (shingles, offsets)
            )

        def sum_counts(partition_id: int, requests: Columns) -> Columns:
            shingle_keys, counts = requests
            inverse = np.unique(shingle_keys, return_inverse=True)[1]
            return [np.bincount(inverse, counts).astype(np.int64)[inverse]]

        def build_profiles(
            keys: pa.Array, body: Columns, responses: Columns
        ) -> pa.Table:
            doc_freqs, shingles, offsets = responses or [
                np.zeros(0, np.int64),
                *extract_shingles(body),
            ]
            return _compute_set_signatures(
                shingles, offsets, doc_freqs, similarity
            ).add_column(0, "key", keys)

        key_type = blocks.rows.schema["labels"].dataType.elementType.simpleString()
        profile_fields = (
            "n_shingles long, digest binary, signatures array<long>, shingles binary"
        )
        schema = f"key {key_type}, {profile_fields}"
        return store(
            blocks.consult(
                num_partitions,
                build_requests,
                sum_counts,
                build_profiles,
                schema,
                counts_dir,
            ),
            scratch_dir,
        )


def _compute_set_signatures(
    shingles: np.ndarray,
    offsets: np.ndarray,
    doc_freqs: np.ndarray,
    similarity: SimilarityConfig,
) -> pa.Table:
    sizes, ratio = np.diff(offsets), similarity.ratio
    is_candidate = (
        list_sums(doc_freqs > 1, offsets) * ratio.denominator >= sizes * ratio.numerator
    )
    sets = np.split(shingles, offsets[1:-1])
    signatures = [shingles[:0]] * len(sets)
    serialized_sets = [None] * len(sets)
    for row in np.flatnonzero(is_candidate & (sizes > 0)):
        row_freqs = doc_freqs[offsets[row] : offsets[row + 1]]
        signatures[row] = prefix_signatures(sets[row], row_freqs, similarity)
        serialized_sets[row] = sets[row].tobytes()
    return pa.table(
        {
            "n_shingles": sizes,
            "digest": [
                hashlib.blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in sets
            ],
            "signatures": to_list_array(
                np.concatenate(signatures).view(np.int64),
                [len(sigs) for sigs in signatures],
            ),
            "shingles": pa.array(serialized_sets, pa.binary()),
        }
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set that could have a match."""
    return (
        profiles.filter(col("shingles").isNotNull())
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("key").alias("first"),
            count("*").alias("copies"),
            first("signatures").alias("signatures"),
            first("shingles").alias("shingles"),
        )
    )
