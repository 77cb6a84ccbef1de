"""Verify the similarity of sets that share a signature, without materialising candidate pairs.

Each set is assigned to the group (``party``) of its largest signature bucket. Groups are split into
blocks (``panel``) of bounded size, and a group that needs several blocks is called large. A set is
replicated to the blocks of every group it shares a signature with, and one task compares the sets
for each pair of blocks (a tile) by matrix multiplication.
"""

from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from offblock.llm.arrays import list_element_indices
from offblock.llm.tables import store
from offblock.operators.joins import Lookup

_SHINGLES_PER_SLOT = 1024
_MAX_MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class CandidateVerifier:
    """Find edges between distinct ``sets`` whose Jaccard similarity is at least ``ratio``.

    Each set has the key of its ``first`` document, its number of ``copies``, ``n_shingles``,
    ``signatures`` and ``shingles``. Each result row gives the number of edges (``links``) that the
    set ``first`` has within one tile, and the root (``leader``) of its connected component.
    """

    sets: DataFrame
    ratio: Fraction
    panel_seats: int
    scratch: str

    def all_links(self) -> DataFrame:
        """Count every edge once per endpoint. A large, tightly clustered group takes one pass.

        Jaccard distance is a metric, so the sets within half the maximum distance of a large
        group's pivot form a clique. Their edges are counted without pairwise comparison.
        """
        members = self._members()
        large_groups = self._crowds(members)
        if not large_groups.size_in_bytes:
            return self._verify(self._visits(members, large_groups))
        strict_verifier = replace(self, ratio=(1 + self.ratio) / 2)
        near_pivot = strict_verifier._verify(
            _assign_pivot_tiles(members, large_groups), only_with_leader=True
        )
        copies = self.sets.select("first", "copies")
        core = store(
            near_pivot.select("first", "leader").distinct().join(copies, "first"),
            self.scratch,
        )
        core_sizes = Lookup.of(
            core.groupBy("leader").agg(F.sum("copies").alias("size")), "leader"
        )
        core_edges = core_sizes.attach(core).selectExpr(
            "first", "leader", "size - copies AS links"
        )
        return core_edges.union(self._outside(members, core.select(_node_id("first"))))

    def spanning_links(self) -> DataFrame:
        """Return enough edges to preserve the connected components.

        Each block of a large group is first compared with the group's most central member, its
        pivot. Sets found to be connected to the pivot need no further comparison with each other,
        so a large group of near-duplicates takes one pass.
        """
        members = self._members()
        large_groups = self._crowds(members)
        pivot_edges = self._verify(_assign_pivot_tiles(members, large_groups))
        node_roots = pivot_edges.select(
            _node_id("first"), _node_id("leader").alias("pivot")
        ).distinct()
        pivots = Lookup.of(large_groups.table.select("pivot"), "pivot")
        return pivot_edges.union(
            self._outside(members, pivots.attach(node_roots, "left_semi"))
        )

    def _outside(self, members: DataFrame, core: DataFrame) -> DataFrame:
        """Return all edges except those between two ``core`` nodes of the same group."""
        core_flags = core.select("node", lit(True).alias("connected"))
        regrouped = (
            members.drop("connected")
            .join(core_flags, "node", "left")
            .fillna(False, "connected")
        )
        regrouped = store(
            regrouped.withColumn("party", xxhash64("party", "connected")), self.scratch
        )
        return self._verify(self._visits(regrouped, self._crowds(regrouped)))

    def _members(self) -> DataFrame:
        """Return each set that has shared signatures, with those signatures.

        ``party`` is the set's group, and ``seats`` is the number of block slots it occupies.
        """
        signature = explode("signatures").alias("signature")
        postings = self.sets.select(_node_id("first"), "n_shingles", signature)
        buckets = postings.groupBy("signature").agg(
            count("*").alias("sharing"), F.max("node").alias("anchor")
        )
        shared = postings.join(
            store(buckets.filter("sharing > 1"), self.scratch), "signature"
        )
        members = shared.groupBy("node").agg(
            F.max(struct("sharing", "anchor"))["anchor"].alias("party"),
            ceil(F.max("n_shingles") / _SHINGLES_PER_SLOT).alias("seats"),
            F.sum("sharing").alias("company"),
            collect_list("signature").alias("signatures"),
        )
        return store(members, self.scratch).withColumn("connected", lit(False))

    def _crowds(self, members: DataFrame) -> Lookup:
        groups = members.groupBy("party").agg(
            ceil(F.sum("seats") / self.panel_seats).alias("panels"),
            F.max(struct("company", "node"))["node"].alias("pivot"),
        )
        return Lookup.of(store(groups.filter("panels > 1"), self.scratch), "party")

    def _visits(self, members: DataFrame, large_groups: Lookup) -> DataFrame:
        """Pair each set's own block (``panel``) with every ``other`` block to compare it against."""
        with_block_counts = large_groups.attach(members).fillna(1, ["panels"])
        postings = with_block_counts.withColumn("signature", explode("signatures"))
        signature_groups = postings.select(
            "signature", struct("party", "panels").alias("host")
        )
        candidates = postings.join(
            store(signature_groups.distinct(), self.scratch), "signature"
        )
        to_verify = candidates.filter("NOT connected OR party != host.party")
        deduplicated = to_verify.select(
            "node", _panel_id().alias("panel"), "host"
        ).distinct()
        other_block = explode(_all_panel_ids("host.party", "host.panels")).alias(
            "other"
        )
        return deduplicated.select(
            "node", "panel", other_block, lit(False).alias("leads")
        )

    def _verify(
        self, assignments: DataFrame, only_with_leader: bool = False
    ) -> DataFrame:
        """Compute edge counts and connected components within each tile.

        A component's ``leader`` is the set flagged by ``leads``, or else the one with the lowest key.
        """
        threshold = self.ratio

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("leads", "descending"), ("doc_id", "ascending")])
            adjacency = _build_adjacency_matrix(tile, threshold)
            if only_with_leader:
                adjacency[1:, 1:] = False
            edge_counts = adjacency @ tile["copies"].to_numpy()
            components = {
                "first": tile["first"],
                "leader": tile["first"].take(_component_roots(adjacency)),
            }
            return pa.table({**components, "links": edge_counts}).filter(
                edge_counts > 0
            )

        tiles = assignments.join(
            self.sets.select(_node_id("first"), "first", "copies", "shingles"), "node"
        )
        tiles = tiles.select(
            least("panel", "other").alias("low"),
            greatest("panel", "other").alias("high"),
            *("panel", "leads", "first", "first.doc_id", "copies", "shingles"),
        )
        key_type = dict(tiles.dtypes)["first"]
        schema = f"first {key_type}, leader {key_type}, links long"
        return store(
            tiles.groupBy("low", "high").applyInArrow(verify_tile, schema), self.scratch
        )


def _assign_pivot_tiles(members: DataFrame, large_groups: Lookup) -> DataFrame:
    """Pair each block of a large group with itself and add the pivot, flagged by ``leads``."""
    is_pivot = col("node") == col("pivot")
    block_ids = when(is_pivot, _all_panel_ids("party", "panels")).otherwise(
        array(_panel_id())
    )
    assignments = large_groups.attach(members, "inner").withColumn(
        "panel", explode(block_ids)
    )
    return assignments.withColumns({"other": col("panel"), "leads": is_pivot})


def _node_id(key: str) -> Column:
    """Hash a set's key to a compact ID. A collision only sends both sets to the same tiles."""
    return xxhash64(key).alias("node")


def _panel_id() -> Column:
    return xxhash64("party", pmod("node", "panels"))


def _all_panel_ids(group_col: str, num_blocks_col: str) -> Column:
    block_indices = sequence(lit(0), col(num_blocks_col) - 1)
    return transform(block_indices, lambda index: xxhash64(group_col, index))


def _build_adjacency_matrix(tile: pa.Table, threshold: Fraction) -> np.ndarray:
    """Build a tile's adjacency matrix, comparing only pairs with one set in each of its blocks."""
    sets = [np.frombuffer(blob, np.uint64) for blob in tile["shingles"].to_pylist()]
    sizes = np.array([len(shingles) for shingles in sets])
    block_ids = tile["panel"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    adjacency = np.zeros((len(sets), len(sets)), bool)
    if len(left) and len(right):
        intersection = _intersection_sizes(sets, left, right)
        union = sizes[left, None] + sizes[right] - intersection
        adjacency[np.ix_(left, right)] = (
            intersection * threshold.denominator >= union * threshold.numerator
        )
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every (left, right) pair by chunked matrix multiplication."""
    set_indices = list_element_indices(np.array([len(shingles) for shingles in sets]))[
        0
    ]
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    set_indices = set_indices[is_shared[inverse]]
    columns = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, min(is_shared.sum(), _MAX_MATRIX_CELLS // len(sets)))
    for start in range(0, is_shared.sum(), chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((len(sets), chunk_size), np.float32)
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
