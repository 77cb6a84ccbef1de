"""Detect benchmark contamination in documents with word-level Wu-Manber search.

The last few words of a sliding window form a block. A shift table gives how far the window can
advance before that block could be part of any pattern. When the shift is zero, the patterns ending
in that block are looked up and verified word by word. Most words of a clean text are skipped
(Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    array_union,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from offblock.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    run_start_mask,
    list_element_indices,
)
from offblock.llm.tables import document_key, drop_documents, store
from offblock.llm.words import ALPHANUMERIC, Words, derive_text_columns

WINDOW_WORDS = 10
PART_BYTES = 8 * 1024 * 1024

_BLOCK_WORDS = 3
_SLOTS_PER_PATTERN = 16
_WORDS_PER_CURSOR = 256


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    partition_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find benchmark n-grams in each row of ``documents`` (``doc_id``, ``text``).

    The patterns are all n-grams of ``ngram_size`` words in the benchmark items (``item_id``,
    ``text``); a shorter item is a single pattern. Text is split on non-alphanumeric ASCII
    characters, and only A to Z are lower-cased. Each result row has the document's ``key``,
    ``n_words``, the number of matched words ``n_hit``, their ``spans`` (0-based ``first`` and
    ``last``), and the sorted distinct ``item_ids`` that matched.

    A null text has no words. Duplicate documents each get a row, while items are deduplicated. An
    item with a null id still matches but is not listed. Very long texts are searched in full. No
    documents give an empty result, an empty benchmark gives no hits, and other columns are ignored.

    Tasks hold the patterns in memory, so the benchmark is measured first. If it exceeds
    ``partition_bytes``, it is split into partitions, each requiring one pass over the documents.
    Document texts are never shuffled.
    """
    items = store(
        benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_partitions = math.ceil(total_bytes / partition_bytes)

    def search_partition(partition_id: int) -> DataFrame:
        partition_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_partitions)) == partition_id
        )
        searcher = _Searcher.of(partition_items.toArrow(), ngram_size)
        schema = f"n_words long, hits array<long>, item_ids array<{items.dtypes[0][1]}>"
        return documents.select(
            document_key("text"), derive_text_columns(searcher.search, schema)
        )

    matches = search_partition(0)
    for partition_id in range(1, n_partitions):
        matches = store(_merged(matches, search_partition(partition_id)))
    return matches.select(
        "key.doc_id",
        "n_words",
        size("hits").cast("long").alias("n_hit"),
        _group_consecutive(col("hits")).alias("spans"),
        array_sort(array_distinct(array_compact("item_ids"))).alias("item_ids"),
        "key",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    matches = find_contamination(documents, benchmark, ngram_size)
    return drop_documents(documents, document_key("text"), matches.filter("n_hit > 0"))


def _merged(matches: DataFrame, new_matches: DataFrame) -> DataFrame:
    new_hits = new_matches.filter(size("hits") > 0).select(
        "key", struct("hits", "item_ids").alias("more")
    )
    joined = matches.join(store(new_hits.distinct()), "key", "left")
    merged_columns = {
        name: coalesce(array_sort(array_union(name, f"more.{name}")), name)
        for name in ("hits", "item_ids")
    }
    return joined.withColumns(merged_columns).drop("more")


def _group_consecutive(positions: Column) -> Column:
    """Collapse a sorted integer array into inclusive ranges of consecutive values."""
    run_starts = F.filter(
        positions, lambda x, i: ~get(positions, i - 1).eqNullSafe(x - 1)
    )
    run_ends = F.filter(
        positions, lambda x, i: ~get(positions, i + 1).eqNullSafe(x + 1)
    )
    return arrays_zip(run_starts.alias("first"), run_ends.alias("last"))


def _phrase_fingerprints(
    words: Words, end_positions: np.ndarray, length: int
) -> np.ndarray:
    """Fingerprint the n-gram of ``length`` words that ends at each of ``end_positions``."""
    fingerprints = np.zeros(len(end_positions), np.uint64)
    for offset in range(length):
        fingerprints = fingerprints * GOLDEN_GAMMA + words.fingerprints(
            end_positions - offset
        )
    return mix64(fingerprints)


@dataclass(frozen=True)
class _Patterns:
    """The distinct patterns of one length. Mixing lengths would limit the shifts of longer ones.

    Patterns are sorted by ``keys``: first by the hash slot of their last block, which defines the
    buckets, and then by fingerprint, so that large buckets can be binary-searched.
    """

    length: int
    shifts: np.ndarray
    keys: np.ndarray
    lasts: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls, item_words: Words, end_positions: np.ndarray, length: int
    ) -> "_Patterns":
        block_size = min(_BLOCK_WORDS, length)
        shifts = np.full(
            _SLOTS_PER_PATTERN * len(end_positions) + 1024,
            length - block_size + 1,
            np.int16,
        )
        for distance in reversed(range(length - block_size + 1)):
            shifts[
                _phrase_fingerprints(item_words, end_positions - distance, block_size)
                % len(shifts)
            ] = distance
        fingerprints = _phrase_fingerprints(item_words, end_positions, length)
        keys = _bucket_keys(item_words, end_positions, length, len(shifts))
        order = np.lexsort((fingerprints, keys))
        starts = np.flatnonzero(run_start_mask(fingerprints[order]))
        distinct_idx = order[starts]
        offsets = np.append(starts, len(order))
        items = item_words.text_of(end_positions[order])
        return cls(
            length,
            shifts,
            keys[distinct_idx],
            end_positions[distinct_idx],
            offsets,
            items,
        )

    def occurrences(
        self, words: Words, item_words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word position and the pattern index of every match."""
        end_positions = self._stops(words)
        end_positions = end_positions[
            words.text_of(end_positions)
            == words.text_of(end_positions - self.length + 1)
        ]
        keys = _bucket_keys(words, end_positions, self.length, len(self.shifts))
        range_starts = np.searchsorted(self.keys, keys)
        candidate_idx, range_offsets = list_element_indices(
            np.searchsorted(self.keys, keys, "right") - range_starts
        )
        end_positions = end_positions[candidate_idx]
        pattern_idx = range_starts[candidate_idx] + range_offsets
        for offset in range(self.length if len(end_positions) else 0):
            expected = item_words.spelled(self.lasts[pattern_idx] - offset)
            is_match = np.asarray(
                pc.equal(words.spelled(end_positions - offset), expected)
            )
            end_positions = end_positions[is_match]
            pattern_idx = pattern_idx[is_match]
        return end_positions, pattern_idx

    def items_of(self, pattern_idx: np.ndarray) -> np.ndarray:
        """Return the indices of the benchmark items that contain any of the given patterns."""
        pattern_idx = np.unique(pattern_idx)
        starts = self.item_offsets[pattern_idx]
        list_idx, element_idx = list_element_indices(
            self.item_offsets[pattern_idx + 1] - starts
        )
        return np.unique(self.items[starts[list_idx] + element_idx])

    def _stops(self, words: Words) -> np.ndarray:
        """Return the word positions with a zero shift, using a vectorised multi-cursor scan."""
        cursors = np.arange(self.length - 1, len(words), _WORDS_PER_CURSOR)
        ends = np.minimum(cursors + _WORDS_PER_CURSOR, len(words))
        candidates = [cursors[:0]]
        while len(cursors):
            block_hashes = _phrase_fingerprints(
                words, cursors, min(_BLOCK_WORDS, self.length)
            )
            shifts = self.shifts[block_hashes % len(self.shifts)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.sort(np.concatenate(candidates))


def _bucket_keys(
    words: Words, end_positions: np.ndarray, length: int, n_slots: int
) -> np.ndarray:
    slot = (
        _phrase_fingerprints(words, end_positions, min(_BLOCK_WORDS, length)) % n_slots
    )
    return slot << 32 | _phrase_fingerprints(words, end_positions, length) >> 32


@dataclass(frozen=True)
class _Searcher:
    item_ids: pa.Array
    item_words: Words
    by_length: list[_Patterns]

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "_Searcher":
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
        item_idx, positions = list_element_indices(words.per_text)
        lengths = np.minimum(words.per_text[item_idx], ngram_size)
        is_pattern_end = positions >= lengths - 1
        by_length = [
            _Patterns.of(
                words, np.flatnonzero(is_pattern_end & (lengths == length)), length
            )
            for length in np.unique(lengths).tolist()
        ]
        return cls(items["item_id"].combine_chunks(), words, by_length)

    def search(self, texts: pa.Array) -> pa.RecordBatch:
        words = Words.of(texts, ALPHANUMERIC)
        is_hit = np.zeros(len(words), bool)
        items_per_row = [np.zeros(0, np.int64)] * len(texts)
        for patterns in self.by_length:
            end_positions, pattern_idx = patterns.occurrences(words, self.item_words)
            for offset in range(patterns.length):
                is_hit[end_positions - offset] = True
            rows, starts = np.unique(words.text_of(end_positions), return_index=True)
            for row, row_patterns in zip(
                rows, np.split(pattern_idx, starts)[1:], strict=True
            ):
                items_per_row[row] = np.append(
                    items_per_row[row], patterns.items_of(row_patterns)
                )
        hits = np.flatnonzero(is_hit)
        rows = words.text_of(hits)
        item_ids = self.item_ids.take(np.concatenate(items_per_row))
        return pa.record_batch(
            {
                "n_words": words.per_text,
                "hits": to_list_array(
                    hits - words.offsets[rows], np.bincount(rows, None, len(texts))
                ),
                "item_ids": to_list_array(
                    item_ids, [len(row_items) for row_items in items_per_row]
                ),
            }
        )
