"""An n-gram model shard, stored as a trie whose levels are Elias-Fano sequences.

Each level stores the last word ID of its n-grams, grouped by parent. Every sibling list is offset
by the preceding value, so the whole level is monotonic, as are the pointers from contexts to their
child lists. Looking up a word in a context then takes a single successor search (Pibiri and
Venturini, "Efficient Data Structures for Massive N-Gram Datasets", 2017).
"""

import posixpath
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs

from offblock.llm.arrays import (
    distinct_rows,
    lengths_to_offsets,
    run_start_mask,
    unaligned_view,
)

Arrays = dict[str, np.ndarray]

PAD_WORD_ID = 0

# Absolute discount for n-grams of order 3 and above, reserving probability mass for unseen words.
DISCOUNT = 0.9

# Probabilities are quantised to one byte, with finer resolution near 1, where most of the mass is.
CERTAIN, IMPOSSIBLE = 0, 255
_LOG10_RANGE = 14
PROBABILITY_OF_CODE = np.append(
    10 ** (-_LOG10_RANGE * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0
)


def prior_strength(context_counts: np.ndarray) -> np.ndarray:
    """Return the pseudo-count of the unigram prior for each one-word context.

    It scales like the number of distinct words that follow a context of this frequency (Heaps'
    law). Unlike that number, it is available on every shard that holds some of those words.
    """
    return 4 * np.maximum(context_counts, 1) ** 0.75


def backoff_weight(context_counts: np.ndarray) -> np.ndarray:
    """Return the probability mass that each one-word context assigns to the unigram model."""
    strength = prior_strength(context_counts)
    return strength / (context_counts + strength)


def _quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    scaled = np.sqrt(np.minimum(-np.log10(probabilities) / _LOG10_RANGE, 1))
    return np.round(scaled * (IMPOSSIBLE - 1)).astype(np.uint8)


class EliasFano:
    """A sorted integer sequence stored as packed low bits and unary high bits, read in place."""

    def __init__(self, arrays: Arrays, name: str):
        self._width = int(arrays[f"{name}.width"][0])
        self._lows = unaligned_view(arrays[f"{name}.low"], "<i8")
        # A task runs about as many queries as there are values, so precompute select once.
        self._bits = np.unpackbits(arrays[f"{name}.high"]).view(bool)
        self._ones = np.flatnonzero(self._bits)

    @staticmethod
    def encode(values: np.ndarray, name: str) -> Arrays:
        """Encode a non-empty sorted sequence as arrays whose keys are prefixed with ``name``."""
        width = max(0, int(values[-1] // len(values)).bit_length() - 1)
        set_bits = (values >> width) + np.arange(len(values))
        high_bits = np.zeros(set_bits[-1] + 2, bool)
        high_bits[set_bits] = True
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        low_bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        return {
            f"{name}.width": np.array([width]),
            f"{name}.low": np.pad(np.packbits(low_bits, bitorder="little"), (0, 8)),
            f"{name}.high": np.packbits(high_bits),
        }

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices) << self._width | self._low(indices)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or the length if there is none."""
        zeros = np.flatnonzero(~self._bits)
        bucket_starts = np.concatenate(
            [[0], zeros - np.arange(len(zeros)), [len(self._ones)]]
        )
        buckets = np.minimum(values >> self._width, len(zeros))
        # The high bits select a bucket. Decode low bits only for queried buckets, once each.
        is_queried = np.zeros(len(zeros) + 1, bool)
        is_queried[buckets] = True
        candidates = np.flatnonzero(np.repeat(is_queried, np.diff(bucket_starts)))
        indices = np.append(candidates, len(self._ones))[
            np.searchsorted(self[candidates], values)
        ]
        return np.minimum(indices, bucket_starts[buckets + 1])

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._lows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1
        )


def build_trie(
    words: Sequence[np.ndarray], counts: np.ndarray, first_word_counts: np.ndarray
) -> Arrays:
    """Build the trie from distinct, sorted n-grams, padded with ``PAD_WORD_ID`` at a text's end.

    The shard must hold all n-grams that start with any of its bigrams. N-grams with the same first
    word are spread over all shards, so ``first_word_counts`` supplies that word's corpus count.
    """
    arrays, num_contexts = {}, 1
    rows = np.arange(len(counts))
    parents = np.zeros(len(counts), np.int64)
    for level, column in enumerate(words):
        unpadded = np.flatnonzero(column[rows] != PAD_WORD_ID)
        rows, parents = rows[unpadded], parents[unpadded]
        is_new_node = run_start_mask(parents) | run_start_mask(column[rows])
        node_starts = np.flatnonzero(is_new_node)
        node_words = column[rows[node_starts]]
        node_parents = parents[node_starts]
        node_counts = np.diff(
            lengths_to_offsets(counts[rows])[np.append(node_starts, len(rows))]
        )
        pointers = lengths_to_offsets(np.bincount(node_parents, minlength=num_contexts))
        deltas = np.where(
            run_start_mask(node_parents), node_words, np.diff(node_words, prepend=0)
        )
        arrays |= EliasFano.encode(lengths_to_offsets(deltas), f"{level}.words")
        arrays |= EliasFano.encode(pointers, f"{level}.pointers")
        if level == 0:
            context_counts = first_word_counts[rows[node_starts]]
        elif level == 1:
            smoothed_totals = (context_counts + prior_strength(context_counts))[
                node_parents
            ]
            arrays[f"{level}.probability"] = _quantise_probabilities(
                node_counts / smoothed_totals
            )
        else:
            context_counts = np.diff(lengths_to_offsets(node_counts)[pointers])
            backoff_weights = np.where(
                context_counts > 0,
                DISCOUNT * np.diff(pointers) / np.maximum(context_counts, 1),
                1,
            )
            discounted_probs = (node_counts - DISCOUNT) / context_counts[node_parents]
            arrays[f"{level}.backoff"] = _quantise_probabilities(backoff_weights)
            arrays[f"{level}.probability"] = _quantise_probabilities(discounted_probs)
        parents = np.cumsum(is_new_node) - 1
        num_contexts = len(node_words)
    return arrays


def lookup_ngrams(arrays: Arrays, words: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the quantised probabilities and backoff weights along each n-gram's trie path.

    The first array holds the probability of the second word. Each later word adds the backoff
    weight of its context, followed by its own probability. N-grams are traversed in sorted order,
    so each level is read sequentially and a shared context is looked up only once.
    """
    unique_indices, inverse = distinct_rows(words)
    num_unique = len(unique_indices)
    codes, rows, nodes = [], np.arange(num_unique), np.zeros(num_unique, np.int64)

    def append_codes(name: str, default: int) -> None:
        if name in arrays:
            ngram_codes = np.full(num_unique, default, np.uint8)
            ngram_codes[rows] = arrays[name][nodes]
            codes.append(ngram_codes[inverse])

    for level, column in enumerate(words):
        append_codes(f"{level}.backoff", CERTAIN)
        word_ids = column[unique_indices[rows]]
        is_new_query = run_start_mask(nodes) | run_start_mask(word_ids)
        query_starts = np.flatnonzero(is_new_query)
        children = _find_children(
            arrays, level, nodes[query_starts], word_ids[query_starts]
        )[np.cumsum(is_new_query) - 1]
        matched = np.flatnonzero(children >= 0)
        rows, nodes = rows[matched], children[matched]
        append_codes(f"{level}.probability", IMPOSSIBLE)
    return codes


def _find_children(
    arrays: Arrays, level: int, contexts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return the child node for each (context, word) pair, or -1 if it is not in the trie."""
    pointers = EliasFano(arrays, f"{level}.pointers")
    sequence = EliasFano(arrays, f"{level}.words")
    is_new_context = run_start_mask(contexts)
    unique_contexts = contexts[np.flatnonzero(is_new_context)]
    inverse = np.cumsum(is_new_context) - 1
    base_indices = pointers[unique_contexts]
    last_indices = pointers[unique_contexts + 1]
    targets = sequence[base_indices][inverse] + words
    indices = np.minimum(sequence.successor(targets), last_indices[inverse])
    return indices * ((words != PAD_WORD_ID) & (sequence[indices] == targets)) - 1


def write_arrays(location: str, arrays: Arrays) -> None:
    """Write an uncompressed Arrow file via a temporary path, so task retries expose no partial file."""
    list_arrays = [
        pa.LargeListArray.from_arrays([0, len(array)], array)
        for array in arrays.values()
    ]
    batch = pa.record_batch(list_arrays, list(arrays))
    filesystem, path = _resolve_filesystem(location)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def mmap_arrays(location: str) -> Arrays:
    """Load arrays from an Arrow file, memory-mapping local files and fetching remote ones."""
    filesystem, path = _resolve_filesystem(location)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow filesystem and path."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
