"""Vectorised word tokenisation and shingling, operating directly on Arrow's UTF-8 buffers.

Words and shingles are identified by 64-bit fingerprints.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, inline

from offblock.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    list_element_indices,
    unaligned_view,
)

SLICE_BYTES = 1024 * 1024
SPACE = ord(" ")


def _build_translation_table(separators: str) -> bytes:
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


# Translation tables for tokenising. Each lower-cases A-Z and treats non-ASCII as word characters.
_ASCII = [chr(code) for code in range(128)]
NON_BLANK = _build_translation_table(string.whitespace)
ALPHANUMERIC = _build_translation_table(
    "".join(char for char in _ASCII if not char.isalnum())
)
ALPHABETIC = _build_translation_table(
    "".join(char for char in _ASCII if not char.isalpha())
)
# Like NON_BLANK, but preserves case.
VERBATIM = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))


def text_bytes(
    texts: pa.Array, translation: bytes | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes of all texts, each followed by a space, and the text offsets.

    Null texts are treated as empty. The buffer is padded with eight more spaces so that a 64-bit
    read can start at any byte of a text.
    """
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    offsets = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
    content = delimited.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
    return np.frombuffer((content + b" " * 8).translate(translation), np.uint8), offsets


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch."""

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes) -> "Words":
        """Tokenise texts using ``NON_BLANK``, ``ALPHANUMERIC``, ``ALPHABETIC`` or ``VERBATIM``."""
        data, text_offsets = text_bytes(texts, translation)
        bounds = np.flatnonzero(np.diff(data != SPACE, prepend=False)).reshape(-1, 2)
        return cls(data, bounds, np.searchsorted(bounds[:, 0], text_offsets))

    def __len__(self) -> int:
        return len(self.bounds)

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the translated bytes of the given words."""
        if not len(word_indices):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), self.bounds.size - 1, buffers
        )
        return words_and_gaps.take(2 * word_indices)

    def quoted(self, texts: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the original text of each word span. ``texts`` must be the tokenised batch."""
        raw_bytes = text_bytes(texts, None)[0]
        spans = zip(self.bounds[starts, 0], self.bounds[ends - 1, 1], strict=True)
        substrings = (
            raw_bytes[start:end].tobytes().decode(errors="replace")
            for start, end in spans
        )
        return pa.array(substrings, pa.string())

    def fingerprints(
        self, word_indices: np.ndarray | None = None, stem: int | None = None
    ) -> np.ndarray:
        """Hash the given words (all by default), using only the first ``stem`` bytes if set."""
        starts, ends = (
            self.bounds if word_indices is None else self.bounds[word_indices]
        ).T
        sizes = ends - starts if stem is None else np.minimum(ends - starts, stem)
        hashes = self._piece_prints(starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        extra_chunk_counts = (sizes[long_words] - 1) // 8
        parents, positions = list_element_indices(extra_chunk_counts)
        parents = long_words[parents]
        byte_offsets = 8 * (positions + 1)
        chunk_hashes = self._piece_prints(
            starts[parents] + byte_offsets, sizes[parents] - byte_offsets
        )
        hashes[long_words] += list_sums(
            chunk_hashes, lengths_to_offsets(extra_chunk_counts), np.uint64
        )
        return hashes

    def _piece_prints(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        chunks = unaligned_view(self.data, "<u8")[starts] << unused_bits
        return mix64(mix64(chunks) + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)


def shingle_sets(
    word_hashes: np.ndarray, words_per_text: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the text offsets.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    text_ids, positions = list_element_indices(words_per_text)
    words_after = words_per_text[text_ids] - positions - 1
    shingles = word_hashes.astype(np.uint64)
    for shift in range(1, width):
        next_hashes = np.roll(word_hashes, -shift).view(np.uint64) * (
            words_after >= shift
        )
        shingles = shingles * GOLDEN_GAMMA + next_hashes
    is_valid = (words_after >= width - 1) | (positions == 0)
    shingles = mix64(shingles[is_valid])
    text_ids = text_ids[is_valid]
    boundary_ids = np.arange(len(words_per_text) + 1)
    for start, end in pairwise(np.searchsorted(text_ids, boundary_ids).tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles) | run_start_mask(text_ids)
    return shingles[is_first], np.searchsorted(text_ids[is_first], boundary_ids)


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield row slices of up to roughly ``target_bytes`` each, without splitting any text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // target_bytes) + 1)
    for start, end in pairwise(
        np.unique(np.searchsorted(offsets, split_points)).tolist()
    ):
        yield slice(start, end)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            yield batch[row_slice]


def derive_text_columns(
    func: Callable[[pa.Array], pa.RecordBatch], schema: str
) -> Column:
    """Apply ``func`` to the ``text`` column in small slices and return the columns it produces.

    The result is wrapped in a generator expression so that filtering on these columns does not
    make Spark evaluate the UDF twice.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts, SLICE_BYTES)
        return pa.concat_arrays(
            [func(texts[row_slice]).to_struct_array() for row_slice in slices]
        )

    return inline(array(arrow_udf(apply_in_slices, schema)("text")))
