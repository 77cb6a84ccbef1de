"""Test that peak task memory for a long text or vector block is a small multiple of its size."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from offblock.llm.periodic_runs import RunCriteria
from offblock.llm.toxicity import maximal_segments
from offblock.llm.vector_codes import Codebooks
from tests.llm.support import random_text

NUM_WORDS = 120_000


def measure_peak_memory(func):
    """Return peak Python and NumPy memory in bytes, after a warm-up call to exclude imports."""
    func()
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("pattern", [[5], [1, -2], [2, -1], [-1]])
def test_segment_scan_memory_is_bounded_per_word(pattern):
    scores = np.resize(pattern, NUM_WORDS)
    assert (
        measure_peak_memory(lambda: maximal_segments(scores, np.array([0, NUM_WORDS])))
        < 64 * NUM_WORDS
    )


@pytest.mark.parametrize("repeats", [1, 24, NUM_WORDS])
def test_run_search_memory_is_bounded_for_many_scales_or_runs(repeats):
    words = random_text(random.Random(repeats), NUM_WORDS // repeats).split()
    texts = pa.array([" ".join(np.repeat(words, repeats))])
    assert measure_peak_memory(lambda: RunCriteria().apply(texts)) < 160 * NUM_WORDS


def test_codebook_assignment_memory_is_bounded_when_no_entry_is_pruned():
    codebooks = Codebooks(np.zeros((16, 256, 4), np.int64), scale=1)
    block = np.ones((16, 1024, 4), np.int64)
    assert measure_peak_memory(lambda: codebooks.assign(block)) < 32 * 2**20
