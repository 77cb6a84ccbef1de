"""Replace spans of text while preserving all other bytes and columns."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from offblock.llm.words import text_bytes, derive_text_columns


def replace_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray, replacement: str
) -> pa.Array:
    """Replace each span with ``replacement``, returning null for texts that have no spans.

    Spans must be sorted and non-overlapping, and use the same byte offsets as ``Words.bounds``.
    """
    buffer, offsets = text_bytes(texts, None)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    changed_indices, first_span_indices = np.unique(text_indices, return_index=True)
    spans_by_text = np.split(np.column_stack([starts, ends]), first_span_indices)[1:]
    results = [None] * len(texts)
    view = memoryview(buffer)
    for i, spans in zip(changed_indices, spans_by_text, strict=True):
        unchanged_ranges = np.r_[offsets[i], spans.ravel(), offsets[i + 1] - 1].reshape(
            -1, 2
        )
        segments = (view[start:end] for start, end in unchanged_ranges.tolist())
        results[i] = replacement.encode().join(segments).decode(errors="replace")
    return pa.array(results, pa.string())


def rewrite_texts(
    documents: DataFrame, rewrite: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Apply ``rewrite`` to ``text`` without a shuffle, preserving all rows and other columns.

    The original text is kept where ``rewrite`` returns null.
    """
    new_text_col = derive_text_columns(
        lambda texts: pa.record_batch({"new": rewrite(texts)}), "new string"
    )
    with_new_text = documents.select(struct("*").alias("row"), new_text_col)
    updated_row = col("row").withField("text", coalesce("new", "row.text"))
    return with_new_text.select(updated_row.alias("row")).select("row.*")
