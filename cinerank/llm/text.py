"""Texts and words: shared patterns, and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A run of ASCII white space, and a word: a run of anything else.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text that a task holds as words at one time (a longer text is held alone).
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches by rows so that each piece holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts in order, each with the position of its text; null counts as empty.

    ``lower`` turns A-Z into a-z and leaves other letters as they are.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words, rows = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(words), 0)
    return rows.filter(full).to_numpy(zero_copy_only=False), words.filter(full)


def take_runs(values: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``chosen`` runs of ``values`` one after the other, and their lengths; ``lengths`` cuts ``values`` into runs."""
    starts = np.cumsum(lengths) - lengths
    each = lengths[chosen]
    before = np.cumsum(each) - each
    return values[np.arange(each.sum()) + np.repeat(starts[chosen] - before, each)], each
