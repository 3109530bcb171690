"""Helpers for tasks that walk Arrow batches of long texts in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

SLICE_CHARS = 1 << 20


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text",
                limit: int = SLICE_CHARS, row: str | None = None) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Cut batches into runs of rows with about ``limit`` characters (one row at least).

    Yields the rows and their texts; a null text stays None. Where whole rows travel as the struct
    column ``row``, the text is taken from there and need not be sent twice.
    """
    for whole in batches:
        for at in range(0, len(whole), 512):
            batch = whole.slice(at, 512)
            texts = (batch.column(row).field(text) if row else batch.column(text)).to_pylist()
            first = held = 0
            for i, value in enumerate(texts):
                held += len(value) if value else 0
                if held >= limit:
                    yield batch.slice(first, i + 1 - first), texts[first:i + 1]
                    first, held = i + 1, 0
            if first < len(texts):
                yield batch.slice(first), texts[first:]
