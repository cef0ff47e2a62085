"""Reading and building Arrow columns part by part, so that a Python worker holds little at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_CHARS = 1_000_000


def slices(texts: pa.Array, chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in lists of about ``chars`` characters, null ones as empty; a longer text is alone in its list."""
    held, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if held and size + len(text) > chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def binary_column(rows: Iterable[bytes | None]) -> pa.Array:
    """A BINARY column from values that are needed only one by one: they are copied once, into the column's own buffer."""
    data, ends, present = bytearray(), [0], []
    for row in rows:
        data += row or b""
        ends.append(len(data))
        present.append(row is not None)
    known = None if all(present) else pa.py_buffer(np.packbits(present, bitorder="little"))
    if ends[-1] > np.iinfo(np.int32).max:
        raise OverflowError("a batch of rows holds more than 2 GiB; lower spark.sql.execution.arrow.maxRecordsPerBatch")
    return pa.Array.from_buffers(pa.binary(), len(present), [known, pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(data)])
