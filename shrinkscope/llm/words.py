"""Words of many texts at once, as Arrow and numpy arrays.

A text column's bytes are looked at as one array, so that cutting a batch
into words costs a few array passes instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_ALL = np.arange(256)
#: Bytes that belong to words when ASCII white space separates them.
NOT_SPACE = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
#: Bytes that belong to words of lower-cased text: digits, a-z and everything beyond ASCII.
ALPHANUMERIC = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass
class Words:
    """Words of a run of texts, in order.

    ``data`` holds the texts' bytes (lower-cased if asked for); word i is
    ``data[starts[i]:ends[i]]``; text j has the words from ``first[j]`` to
    ``first[j + 1]``, and the bytes from ``offsets[j]`` to ``offsets[j + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def strings(self) -> pa.Array:
        lengths = np.zeros(len(self.starts) + 1, np.int32)
        np.cumsum(self.ends - self.starts, out=lengths[1:])
        letters = self.data[self.inside]
        return pa.Array.from_buffers(
            pa.string(), len(self.starts), [None, pa.py_buffer(lengths), pa.py_buffer(letters)]
        )

    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and where each text begins; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, members: np.ndarray, lower: bool = True) -> Words:
    """Cut texts into maximal runs of the bytes that ``members`` marks; A-Z become a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)
    inside = members[data]
    n = len(data)
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:n])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, offsets, inside, starts, ends, np.searchsorted(starts, offsets))


def runs(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts take about ``most_bytes`` at most (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def sum_runs(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[j]:first[j + 1]]``; whole numbers stay exact."""
    if values.dtype.kind == "f":
        out = np.zeros(len(first) - 1)
        full = np.flatnonzero(np.diff(first))
        if len(full):
            out[full] = np.add.reduceat(values, first[full])
        return out
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
