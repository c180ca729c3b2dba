"""Remove passages that stand earlier in the corpus, found by external induced sorting.

Texts are cut into short overlapping pieces, each around an anchor: the bytes of
smallest hash within the strings that begin in the piece.  Equal strings have equal
anchors at equal distances, so pieces dealt to shards by anchor bring all copies of
a string together.

A shard sorts its pieces' suffixes by induction, from right to left: the order of
the suffixes that begin at one distance from the anchor, dealt to a queue for each
preceding byte, is the order of those that begin one byte earlier.  Each suffix
carries the length of the prefix that it shares with the one before it, so runs of
equal strings can be read off.  Pieces and queues lie on disk where a shard is larger
than a task's memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkscope.llm.words import runs, text_bytes

ANCHOR = 24  # bytes of an anchor
SHARD_BYTES = 24 << 20  # text that is dealt to a shard; its pieces take about 3.5 times as much
_PLACE = np.uint64((1 << 22) - 1)
_CELLS = 1 << 24
_NO_ID = -(1 << 63)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes, put together from those of shorter runs."""
    h, span = _mix(data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), 1
    while span < size:
        step = min(span, size - span)
        h = _mix(h[:-step] * np.uint64(31) + h[step:])
        span += step
    return h


def least_of_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbours."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def cut(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Cut up to 4 MB of texts into pieces, strings of ``length`` bytes that share an anchor.

    Each piece begins at ``at`` and holds ``size`` such strings, the last one ending with
    it; its anchor lies ``left`` bytes in.
    """
    if len(data) < length:
        return {k: np.zeros(0, np.int64) for k in ("at", "size", "left", "anchor")}
    grams = window_hashes(data, ANCHOR)
    placed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchor = (least_of_windows(placed, length - ANCHOR + 1) & _PLACE).astype(np.int64)
    ends, edges = offsets[1:-1], np.zeros(len(anchor) + 1, np.int64)
    np.add.at(edges, np.clip(ends - length + 1, 0, len(anchor)), 1)
    np.add.at(edges, np.minimum(ends, len(anchor)), -1)
    whole = np.cumsum(edges[:-1]) == 0  # strings that don't run into the next text
    anchor[~whole] = -1
    at = np.flatnonzero(np.diff(anchor, prepend=-2))
    size = np.diff(at, append=len(anchor))
    at, size = at[whole[at]], size[whole[at]]
    return {"at": at, "size": size, "left": anchor[at] - at, "anchor": grams[anchor[at]].astype(np.int64)}


def _earliest(data: np.ndarray, found: dict[str, np.ndarray], doc: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Which pieces are the first of their kind; equal ones at the same place all are."""
    first = np.ones(len(doc), bool)
    _, which, often = np.unique(found["anchor"], return_inverse=True, return_counts=True)
    again = np.flatnonzero(often[which] > 1)
    again = again[np.lexsort((start[again], doc[again]))]
    seen: dict[tuple[int, bytes], tuple[int, int]] = {}
    columns = (found["at"][again], found["at"][again] + found["size"][again] + length - 1, found["left"][again], doc[again], start[again])
    for i, begin, end, left, *place in zip(again.tolist(), *(c.tolist() for c in columns), strict=True):
        first[i] = seen.setdefault((left, data[begin:end].tobytes()), place) == place
    return first


def _gather(data: np.ndarray, begin: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``data[begin[i]:begin[i] + n[i]]`` one after the other."""
    return data[np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)]


_COLUMNS = {"doc": "<i8", "text": "<i8", "start": "<i8", "left": "u1", "size": "u1"}
_ENTRY = {"anchor": "<u4", "doc": "<i8", "text": "<i8", "start": "<i8"}
_SPAN = ["doc", "text", "begin", "end"]
_PACKED = "shard long, n long, packed binary, copies binary"


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, dict[str, np.ndarray]]]:
    """Cut batches of (doc, text, content, ...): the batch, the bytes cut, and the pieces with their row and place."""
    step = 3 << 20
    for batch in runs(batches, "content", step):
        ids, texts = (batch.column(i).to_numpy() for i in (0, 1))
        whole, offsets = text_bytes(batch.column(2))
        for base in range(0, max(len(whole) - length + 1, 0), step):
            data = whole[base : base + step + length - 1]
            found = cut(data, np.unique(np.clip(offsets - base, 0, len(data))), length)
            row = np.searchsorted(offsets, found["at"] + base, side="right") - 1
            found |= {"row": row, "doc": ids[row], "text": texts[row], "start": found["at"] + base - offsets[row]}
            yield batch, data, found


def _pack(columns: dict[str, np.ndarray], kinds: dict[str, str], rows: np.ndarray) -> bytes:
    return b"".join(columns[k][rows].astype(t).tobytes() for k, t in kinds.items())


def _unpack(packed: bytes, kinds: dict[str, str], n: int) -> dict[str, np.ndarray]:
    columns, at = {}, 0
    for name, kind in kinds.items():
        columns[name] = np.frombuffer(packed, kind, n, at)
        at += columns[name].nbytes
    return columns


def _shard_row(shard: int, n: int, packed: bytes, copies: bytes = b"") -> pa.RecordBatch:
    held = len(packed).to_bytes(8, "little") + pa.compress(packed, "zstd", asbytes=True)
    return pa.RecordBatch.from_arrays([pa.array([v]) for v in (shard, n, held, copies)], ["shard", "n", "packed", "copies"])


def _by_shard(shard: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(shard, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []


class Waiting:
    """Packed rows of a shard, put aside in an unnamed file of this task until all have come."""

    def __init__(self):
        self.file, self.sizes = tempfile.TemporaryFile(), []

    def add(self, n: int, packed: bytes) -> None:
        self.file.write(packed)
        self.sizes.append((n, len(packed)))

    def read(self) -> Iterator[tuple[int, bytes]]:
        self.file.seek(0)
        for n, size in self.sizes:
            packed = self.file.read(size)
            yield n, pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def find_candidates(documents: DataFrame, length: int, shards: int) -> DataFrame:
    """Where pieces begin whose anchor occurs more than once (doc, text, start); others have no equal.

    Few anchors of different bytes count as one; that costs some sorting and loses nothing.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, found in _pieces(batches, length):
            _, first, which, often = np.unique(found["anchor"], return_index=True, return_inverse=True, return_counts=True)
            # Of an anchor that this block repeats, two pieces tell its shard so; the others needn't meet there.
            again = np.ones(len(which), bool)
            again[first] = False
            _, second = np.unique(which[again], return_index=True)
            again[np.flatnonzero(again)[second]] = False
            shard = np.where(again, found["start"], found["anchor"]) % shards
            found["anchor"] = np.where(again, 0, found["anchor"] >> 32 | 1)
            for mine in _by_shard(shard):
                yield _shard_row(int(shard[mine[0]]), len(mine), _pack(found, _ENTRY, mine))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, waiting = np.zeros(_CELLS, np.uint8), Waiting()
        for batch in batches:
            for _, n, packed, _ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                waiting.add(n, packed)
        for n, packed in waiting.read():
            cells, times = np.unique(_unpack(packed, _ENTRY, n)["anchor"] % _CELLS, return_counts=True)
            often[cells] = np.minimum(often[cells] + np.minimum(times, 2), 2)
        often[0] = 2
        for n, packed in waiting.read():
            entries = _unpack(packed, _ENTRY, n)
            found = often[entries["anchor"] % _CELLS] > 1
            yield pa.RecordBatch.from_arrays([pa.array(entries[k][found]) for k in ("doc", "text", "start")], ["doc", "text", "start"])

    dealt = documents.mapInArrow(pack, _PACKED).repartition(shards, "shard")
    return dealt.mapInArrow(search, "doc long, text long, start long")


def deal(candidates: DataFrame, length: int, shards: int) -> DataFrame:
    """The pieces that begin at ``starts`` for each shard, packed, and later copies found on the way."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, found in _pieces(batches, length):
            starts = batch.column(3)
            rows = np.repeat(np.arange(batch.num_rows), starts.value_lengths().to_numpy())
            chosen = np.isin(found["row"] << 40 | found["start"], rows << 40 | starts.flatten().to_numpy())
            found = {k: v[chosen] for k, v in found.items()}
            first = _earliest(data, found, found["doc"], found["start"], length)
            n, shard = found["size"] + length - 1, found["anchor"] % shards
            for mine in _by_shard(shard):
                keep, copy = mine[first[mine]], mine[~first[mine]]
                packed = _pack(found, _COLUMNS, keep) + _gather(data, found["at"][keep], n[keep]).tobytes()
                spans = np.stack([found["doc"][copy], found["text"][copy], found["start"][copy], found["start"][copy] + n[copy]])
                yield _shard_row(int(shard[mine[0]]), len(keep), packed, spans.astype("<i8").tobytes())

    return candidates.mapInArrow(pack, _PACKED)


def room(shape: int | tuple[int, int], kind: str, memory: int) -> np.ndarray:
    """An array of zeros, in an unnamed file of this task if it would take more than ``memory`` bytes."""
    if np.prod(shape, dtype=np.int64) * np.dtype(kind).itemsize <= memory:
        return np.zeros(shape, kind)
    with tempfile.TemporaryFile() as file:
        return np.memmap(file, kind, "w+", shape=shape)


class Shard:
    """Pieces lined up by their anchors: ``text[x]`` holds the bytes of all pieces at one distance from it."""

    def __init__(self, n: int, length: int, memory: int):
        self.n, self.length, self.memory, self.filled = n, length, memory, 0
        self.reach = length - ANCHOR + 1  # strings that can share an anchor
        self.columns = {k: room(n, t, memory) for k, t in _COLUMNS.items()}
        self.text = room((self.reach - 1 + length, n), "u1", memory)
        self.repeated = room((self.reach, n), "?", memory)

    def add(self, packed: bytes, n: int) -> None:
        """Take in ``n`` packed pieces."""
        to, given = slice(self.filled, self.filled + n), _unpack(packed, _COLUMNS, n)
        for name, values in given.items():
            self.columns[name][to] = values
        letters = np.frombuffer(packed, np.uint8, offset=sum(v.nbytes for v in given.values()))
        size = given["size"].astype(np.int64) + self.length - 1
        place = np.arange(len(self.text))[:, None] - (self.reach - 1) + given["left"].astype(np.int64)
        inside = (place >= 0) & (place < size)
        self.text[:, to] = np.where(inside, letters[np.where(inside, np.cumsum(size) - size + place, 0)], 0)
        self.filled = to.stop

    def sort(self, block: int) -> None:
        """Induce the order of the suffixes column by column and mark strings that also begin earlier."""
        order, shared = room(self.n, "<i8", self.memory), room(self.n, "i1", self.memory)
        for i in range(0, self.n, block):
            order[i : i + block] = np.arange(i, min(i + block, self.n))
        spare = room(self.n, "<i8", self.memory), room(self.n, "i1", self.memory)
        for x in range(len(self.text) - 1, -1, -1):
            self.induce(self.text[x], (order, shared), spare, block)
            (order, shared), spare = spare, (order, shared)
            if x < self.reach:
                self.mark(self.reach - 1 - x, order, shared, block)

    def induce(self, column: np.ndarray, given: tuple, queues: tuple, block: int) -> None:
        """Deal sorted suffixes to queues by the byte before them; read in turn, these are sorted again.

        The prefix that two neighbours of a queue share is one byte more than the least
        shared between them before.
        """
        held = sum(np.bincount(column[i : i + block], minlength=256) for i in range(0, self.n, block))
        free = np.cumsum(held) - held
        since = np.full(256, -1, np.int8)  # least shared since a queue's last suffix; none yet: nothing is shared
        for i in range(0, self.n, block):
            suffix, shared = given[0][i : i + block], given[1][i : i + block]
            byte = column[suffix]
            turn = np.argsort(byte, kind="stable")
            ends = np.cumsum(np.bincount(byte, minlength=256))
            until, after = np.minimum.accumulate(shared), np.append(np.minimum.accumulate(shared[::-1])[::-1], np.int8(127))
            present = np.flatnonzero(np.diff(ends, prepend=0))
            last = since.copy()
            since = np.minimum(since, until[-1])
            for b in present.tolist():
                mine = turn[ends[b - 1] if b else 0 : ends[b]]
                least = np.empty(len(mine), np.int8)
                least[0] = min(last[b], until[mine[0]])
                if len(mine) > 1:
                    least[1:] = np.minimum.reduceat(shared[: mine[-1] + 1], mine[:-1] + 1)
                since[b] = after[mine[-1] + 1]
                to = slice(free[b], free[b] + len(mine))
                queues[0][to], queues[1][to] = suffix[mine], np.minimum(least, self.length - 1) + 1
                free[b] = to.stop

    def mark(self, left: int, order: np.ndarray, shared: np.ndarray, block: int) -> None:
        """Mark the strings that begin ``left`` bytes before their anchor and equal an earlier one."""
        begin = 0
        while begin < self.n:
            end = min(begin + block, self.n)
            while end < self.n and shared[end] == self.length:  # a run of equal strings stays together
                end += 1
            equal = shared[begin:end] == self.length
            equal[0] = False
            member = equal.copy()
            member[:-1] |= equal[1:]
            run, piece = np.cumsum(~equal)[member], order[begin:end][member]
            begin = end
            skipped = self.columns["left"][piece].astype(np.int64) - left
            here = (skipped >= 0) & (skipped < self.columns["size"][piece])
            run, piece, skipped = run[here], piece[here], skipped[here]
            if not len(piece):
                continue
            first = np.flatnonzero(np.diff(run, prepend=-1))
            n = np.diff(first, append=len(run))
            doc, start = self.columns["doc"][piece], self.columns["start"][piece] + skipped
            later = doc > np.repeat(np.minimum.reduceat(doc, first), n)
            least = np.minimum.reduceat(np.where(later, np.iinfo(np.int64).max, start), first)
            later |= start > np.repeat(least, n)
            self.repeated[skipped[later], piece[later]] = True

    def spans(self, block: int) -> Iterator[pa.RecordBatch]:
        """The marked strings, neighbours joined."""
        for i in range(0, self.n, block):
            marked = self.repeated[:, i : i + block].T
            edges = np.diff(np.pad(marked.astype(np.int8), ((0, 0), (1, 1))), axis=1)
            (piece, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            doc, text, start = (self.columns[k][i : i + block][piece] for k in ("doc", "text", "start"))
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (doc, text, start + begin, start + end + self.length - 1)], _SPAN)


def find_repeats(candidates: DataFrame, length: int, shards: int, memory: int = 64 << 20, block: int = 1 << 20) -> DataFrame:
    """Spans (doc, text, begin, end) of bytes in strings that also begin earlier; spans can overlap."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = Waiting()
        for batch in batches:
            for _, n, packed, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                spans = np.frombuffer(copies, "<i8").reshape(4, -1)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in spans], _SPAN)
                waiting.add(n, packed)
        shard = Shard(sum(n for n, _ in waiting.sizes), length, memory)
        for n, packed in waiting.read():
            shard.add(packed, n)
        if shard.n:
            shard.sort(block)
            yield from shard.spans(block >> 4)

    # Many small parts even out what each task gets.
    dealt = deal(candidates, length, 8 * shards).repartition(shards, "shard")
    return dealt.mapInArrow(search, "doc long, text long, begin long, end long")


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also begins earlier in the corpus.

    Earlier means in a document of smaller doc_id, a whole number, or further to the
    front of the same one.  Texts are compared as they came, as UTF-8 bytes, each on its own.
    One row for each row of ``documents``: doc_id, n_bytes, spans (begin and end of what
    was removed, neighbours joined) and kept, the remaining bytes.

    Null and empty texts have no bytes.  Rows without doc_id come first.  Rows that share a
    doc_id are taken as one document: what they have in common at the same place stays.
    """
    if not ANCHOR < length <= 120:
        raise ValueError(f"length must be from {ANCHOR + 1} to 120")
    keys = [F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), F.xxhash64("text").alias("text")]
    rows = documents.select(*keys, F.col("text").cast("string").alias("content"), "doc_id")
    shards = (rows.agg(F.sum(F.octet_length("content"))).first()[0] or 0) // SHARD_BYTES + 1
    starts = find_candidates(rows, length, shards).groupBy("doc", "text").agg(F.collect_list("start").alias("starts"))
    # Both joins read the same columns, so that the texts are shuffled once.
    candidates = rows.join(starts, ["doc", "text"]).select("doc", "text", "content", "starts", "doc_id")
    spans = find_repeats(candidates, length, shards).groupBy("doc", "text")
    spans = spans.agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "content"):
            data, offsets = text_bytes(batch.column(1))
            edges = np.zeros(len(data) + 1, np.int64)
            for column, sign in ((2, 1), (3, -1)):
                lists = batch.column(column)
                shift = np.repeat(offsets[:-1], lists.value_lengths().fill_null(0).to_numpy())
                np.add.at(edges, lists.flatten().to_numpy() + shift, sign)
            covered = np.cumsum(edges[:-1]) > 0
            before, after = np.append(False, covered), np.append(covered, False)
            before[offsets] = after[offsets] = False
            begin = np.flatnonzero(covered & ~before[:-1])
            end = np.flatnonzero(covered & ~after[1:]) + 1
            first = np.searchsorted(begin, offsets)
            shift = np.repeat(offsets[:-1], np.diff(first))
            both = pa.StructArray.from_arrays([pa.array(begin - shift), pa.array(end - shift)], ["begin", "end"])
            left = np.append(0, np.cumsum(~covered))[offsets].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(left), pa.py_buffer(data[~covered])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(first, pa.int32()), both), kept],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    schema = f"doc_id {kind}, n_bytes long, spans array<struct<begin:long,end:long>>, kept binary"
    return rows.join(spans, ["doc", "text"], "left").select("doc_id", "content", "begins", "ends").mapInArrow(remove, schema)
