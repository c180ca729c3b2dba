"""Token files: documents as token ids in Arrow files that a training loop reads without copying.

A shard is an Arrow IPC file whose record batches hold fixed-size lists:
``ids`` (sequences of equal length) and ``mask`` (true where a token is, false
where the shard's last sequence is filled up).  Any sequence can be mapped
into memory by its number alone.  Beside it a small file lists the shard's
documents with the place of their first token.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkscope.llm.storage import filesystem, keep, publish
from shrinkscope.llm.words import NOT_SPACE, runs, split_words

#: A word that the tokenizer surely cuts into letters and then other signs, and changes only by lower-casing.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?%*#&$)\-]*)")
FILES = "shard int, path string, documents_path string, n_documents long, n_tokens long"


class TextEncoder:
    """Token ids of many texts at once, equal to the tokenizer's own, without special tokens.

    For tokenizers that drop white space: a text's ids are then its words'
    ids in a row, so that each different word is encoded once a batch.
    Letters of common alphabets go to the vocabulary model directly; any other
    word takes the tokenizer's whole way.
    """

    def __init__(self, path: str, most_kept: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.most_kept = Tokenizer.from_file(path), most_kept
        self.model, self.kept = self.tokenizer.model, {}
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(i) for i in (*range(33, 127), *range(0xC0, 0x100))]
        self.in_bytes = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in letters}
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != [*self.word("a"), *self.word("b")]:
            raise ValueError(f"{path}: this tokenizer keeps white space, so words can't be encoded one by one")

    def piece(self, text: str) -> tuple[int, ...]:
        ids = self.kept.get(text)
        if ids is None:
            if len(self.kept) >= self.most_kept:
                self.kept.clear()
            ids = self.kept[text] = tuple(t.id for t in self.model.tokenize(text.translate(self.in_bytes)))
        return ids

    def word(self, text: str) -> tuple[int, ...]:
        if plain := PLAIN.fullmatch(text):
            letters, signs = plain.groups()
            ids = self.piece(letters.lower()) if letters else ()
            return ids + self.piece(signs) if signs else ids
        return tuple(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, each text followed by ``end_id``; and how many each text has."""
        words = split_words(texts, NOT_SPACE, lower=False)
        coded = words.strings().dictionary_encode()
        ids = [self.word(w) for w in coded.dictionary.to_pylist()] + [(end_id,)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for word in ids for i in word), np.uint32, int(sizes.sum()))
        # The end follows each text's last word.
        which = np.insert(coded.indices.to_numpy(), words.first[1:], len(ids) - 1)
        length = sizes[which]
        ends = np.cumsum(length)
        begins = np.cumsum(sizes) - sizes
        every = flat[np.repeat(begins[which] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
        last = words.first[1:] + np.arange(len(texts))
        return every, np.diff(ends[last], prepend=0) if len(texts) else np.zeros(0, np.int64)


class ShardWriter:
    """Writes ids as sequences of ``length``; a batch holds ``per_batch`` of them.

    Ids take two bytes where the vocabulary allows it, else four.
    """

    def __init__(self, sink, length: int, per_batch: int, vocabulary: int):
        self.length, self.size = length, length * per_batch
        self.kind = np.uint16 if vocabulary <= 1 << 16 else np.uint32
        ids = pa.list_(pa.from_numpy_dtype(self.kind), length)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self.file, self.waiting, self.held = ipc.new_file(sink, self.schema), [], 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.held += len(ids)
        if self.held >= self.size:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % self.size
            for i in range(0, whole, self.size):
                self._write(ids[i : i + self.size], self.size)
            self.waiting, self.held = [ids[whole:].copy()], len(ids) - whole

    def close(self) -> None:
        if self.held:
            ids = np.concatenate(self.waiting)
            filled = -len(ids) % self.length
            self._write(np.concatenate([ids, np.zeros(filled, self.kind)]), len(ids))
        self.file.close()

    def _write(self, ids: np.ndarray, n: int) -> None:
        columns = [pa.array(ids), pa.array(np.arange(len(ids)) < n)]
        self.file.write_batch(
            pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns], schema=self.schema
            )
        )


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048, per_batch: int = 64,
    order: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Encode the whole ``text`` of every row and write shards to ``folder`` in ascending ``order``.

    Shard after shard holds the documents in that order (rows that are equal in
    it in any order, nulls first), each followed by ``end_id``; a null text has
    the end alone.  ``tokenizer`` is the path of a tokenizer file
    that all executors have.  Returns the shards (see ``FILES``).
    """
    keys = [F.col(name).alias(f"order_{i}") for i, name in enumerate(order)]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *keys)
    keys = [f"order_{i}" for i in range(len(order))]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in runs(batches, "text", 3 << 20):
            if encoder is None:
                encoder, shard = TextEncoder(tokenizer), TaskContext.get().partitionId()
                store, root = filesystem(folder)
                store.create_dir(root, recursive=True)
                name = f"{shard:06d}-{uuid.uuid4().hex}"
                sink = store.open_output_stream(f"{root}/{name}.open")
                index_sink = store.open_output_stream(f"{root}/{name}.documents.open")
                schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
                vocabulary = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
                out, index, documents, tokens = ShardWriter(sink, length, per_batch, vocabulary), ipc.new_file(index_sink, schema), 0, 0
            ids, counts = encoder.encode(batch.column(1), end_id)
            out.add(ids)
            starts = tokens + np.cumsum(counts) - counts
            index.write_batch(pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts), pa.array(counts)], schema=schema))
            documents, tokens = documents + len(counts), tokens + len(ids)
        if encoder is not None:
            for file in (out, sink, index, index_sink):
                file.close()
            publish(store, f"{root}/{name}.open", f"{root}/{name}.arrow")
            publish(store, f"{root}/{name}.documents.open", f"{root}/{name}.documents.arrow")
            row = (shard, f"{folder}/{name}.arrow", f"{folder}/{name}.documents.arrow", documents, tokens)
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                ["shard", "path", "documents_path", "n_documents", "n_tokens"],
            )

    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return keep(ordered.select("doc_id", "text").mapInArrow(write, FILES), "token-shards")


class TokenFile:
    """A shard for a training loop: ``file[i]`` is sequence i's ids and mask, as views of the mapped file."""

    def __init__(self, path: str):
        store, name = filesystem(path)
        self.source = pa.memory_map(name) if store.type_name == "local" else store.open_input_file(name)
        self.file = ipc.open_file(self.source)
        self.batches = self.file.num_record_batches
        self.per_batch = self.file.get_batch(0).num_rows if self.batches else 0

    def __len__(self) -> int:
        return (self.batches - 1) * self.per_batch + self.file.get_batch(self.batches - 1).num_rows if self.batches else 0

    def __getitem__(self, i: int) -> tuple[pa.Array, pa.Array]:
        if not 0 <= i < len(self):
            raise IndexError(i)
        batch = self.file.get_batch(i // self.per_batch)
        return batch.column(0)[i % self.per_batch].values, batch.column(1)[i % self.per_batch].values

    def tokens(self) -> Iterator[np.ndarray]:
        """The shard's tokens batch by batch, without the filled places."""
        for i in range(self.batches):
            ids, mask = (c.flatten().to_numpy(zero_copy_only=False) for c in self.file.get_batch(i).columns)
            yield ids if mask[-1] else ids[mask]


def read_documents(files: DataFrame) -> DataFrame:
    """Each document of the shards: doc_id, start (tokens of all documents before it), n_tokens, ids_crc32.

    The checksum is that of the document's ids as little-endian unsigned
    32-bit integers, read from the shard.
    """
    spark = files.sparkSession
    shards, start = [], 0
    for s in sorted(files.collect(), key=lambda s: s.shard):  # a row for each writing task
        shards.append((s.path, s.documents_path, start))
        start += s.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, documents_path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = filesystem(documents_path)
                with store.open_input_file(name) as source:
                    index, parts = ipc.open_file(source), TokenFile(path).tokens()
                    held = np.zeros(0, np.uint32)
                    for i in range(index.num_record_batches):
                        documents = index.get_batch(i)
                        counts = documents.column(2).to_numpy()
                        need, more = int(counts.sum()), [held]
                        have = len(held)
                        while have < need:
                            more.append(next(parts))
                            have += len(more[-1])
                        held = np.concatenate(more).astype("<u4", copy=False)
                        ends = np.cumsum(counts)
                        checks = [zlib.crc32(held[a:b]) for a, b in zip(ends - counts, ends, strict=True)]
                        held = held[need:]
                        yield pa.RecordBatch.from_arrays(
                            [documents.column(0), pa.array(documents.column(1).to_numpy() + start), documents.column(2), pa.array(checks, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    table = spark.createDataFrame(shards, "path string, documents_path string, start long")
    return table.repartition(max(1, len(shards))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
