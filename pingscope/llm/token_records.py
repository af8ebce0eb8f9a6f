"""Token ids as length-delimited records in binary files, with an offset index.

A record is one document's ids, framed like this (little-endian)::

    uint64  length of the payload in bytes
    uint32  masked CRC-32 of those eight bytes
    payload ids as uint16, or uint32 if the vocabulary needs it
    uint32  masked CRC-32 of the payload

The index is a Parquet table (id, file, part, offset, n_tokens, start) that
lets readers fetch records in any order.  It names only files of tasks that
succeeded; what a failed or repeated task wrote is never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from pingscope.llm.store import keep
from pingscope.llm.words import NOT_SPACE, boundaries, span_hashes, text_slices

#: Bytes of a record before and after its payload.
HEAD, TAIL = 12, 4
_BYTES = np.arange(256)
_ALNUM = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A)
_MARK = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_ALNUM & (_BYTES != ord("'"))
_REMEMBERED = 500_000


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that data that holds checksums checks well."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around its payload."""
    size = struct.pack("<Q", len(payload))
    return size + struct.pack("<I", masked_crc(size)) + payload + struct.pack("<I", masked_crc(payload))


def unframe(record: bytes) -> bytes | None:
    """The payload of a record, or None if the record is damaged."""
    payload = record[HEAD:-TAIL]
    return payload if record == frame(payload) else None


class Encoder:
    """Token ids of texts, with ``end_id`` after each.

    ``by_word`` is for tokenizers that ignore case and white space and split
    punctuation from letters: each distinct word is then encoded once and
    remembered, with the same ids as for whole texts.  Texts that spell one of
    the tokenizer's added tokens, such as ``<|endoftext|>``, are encoded whole.
    """

    def __init__(self, path: str, end_id: int, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.end, self.by_word = end_id, by_word
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added) or b"(?!)", re.IGNORECASE)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.used = np.zeros(1 << 16, self.dtype), 0
        self.first, self.count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        encoded = self._encode(words)
        flat = np.array([i for ids in encoded for i in ids], self.dtype)
        counts = np.array([len(ids) for ids in encoded], np.int64)
        at = len(self.known)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while at + len(words) > len(self.first):
            self.first, self.count = (np.concatenate([x, np.zeros_like(x)]) for x in (self.first, self.count))
        self.ids[self.used:self.used + len(flat)] = flat
        self.first[at:at + len(words)] = self.used + np.cumsum(counts) - counts
        self.count[at:at + len(words)] = counts
        self.used += len(flat)
        self.known.update(zip(hashes, range(at, at + len(words))))

    def _by_word(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        # Punctuation is cut off where it meets an ASCII letter or digit; there a token always ends.
        letter, mark = _ALNUM[data], _MARK[data]
        cuts = np.flatnonzero(letter[:-1] & mark[1:] | mark[:-1] & letter[1:]) + 1
        starts, ends = boundaries(NOT_SPACE[data], np.concatenate([offsets, cuts]))
        hashes, at, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > _REMEMBERED:
            self._forget()
        hashes = hashes.tolist()
        new = [i for i, h in enumerate(hashes) if h not in self.known]
        if new:
            self._learn([hashes[i] for i in new], [data[starts[at[i]]:ends[at[i]]].tobytes().decode("utf-8") for i in new])
        word = np.array([self.known[h] for h in hashes], np.int64)[word]
        count = self.count[word]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.first[word] - total[:-1], count) + np.arange(total[-1])]
        bounds = total[np.searchsorted(starts, offsets)]
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.append(ids[a:b], self.dtype.type(self.end))

    def _whole(self, data: np.ndarray, spans: Iterable[tuple[int, int]]) -> Iterator[np.ndarray]:
        for ids in self._encode([data[a:b].tobytes().decode("utf-8") for a, b in spans]):
            yield np.array([*ids, self.end], self.dtype)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text in turn; null counts as empty."""
        for _, data, offsets in text_slices(texts):
            spans = pairwise(offsets.tolist())
            if self.by_word:
                for (a, b), ids in zip(spans, self._by_word(data, offsets)):
                    yield from self._whole(data, [(a, b)]) if self.added.search(data, a, b) else [ids]
            else:
                yield from self._whole(data, spans)


@cache
def encoder(path: str, end_id: int, by_word: bool) -> Encoder:
    """The encoder that all tasks of a worker process share."""
    return Encoder(path, end_id, by_word)


def _write(folder: str, tokenizer: str, end_id: int, by_word: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        part, offset, start = TaskContext.get().partitionId(), 0, 0
        name = f"part-{part:05d}-{uuid.uuid4().hex}.rec"
        encode = encoder(tokenizer, end_id, by_word).encode
        out = None
        for batch in batches:
            offsets, counts, starts = [], [], []
            out = out or files.open_output_stream(f"{root}/{name}")
            for ids in encode(batch.column(1)):
                record = frame(ids.tobytes())
                out.write(record)
                offsets.append(offset)
                counts.append(len(ids))
                starts.append(start)
                offset += len(record)
                start += len(ids)
            n = len(offsets)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([name] * n, pa.string()), pa.array([part] * n, pa.int32()), *(pa.array(x, pa.int64()) for x in (offsets, counts, starts))],
                                             ["id", "file", "part", "offset", "n_tokens", "inside"])
        if out:
            out.close()
    return run


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, by_word: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of every text to record files in ``folder``, in order of ``id``.

    ``folder`` is an existing folder or uri that all workers reach.  Returns
    the offset index, one row per document; ``start`` counts the ids of all
    documents before it.  Null and empty texts hold only the end id.  Rows
    without an id come first, and rows with equal ids in any order.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    index = keep(rows.mapInArrow(_write(folder, tokenizer, end_id, by_word), f"id {id_type}, file string, part int, offset bigint, n_tokens bigint, inside bigint"), "written-records")
    files = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("total"))  # one row per file
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return keep(index.join(files, "file").select("id", "file", "part", "offset", "n_tokens", (F.col("before") + F.col("inside")).alias("start")), "record-index")


def _read(folder: str, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            values, bounds = [], [0]
            for file, offset, n in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "n_tokens"))):
                if file != name:
                    name, source = file, files.open_input_file(f"{root}/{file}")
                payload = unframe(source.read_at(HEAD + n * np.dtype(dtype).itemsize + TAIL, offset))
                if payload is None:
                    raise ValueError(f"damaged record at {offset} in {file}")
                values.append(np.frombuffer(payload, dtype).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.binary())], [*batch.schema.names, "ids"])
    return run


def read_records(index: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Fetch the records that ``index`` names; adds ``ids``, as little-endian uint32.

    The index may be filtered or shuffled first.  A damaged record raises an error.
    """
    dtype = encoder(tokenizer, end_id, False).dtype.str
    return index.mapInArrow(_read(folder, dtype), index.select("*", F.lit(b"").alias("ids")).schema)
