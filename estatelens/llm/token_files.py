"""Token ids in seekable compressed files.

A file is a run of independent zstandard frames, each with whole documents,
then a skippable frame with the document index, then a skippable frame with
the seek table: compressed size, size and checksum of every frame, in the
layout of the zstandard seekable format. Ordinary zstandard tools can
decompress the file; a reader of one document decompresses only its frame.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatelens.llm.common import read_table, saved
from estatelens.workspace import shared_root

FRAME_BYTES = 1 << 20
_INDEX_MAGIC, _SEEK_MAGIC, _FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("frame", "<u4"), ("at", "<u8"), ("n", "<u8")])


class TokenFileWriter:
    """Writes documents' ids to a stream; ``close`` adds the index and the seek table."""

    def __init__(self, stream: BinaryIO, dtype: str):
        self.stream, self.dtype = stream, np.dtype(dtype)
        self.pack = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.index: list[tuple] = []
        self.buffer = bytearray()

    def add(self, doc_id: int | None, ids: bytes) -> None:
        at, n = len(self.buffer) // self.dtype.itemsize, len(ids) // self.dtype.itemsize
        self.index.append((doc_id or 0, doc_id is not None, len(self.frames), at, n))
        self.buffer += ids
        if len(self.buffer) >= FRAME_BYTES:
            self._frame()

    def _frame(self) -> None:
        data = bytes(self.buffer)
        packed = self.pack.compress(data)
        self.stream.write(packed)
        self.frames.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.buffer.clear()

    def close(self) -> None:
        if self.buffer:
            self._frame()
        index = self.dtype.str.encode() + self.pack.compress(np.array(self.index, _INDEX).tobytes())
        self.stream.write(struct.pack("<II", _INDEX_MAGIC, len(index)) + index)
        self.frames.append(struct.pack("<III", len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), 0x80, _FOOTER_MAGIC)
        self.stream.write(struct.pack("<II", _SEEK_MAGIC, len(table)) + table)


class TokenFile:
    """Reads single documents, or all in order, from a seekable stream of known size."""

    def __init__(self, stream: BinaryIO, size: int):
        self.stream = stream
        frames, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != _FOOTER_MAGIC:
            raise ValueError("not a token file")
        table = self._read(size - 9 - 12 * frames, 12 * frames)
        self.frames = np.frombuffer(table, "<u4").reshape(-1, 3)
        self.starts = np.r_[0, np.cumsum(self.frames[:, 0], dtype=np.int64)]
        index = self._read(int(self.starts[-2]) + 8, int(self.frames[-1, 0]) - 8)
        self.dtype = np.dtype(index[:3].decode())
        self.index = np.frombuffer(zstandard.ZstdDecompressor().decompress(index[3:]), _INDEX)
        self.last: tuple[int, np.ndarray] = (-1, np.empty(0, self.dtype))

    def _read(self, at: int, n: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(n)

    def _frame(self, frame: int) -> np.ndarray:
        if self.last[0] != frame:
            packed, size, checksum = (int(x) for x in self.frames[frame])
            data = zstandard.ZstdDecompressor().decompress(self._read(int(self.starts[frame]), packed), max_output_size=size)
            if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {frame} is damaged")
            self.last = frame, np.frombuffer(data, self.dtype)
        return self.last[1]

    def __len__(self) -> int:
        return len(self.index)

    def __getitem__(self, row: int) -> tuple[int | None, np.ndarray]:
        """Id and token ids of the document at a place of the file."""
        entry = self.index[row]
        at = int(entry["at"])
        ids = self._frame(int(entry["frame"]))[at : at + int(entry["n"])]
        return int(entry["doc_id"]) if entry["has_id"] else None, ids


class TextEncoder:
    """Token ids of texts with a tokenizer of the ``tokenizers`` library, as packed integers.

    A byte-level tokenizer starts a new token at a space before a visible
    character, so the pieces between such spaces are encoded once and
    remembered. Texts with other runs of white space or with the string of a
    special token, and texts of other tokenizers, are encoded whole. A special
    token's string gets the special id, as the library does by default.
    """

    #: With so many pieces remembered, those not met again until there are as many others are forgotten.
    MAX_PIECES = 500_000
    #: Pieces encoded as one text; the library takes longer for each piece of a long text.
    JOINED = 256

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        told = json.loads(tokenizer_json)
        #: Texts with one of these are encoded whole.
        self.odd = ["\0", "  ", " \n", *(t["content"] for t in told.get("added_tokens") or [])]
        before = told.get("pre_tokenizer") or {}
        self.by_piece = not told.get("normalizer") and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        self.line = self.tokenizer.encode("\n", add_special_tokens=False).ids
        #: Ids of pieces; None for a space with no visible character after it, whose text is encoded whole.
        self.known: dict[str, bytes | None] = {"": b""}
        self.older: dict[str, bytes | None] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, some hundred at a time with line ends between them."""
        plain, rest = [], []
        for p in pieces:
            if p[0] == " " and (len(p) == 1 or p[1].isspace()):
                self.known[p] = None
            elif len(p.split()) == 1 and not p[-1].isspace() and (p[0] == " " or not p[0].isspace()):
                plain.append(p)
            else:
                rest.append(p)
        size = np.dtype(self.dtype).itemsize
        parts = [plain[at : at + self.JOINED] for at in range(0, len(plain), self.JOINED)]
        for part, found in zip(parts, self.tokenizer.encode_batch_fast(["\n".join(p) for p in parts], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, self.dtype)
            ends = np.flatnonzero(ids == self.line[0])
            if len(self.line) == 1 and len(ends) == len(part) - 1:
                packed, stops = ids.tobytes(), [*(ends * size).tolist(), len(ids) * size]
                starts = [0, *(stop + size for stop in stops[:-1])]
                self.known.update(zip(part, map(packed.__getitem__, map(slice, starts, stops)), strict=True))
            else:
                rest.extend(part)
        self.known.update(zip(rest, self._whole(rest), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return self._whole(texts)
        if len(self.known) > self.MAX_PIECES:
            self.older, self.known = self.known, {"": b""}
        split = [None if t.endswith(" ") or any(o in t for o in self.odd) else t.replace(" ", "\0 ").split("\0") for t in texts]
        new = set().union(*(p for p in split if p)).difference(self.known)
        self.known.update((p, self.older[p]) for p in new if p in self.older)
        self._learn([p for p in new if p not in self.older])
        return [self._joined(p) or self._whole([t])[0] for t, p in zip(texts, split, strict=True)]

    def _joined(self, pieces: list[str] | None) -> bytes | None:
        """The ids of a text's pieces; None if it has to be encoded whole."""
        found = [None] if pieces is None else list(map(self.known.__getitem__, pieces))
        return None if None in found else b"".join(found)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for all tasks of a worker process."""
    return TextEncoder(tokenizer_json)


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Write ``doc_id`` and ``text`` rows in ascending doc_id order, one file per task.

    Returns the list of files: ``part`` (their order), ``path``, ``docs`` and
    ``tokens``. Every document ends with ``end_id``; a NULL or empty text is
    only that. NULL ids come first; equal ids are ordered by their texts'
    hash. A task that runs again writes a new file; only the listed files
    count.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        system, path = _open(f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.zst")
        system.create_dir(path.rpartition("/")[0], recursive=True)
        size = np.dtype(encoder.dtype).itemsize
        count = total = 0
        with system.open_output_stream(path, compression=None) as stream:
            out = TokenFileWriter(stream, encoder.dtype)
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    ids, texts = (batch.column(c).slice(at, 500).to_pylist() for c in (0, 1))
                    for doc_id, tokens in zip(ids, encoder.encode([t or "" for t in texts]), strict=True):
                        out.add(doc_id, tokens + end)
                        count, total = count + 1, total + len(tokens) // size + 1
            out.close()
        yield pa.record_batch([[part], [f"{folder}/{path.rpartition('/')[2]}"], [count], [total]], ["part", "path", "docs", "tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return saved(ordered.mapInArrow(write, "part long, path string, docs long, tokens long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens`` and ``ids_crc32``."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, name = _open(path)
                with system.open_input_file(name) as stream:
                    file = TokenFile(stream, stream.size())
                    rows = []
                    for i in range(len(file)):
                        doc_id, ids = file[i]
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000 or i == len(file) - 1:
                            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"])
                            rows = []

    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_roundtrip(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``documents`` as token files and describe each document as read back from them.

    The tokenizer defaults to the byte-level one in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = f"{shared_root(spark)}/token-files/{uuid.uuid4().hex}"
    return read_token_files(write_token_files(read_table(spark, folder, "documents"), target, tokenizer_file))
