"""Token ids in length-delimited binary records.

A shard is a file of records, each framed as

    length (8 bytes)  masked crc32 of those 8 bytes (4)  payload  masked crc32 of the payload (4)

with little-endian numbers. The payload is one document: its id (8), the bytes per token id (1) and
the token ids. An index file beside the shard holds, per record, the document id and the record's
offset (8 bytes each), so that readers can visit records in any order. Masking rotates a checksum by
15 bits and adds a constant, which keeps checksums of data that holds checksums apart.
"""

from __future__ import annotations

import json
import re
import struct
import sys
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tagtrends.llm.tables import small_batches

def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in prints]
    return {byte: chr(byte) for byte in prints} | {byte: chr(256 + i) for i, byte in enumerate(others)}


MASK = 0xA282EAD8
#: Stands for a missing document id.
NO_ID = -(1 << 63)
#: A stretch of white space and the word after it. No token of a byte-level vocabulary crosses its start.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")
BYTE_LETTERS = _byte_letters()


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def read_record(stream) -> bytes | None:
    """The next payload, or None at the end; raises ValueError when a checksum fails or the record is cut off."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or masked(body[:size]) != struct.unpack("<I", body[size:])[0]:
        raise ValueError("damaged record")
    return body[:size]


class Encoder(dict):
    """Token ids of pieces of text, as bytes. Words repeat, so the last ``memory`` pieces at least, and at most twice as many, are remembered."""

    def __init__(self, tokenizer_file: str, memory: int = 200_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.memory, self.older = Tokenizer.from_file(tokenizer_file), memory, {}
        self.width, self.kind = (2, "H") if self.tokenizer.get_vocab_size() <= 1 << 16 else (4, "I")
        with open(tokenizer_file, encoding="utf-8") as file:
            parts = json.load(file)
        before = parts["pre_tokenizer"] or {}
        # where words are split by the usual pattern and nothing else happens to them, a single word can go to the model at once
        plain = before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
        self.direct = bool(plain) and not parts["normalizer"] and not any(token["content"].strip().isalpha() for token in parts["added_tokens"])

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.memory:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            ids = self.bytes_of(self.tokenizer.encode(piece, add_special_tokens=False).ids) if not self.direct else self.parts(piece)
        self[piece] = ids
        return ids

    def parts(self, piece: str) -> bytes:
        """The ids of a piece in which a word and the punctuation after it are tokens apart."""
        word = piece.rstrip(",.;:!?")
        # letters of other scripts may be newer than the tokenizer's own tables
        if not word or max(word) > "\u024f":
            pass
        elif len(word) < len(piece) and word[-1].isalpha():
            return self[word] + self[piece[len(word) :]]
        elif len(word) == len(piece) and (word.isalpha() or word[0] == " " and word[1:].isalpha()):
            return self.bytes_of([token.id for token in self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_LETTERS))])
        return self.bytes_of(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def bytes_of(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes() if sys.byteorder == "big" else array(self.kind, ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, PIECE.findall(text or "")))


@cache
def encoder_of(tokenizer_file: str, memory: int = 200_000) -> Encoder:
    """One encoder per worker process, so that what it remembers serves all its tasks."""
    return Encoder(tokenizer_file, memory)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
                 memory: int = 200_000) -> DataFrame:
    """Tokenize ``docs`` and write them to ``folder`` in ascending id order, one shard per range of ids.

    A null text is an empty one, and every document ends with ``end_id``. Rows without an id come first.
    Returns the manifest: per shard, ``shard`` (its place), ``file``, ``documents``, ``tokens`` and
    ``start`` (tokens in all shards before it). A shard gets its name only when it is complete, and
    a task that is run again replaces it with the same bytes. ``folder`` may be any location that pyarrow
    opens and all executors share. Every Python worker remembers the ids of ``memory`` to twice as many words, at some 200 bytes each.
    """
    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).repartitionByRange("id").sortWithinPartitions("id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        place = TaskContext.get().partitionId()
        encoder, name, attempt = encoder_of(tokenizer_file, memory), f"{base}/shard-{place:06d}", uuid.uuid4().hex
        end = encoder.bytes_of([end_id])
        documents = tokens = offset = 0
        data = index = None
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                if data is None:
                    store.create_dir(base)
                    data, index = (store.open_output_stream(f"{name}.{attempt}.{kind}") for kind in ("records", "index"))
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encoder.encode(text) + end
                    key = struct.pack("<q", NO_ID if doc_id is None else doc_id)
                    record = frame(key + bytes([encoder.width]) + ids)
                    data.write(record)
                    index.write(key + struct.pack("<Q", offset))
                    documents, tokens, offset = documents + 1, tokens + len(ids) // encoder.width, offset + len(record)
        if data is not None:
            for kind, stream in (("records", data), ("index", index)):
                stream.close()
                store.move(f"{name}.{attempt}.{kind}", f"{name}.{kind}")
            yield pa.RecordBatch.from_pydict({"shard": pa.array([place], pa.int32()), "file": [f"shard-{place:06d}"], "documents": [documents], "tokens": [tokens]})

    small_batches(docs.sparkSession)
    written = ordered.mapInArrow(write, "shard int, file string, documents long, tokens long")
    written.write.parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return docs.sparkSession.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """The records of all shards: ``id``, ``start`` (tokens of all documents before), ``n_tokens``, ``tokens`` (little-endian unsigned 32-bit)."""
    shards = manifest.select("file", "start").repartition(max(1, manifest.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        for batch in batches:
            for row in batch.to_pylist():
                start, out, size = row["start"], [], 0
                with store.open_input_stream(f"{base}/{row['file']}.records", buffer_size=1 << 20) as stream:
                    while True:
                        payload = read_record(stream)
                        if out and (payload is None or size > 1 << 22):
                            ids, starts, counts, tokens = zip(*out)
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(tokens, pa.binary())],
                                names=["id", "start", "n_tokens", "tokens"],
                            )
                            out, size = [], 0
                        if payload is None:
                            break
                        tokens = np.frombuffer(payload, f"<u{payload[8]}", offset=9).astype("<u4")
                        key = struct.unpack_from("<q", payload)[0]
                        out.append((None if key == NO_ID else key, start, len(tokens), tokens.tobytes()))
                        start, size = start + len(tokens), size + tokens.nbytes

    return shards.mapInArrow(read, "id long, start long, n_tokens long, tokens binary")
