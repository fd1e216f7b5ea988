"""Token ids of a corpus in seekable zstandard files, one frame per document.

A file is a run of independent zstandard frames, each with its own checksum,
then two skippable frames: the ids of the documents, in order, and the seek
table of the public seekable format (sizes and XXH64 of every frame).  Any
zstandard tool can unpack such a file; ``TokenFile`` reads only the frames of
the documents that are asked for.
"""

from __future__ import annotations

import io
import os
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.pieces import PieceEncoder

#: From the format: skippable frames for the document ids and the seek table, the table's last four bytes.
IDS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5D, 0x184D2A5E, struct.pack("<I", 0x8F92EAB1)
WITH_CHECKSUMS = 1 << 7
ENTRY = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])
NO_ID = -(1 << 63)


def pack(documents: Iterable[tuple[int, bytes]]) -> bytes:
    """A whole file but for its last four bytes, which are ``SEEKABLE_MAGIC``."""
    frames, ids, entries = [], array("q"), []
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True, write_content_size=True)
    for doc_id, tokens in documents:
        frames.append(compressor.compress(tokens))
        ids.append(doc_id)
        entries.append((len(frames[-1]), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))
    ids_frame = np.array(ids, dtype="<i8").tobytes()
    table = np.array(entries, dtype=ENTRY).tobytes()
    return b"".join([*frames, struct.pack("<II", IDS_MAGIC, len(ids_frame)), ids_frame,
                     struct.pack("<II", TABLE_MAGIC, len(table) + 9), table, struct.pack("<IB", len(entries), WITH_CHECKSUMS)])


class TokenFile:
    """Reads documents from an open file by their place, seeking past all others."""

    def __init__(self, file: BinaryIO):
        self.file = file
        file.seek(-9, io.SEEK_END)
        count, _, magic = struct.unpack("<IB4s", file.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a seekable zstandard file")
        file.seek(-9 - count * ENTRY.itemsize - 8 - count * 8, io.SEEK_END)
        self.doc_ids = np.frombuffer(file.read(8 * count), dtype="<i8")
        file.seek(8, io.SEEK_CUR)
        self.entries = np.frombuffer(file.read(count * ENTRY.itemsize), dtype=ENTRY)
        self.starts = np.concatenate(([0], np.cumsum(self.entries["packed"], dtype=np.int64)))

    def read(self, place: int) -> bytes:
        """The ids of one document, as little-endian unsigned 32-bit integers."""
        self.file.seek(self.starts[place])
        size, checksum = int(self.entries["unpacked"][place]), self.entries["checksum"][place]
        tokens = zstandard.ZstdDecompressor().decompress(self.file.read(int(self.entries["packed"][place])), max_output_size=size)
        if xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {place} is damaged")
        return tokens


@lru_cache(maxsize=1)  # kept between the tasks of a worker, with the pieces it remembers
def _encoder(definition: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceEncoder(lambda texts: (struct.pack(f"<{len(e)}I", *e.ids) for e in tokenizer.encode_batch_fast(
        texts, add_special_tokens=False)))


def write_tokens(docs: DataFrame, definition: str, path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes all documents' token ids, each followed by ``end_id``, in ascending order of document ids.

    ``definition`` is the content of a tokenizers JSON file with a byte-level
    vocabulary.  Files hold ranges of ids: file after file, the documents are
    in order.  A null text counts as empty; documents without an id come
    first; rows with equal ids are all written, side by side.  Spark's own
    writer commits the files, so a task that is run again leaves no traces.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        encode, end = _encoder(shared.value), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for doc_id, ids in zip(batch.column("id").to_pylist(), encode(batch.column("text"))):
                yield doc_id, ids.tobytes() + end

    def to_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            file = pack(encoded(batch for part in ([first], batches) for batch in part))
            yield pa.RecordBatch.from_arrays([pa.array([file], pa.binary())], ["file"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(to_file, "file binary")
    # The text writer copies a row's bytes as they are and ends it with the separator, here the format's last bytes.
    files.select(F.col("file").cast("string")).write.option("lineSep", SEEKABLE_MAGIC.decode("latin-1")).option(
        "encoding", "ISO-8859-1").text(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents in token files: (file, doc_id, start, ids).

    ``start`` counts the ids before the document in its file.  With
    ``doc_ids`` only the frames of these documents are unpacked.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                file = TokenFile(pa.BufferReader(content.as_buffer()))
                places = np.arange(len(file.doc_ids)) if doc_ids is None else np.flatnonzero(np.isin(file.doc_ids, doc_ids))
                sizes = file.entries["unpacked"].astype(np.int64) // 4
                starts = np.cumsum(sizes) - sizes
                for part in np.array_split(places, 1 + sizes[places].sum() // 1_000_000):
                    ids = pa.array([file.read(p) for p in part], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(part), pa.string()), pa.array(file.doc_ids[part], mask=file.doc_ids[part] == NO_ID),
                         pa.array(starts[part]), ids], ["file", "doc_id", "start", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(unpack, "file string, doc_id long, start long, ids binary")
