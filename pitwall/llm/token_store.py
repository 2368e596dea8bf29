"""Token files made of independent zstandard frames with a seek table.

A file holds one frame per document, a frame with the documents' ids, and a
trailing seek table in the seekable zstandard format: the compressed size, the
size and a checksum of every frame. A reader finds a document in the table and
decompresses that frame only; any zstandard tool can still decode the whole
file.

Tasks write files under fresh names and report them, and the checkpointed
report lists the files that count, so a repeated or abandoned attempt leaves
nothing that a reader would see.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.rows import texts
from pitwall.llm.tokens import encoder
from pitwall.session import checkpoint_dir

# Constants of the seekable zstandard format.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
NO_ID = -2**63
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FILES = "part int, file string, documents long, tokens long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and plain path of a location as Spark writes it."""
    local = re.sub(r"^file:/+", "/", path)
    return (pafs.LocalFileSystem(), local) if local.startswith("/") else pafs.FileSystem.from_uri(path)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class SeekableFile:
    """Reads single documents of one token file."""

    def __init__(self, path: str):
        system, name = _open(path)
        self._file = system.open_input_file(name)
        end = self._file.size()
        count, flags, magic = struct.unpack("<IBI", self._file.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC or not flags & CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        table = self._file.read_at(count * _ENTRY.itemsize, end - 9 - count * _ENTRY.itemsize)
        self._frames = np.frombuffer(table, _ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self._frames["packed"], dtype=np.int64)])
        self._unpack = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(self.frame(count - 1), "<i8")
        self.lengths = self._frames["size"][:-1].astype(np.int64) // 4

    def frame(self, number: int) -> bytes:
        """One frame's data, checked against its checksum."""
        packed = self._file.read_at(int(self._frames["packed"][number]), int(self._starts[number]))
        data = self._unpack.decompress(packed) if self._frames["size"][number] else b""
        if _checksum(data) != self._frames["checksum"][number]:
            raise ValueError(f"frame {number} is damaged")
        return data

    def documents(self, doc_ids: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
        """The ids of the documents asked for; no other frame is read."""
        for number in np.flatnonzero(np.isin(self.doc_ids, list(doc_ids))):
            yield int(self.doc_ids[number]), np.frombuffer(self.frame(number), "<u4")

    def close(self) -> None:
        self._file.close()


def _write(frames: Iterator[pd.DataFrame], folder: str, tokenizer: str, end_id: int) -> Iterator[pd.DataFrame]:
    part, encode = TaskContext.get().partitionId(), encoder(tokenizer, end_id).encode
    system, root = _open(folder)
    system.create_dir(root, recursive=True)
    name = f"part-{part:05d}-{uuid.uuid4().hex}.zst"
    pack = zstandard.ZstdCompressor(level=1, write_checksum=True)
    table, doc_ids = [], []
    with system.open_output_stream(f"{root}/{name}", compression=None) as out:
        def add(data: bytes) -> None:
            packed = pack.compress(data)
            out.write(packed)
            table.append((len(packed), len(data), _checksum(data)))

        for frame in frames:
            for first in range(0, len(frame), 512):
                some = frame.iloc[first:first + 512]
                for ids in encode(list(some["text"])):
                    add(ids)
                doc_ids += some["doc_id"].tolist()
        tokens = sum(size for _, size, _ in table) // 4
        add(np.array(doc_ids, "<i8").tobytes())
        entries = np.array(table, _ENTRY).tobytes()
        out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + 9) + entries
                  + struct.pack("<IBI", len(table), CHECKSUMS, SEEKABLE_MAGIC))
    yield pd.DataFrame({"part": [part], "file": [f"{folder}/{name}"], "documents": [len(doc_ids)],
                        "tokens": [tokens]})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text and write the documents in ascending ``doc_id`` order, one file per partition.

    Returns one row per file: its place in the order, location, documents and
    tokens. A null text is empty and holds the closing id only. Documents
    without an id come first; repeated rows are all written.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    order = [F.coalesce("doc_id", F.lit(NO_ID)), F.col("text_key")]
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (texts(docs).repartitionByRange(count, *order).sortWithinPartitions(*order)
            .select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
            .mapInPandas(partial(_write, folder=folder, tokenizer=tokenizer, end_id=end_id), _FILES)
            .checkpoint())


def _read(frames: Iterator[pd.DataFrame], batch_bytes: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for path, start in zip(frame["file"], frame["start"]):
            source = SeekableFile(path)
            starts = start + np.cumsum(source.lengths) - source.lengths
            cuts = np.flatnonzero(np.diff(np.cumsum(source.lengths * 4) // batch_bytes)) + 1
            for rows in np.split(np.arange(len(starts)), cuts):
                yield pd.DataFrame({
                    "doc_id": pd.array(source.doc_ids[rows], "Int64"), "start": starts[rows],
                    "n_tokens": source.lengths[rows], "ids": [source.frame(row) for row in rows]})
            source.close()


def read_token_files(files: DataFrame, batch_bytes: int = 8 << 20) -> DataFrame:
    """Every document of the written files: ``doc_id``, ``start``, ``n_tokens`` and its ``ids``.

    ``start`` counts the ids of all documents before it. The report of files
    has one row per partition; their running total is taken on the driver.
    """
    listed = files.toPandas().sort_values("part", ignore_index=True)
    listed["start"] = listed["tokens"].cumsum() - listed["tokens"]
    spark = files.sparkSession
    rows = spark.createDataFrame(listed[["file", "start"]], "file string, start long")
    return (rows.repartition(max(1, len(listed)))
            .mapInPandas(partial(_read, batch_bytes=batch_bytes), _DOCUMENTS)
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))
