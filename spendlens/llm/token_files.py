"""Compressed files of token ids with access to single documents.

A file holds documents one after another, each compressed on its own with a
zstandard dictionary that all files of a folder share:

    magic ``TOKZ1``, 8 bytes: hash of the dictionary
    the compressed documents
    for each document 5 little-endian 64-bit integers: doc_id, whether it is
        known (0 for null), position in the file, compressed size, ids
    number of documents (64-bit)

A reader takes the list at the end, then only the documents it needs.  The
folder also has the dictionary and a table that names the files.  Files of
lost or repeated tasks are not in that table, and so are never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.storage import ship_package
from spendlens.llm.tokens import encoder, ids_of

MAGIC = b"TOKZ1"
END_ID = 0
# The dictionary is trained on the first characters of at most so many
# documents.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_CHARS = 4_000
DICTIONARY_BYTES = 64 * 1024
FILE_BYTES = 64 * 1024 * 1024
_ENTRY = 5
_FILES = "file string, first_doc bigint, documents bigint, ids bigint"


def train_dictionary(docs: DataFrame, definition: str) -> bytes:
    """A zstandard dictionary from the id arrays of a bounded sample, the
    beginnings of the documents with the lowest hashes; empty if they are too
    few."""
    short = docs.withColumns({"text": F.substring("text", 1, SAMPLE_CHARS), "_hash": F.xxhash64("doc_id")})
    lowest = short.select("_hash").orderBy("_hash").limit(SAMPLE_DOCUMENTS).agg(F.max("_hash")).first()[0]
    if lowest is None:
        return b""
    sample = short.where(F.col("_hash") <= lowest).orderBy("_hash").limit(SAMPLE_DOCUMENTS).select(ids_of(F.col("text"), definition)).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(row[0]) for row in sample if row[0]]).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little to learn from
        return b""


def _dictionary_hash(dictionary: bytes) -> bytes:
    return hashlib.sha256(dictionary).digest()[:8]


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    """The store and folder of an address as Spark writes it."""
    for spark_name, arrow_name in (("s3a://", "s3://"), ("s3n://", "s3://"), ("dbfs:/", "/dbfs/")):
        if path.startswith(spark_name):
            path = arrow_name + path.removeprefix(spark_name)
    return fs.FileSystem.from_uri(path)


class _Writer:
    """One file, written from front to back."""

    def __init__(self, path: str, dictionary: bytes) -> None:
        store, folder = _folder(path)
        store.create_dir(folder, recursive=True)
        self.name = f"{uuid4().hex}.tok"
        self.file = store.open_output_stream(f"{folder}/{self.name}")
        self.file.write(MAGIC + _dictionary_hash(dictionary))
        self.position = len(MAGIC) + 8
        self.entries: list[tuple[int, int, int, int, int]] = []

    def add(self, doc: int | None, frame: bytes, ids: int) -> None:
        self.file.write(frame)
        self.entries.append((doc or 0, int(doc is not None), self.position, len(frame), ids))
        self.position += len(frame)

    def close(self) -> tuple[str, int | None, int, int]:
        self.file.write(np.array(self.entries, "<i8").tobytes() + np.array([len(self.entries)], "<i8").tobytes())
        self.file.close()
        first = self.entries[0]
        return self.name, first[0] if first[1] else None, len(self.entries), sum(entry[4] for entry in self.entries)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Write the ids of every text, and ``end_id`` after each, to ``path``.

    Documents are in ascending order of doc_id over all files, nulls first.
    A null text is written as empty text.  ``path`` is a new folder.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dictionary = train_dictionary(texts, definition)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = _compressor(dictionary)
        files, writer = [], None
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                encoded = encoder(definition).encode([text or "" for text in part["text"].to_pylist()])
                for doc, ids in zip(part["doc_id"].to_pylist(), encoded, strict=True):
                    writer = writer or _Writer(f"{path}/files", dictionary)
                    writer.add(doc, compressor.compress(ids + end), len(ids) // 4 + 1)
                    if writer.position >= FILE_BYTES:
                        files.append(writer.close())
                        writer = None
        if writer:
            files.append(writer.close())
        if files:
            columns = zip(zip(*files, strict=True), [pa.string(), pa.int64(), pa.int64(), pa.int64()], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in columns], ["file", "first_doc", "documents", "ids"])

    spark = docs.sparkSession
    spark.createDataFrame([(bytearray(dictionary),)], "dictionary binary").write.parquet(f"{path}/dictionary")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, _FILES).write.parquet(f"{path}/index")


def read_frames(path: str, file: str, dictionary: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, ids before it in the file, ids) of one file's documents, or of
    the ``wanted`` ones only, whose bytes alone are then read."""
    store, folder = _folder(f"{path}/files")
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    opener = zstandard.ZstdDecompressor(dict_data=shared)
    with store.open_input_file(f"{folder}/{file}") as source:
        if source.read_at(len(MAGIC) + 8, 0) != MAGIC + _dictionary_hash(dictionary):
            raise ValueError(f"{file} was not written with this folder's dictionary")
        size = source.size()
        count = int(np.frombuffer(source.read_at(8, size - 8), "<i8")[0])
        entries = np.frombuffer(source.read_at(8 * _ENTRY * count, size - 8 - 8 * _ENTRY * count), "<i8").reshape(-1, _ENTRY)
        before = np.cumsum(entries[:, 4]) - entries[:, 4]
        for (doc, known, position, length, _), start in zip(entries.tolist(), before.tolist(), strict=True):
            if wanted is None or (known and doc in wanted):
                yield doc if known else None, start, opener.decompress(source.read_at(length, position))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start, n_tokens and ids of all documents, or of ``doc_ids``.

    ``start`` counts the ids of all documents before it in the folder.
    """
    ship_package(spark)
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()[0])
    # One row for each file.
    earlier = Window.orderBy(F.col("first_doc").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema(_FILES).parquet(f"{path}/index")
    files = files.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0))).select("file", "start")
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                rows = []
                for doc, before, ids in read_frames(path, file, dictionary, wanted):
                    rows.append((doc, start + before, len(ids) // 4, ids))
                    if len(rows) == 1024:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def _batch(rows: list[tuple[int | None, int, int, bytes]]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
