"""Token ids in binary shards with one compressed frame per document.

A dataset is a folder with

* ``dictionary``: a zstandard dictionary trained on serialised id arrays, which
  lets even short documents compress well on their own;
* ``*.ids`` shards: the header ``MAGIC``, the SHA-256 of the dictionary, the
  number of documents, then per document its id, the end of its frame and its
  number of ids (unsigned 64-bit, little-endian), then the frames;
* ``manifest``: a Parquet table of the shards that belong to the dataset.

One document is read by its index entry and frame alone.  Shards get a new name
in each task attempt and count only once the manifest names them, so lost
executors and repeated tasks leave no double or partial data.

Defined results: null texts are empty documents, rows without a `doc_id` cannot
be looked up and are left out, repeated ids are stored next to each other.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.llm.documents import map_batches, texts
from filmlake.llm.token_ids import encoder

MAGIC = b"TOKIDS01"
HEAD = "<8s32sQ"
HEAD_BYTES = struct.calcsize(HEAD)
END_ID = 2
SHARD_BYTES = 64 << 20
DICTIONARY_BYTES = 64 << 10
DICTIONARY_TEXTS = 2000


def _place(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _read(path: str) -> bytes:
    fs, name = _place(path)
    with fs.open_input_file(name) as f:
        return f.read()


def _write(path: str, parts: list[bytes]) -> None:
    fs, name = _place(path)
    fs.create_dir(name.rpartition("/")[0], recursive=True)
    with fs.open_output_stream(name) as f:
        for part in parts:
            f.write(part)


@lru_cache(maxsize=4)
def _dictionary(folder: str) -> bytes:
    return _read(f"{folder}/dictionary")


def _compression(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def train_dictionary(documents: DataFrame, vocabulary: str, sample: int = DICTIONARY_TEXTS) -> bytes:
    """A dictionary from at most `sample` documents; empty where they are too few to train one."""
    chosen = texts(documents).select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        arrays = [ids for batch in batches for ids in encoder(vocabulary).encode(batch["text"].tolist()) if ids]
        try:
            content = zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
        except zstandard.ZstdError:
            content = b""
        yield pd.DataFrame({"content": [content]})

    rows = texts(documents).join(F.broadcast(chosen), "doc_id", "left_semi").repartition(1)
    trained = map_batches(rows, train, "content binary").first()
    return bytes(trained["content"]) if trained else b""


def write_token_files(documents: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID) -> None:
    """Encode all documents and store them in ascending order of `doc_id`."""
    content = train_dictionary(documents, vocabulary)
    _write(f"{folder}/dictionary", [content])
    end = np.array([end_id], "<u4").tobytes()

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = _dictionary(folder)
        pack = zstandard.ZstdCompressor(level=3, dict_data=_compression(shared)).compress
        index: list[tuple[int, int, int]] = []
        frames: list[bytes] = []
        size = 0

        def close() -> pd.DataFrame:
            name = f"{uuid.uuid4().hex}.ids"
            table = np.array(index, "<u8").tobytes()
            _write(f"{folder}/{name}", [struct.pack(HEAD, MAGIC, hashlib.sha256(shared).digest(), len(index)), table, *frames])
            return pd.DataFrame({"file": [name], "first_doc_id": [np.int64(np.uint64(index[0][0]).astype(np.int64))],
                                 "n_docs": [len(index)], "n_ids": [sum(n for _, _, n in index)]})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder(vocabulary).encode(batch["text"].tolist()), strict=True):
                frames.append(pack(ids + end))
                size += len(frames[-1])
                index.append((int(doc_id) % (1 << 64), size, len(ids) // 4 + 1))
                if size >= SHARD_BYTES:
                    yield close()
                    index, frames, size = [], [], 0
        if index:
            yield close()

    ordered = texts(documents).filter(F.col("doc_id").isNotNull()).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, store, "file string, first_doc_id long, n_docs long, n_ids long").write.parquet(f"{folder}/manifest")


def read_documents(folder: str, name: str) -> Iterator[tuple[int, np.ndarray]]:
    """Each document of a shard with its ids."""
    data, shared = _read(f"{folder}/{name}"), _dictionary(folder)
    magic, digest, n = struct.unpack_from(HEAD, data)
    if magic != MAGIC or digest != hashlib.sha256(shared).digest():
        raise ValueError(f"{name} is no shard of the dataset in {folder}")
    unpack = zstandard.ZstdDecompressor(dict_data=_compression(shared)).decompress
    index = np.frombuffer(data, "<u8", 3 * n, HEAD_BYTES).reshape(n, 3)
    start = base = HEAD_BYTES + 24 * n
    for doc_id, end, _ in index.tolist():
        yield doc_id - (1 << 64) * (doc_id >> 63), np.frombuffer(unpack(data[start:base + end]), "<u4")
        start = base + end


def read_one(folder: str, name: str, doc_id: int) -> np.ndarray:
    """The ids of one document of a shard, reading only the index and its own frame."""
    fs, path = _place(f"{folder}/{name}")
    with fs.open_input_file(path) as f:
        n = struct.unpack(HEAD, f.read(HEAD_BYTES))[2]
        index = np.frombuffer(f.read(24 * n), "<u8").reshape(n, 3)
        row = int(np.flatnonzero(index[:, 0] == np.uint64(doc_id % (1 << 64)))[0])
        start = int(index[row - 1, 1]) if row else 0
        frame = f.read_at(int(index[row, 1]) - start, HEAD_BYTES + 24 * n + start)
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=_compression(_dictionary(folder))).decompress(frame), "<u4")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read every shard back: per document the ids before it, their number and their checksum."""
    shards = spark.read.parquet(f"{folder}/manifest")
    # One row per shard, so a single ordered pass over them stays small.
    before = Window.orderBy("first_doc_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, base in zip(batch["file"], batch["base"], strict=True):
                rows = []
                for doc_id, ids in read_documents(folder, name):
                    rows.append((doc_id, base, len(ids), zlib.crc32(ids.tobytes())))
                    base += len(ids)
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    dealt = shards.repartition(max(1, spark.sparkContext.defaultParallelism * 4), "file")
    return map_batches(dealt, read, "doc_id long, start long, n_tokens long, ids_crc32 long")
