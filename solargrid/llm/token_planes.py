"""Token ids of a corpus in compressed byte or bit planes.

Ids are cut into chunks of fixed size. Within a chunk, the first bytes (or bits) of all ids come first,
then the second ones, and so on; each such plane is compressed with zstandard. High planes are nearly
constant and shrink to almost nothing.

A stored row is a segment: the chunks of a run of whole documents, with the index that finds each plane
and each document. Segments lie in Parquet files, so that any store which Spark reaches can hold them
and a lost task leaves nothing behind.
"""

from __future__ import annotations

import ctypes
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.llm.hashing import row_runs, text_bytes
from solargrid.llm.ordering import with_running_totals
from solargrid.llm.ragged import bounds_of
from solargrid.llm.tables import read_documents
from solargrid.llm.word_bpe import WordBpe
from solargrid.session import new_run_dir

END_ID = 1
CHUNK_IDS = 65_536
SEGMENT_IDS = 1_000_000
_RUN_BYTES = 1_000_000

SEGMENT_DDL = (
    "part INT, segment INT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>, "
    "chunk_ids INT, planes STRING, plane_bytes ARRAY<INT>, payload BINARY"
)
_SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("chunk_ids", pa.int32()), ("planes", pa.string()),
    ("plane_bytes", pa.list_(pa.int32())), ("payload", pa.binary()),
])


def to_planes(ids: np.ndarray, planes: str) -> list[bytes]:
    """The planes of one chunk of ids: 4 of bytes or 32 of bits."""
    table = ids.astype("<u4").view(np.uint8).reshape(len(ids), 4)
    if planes == "bits":
        return [np.packbits(row).tobytes() for row in np.unpackbits(table, axis=1, bitorder="little").T]
    return [np.ascontiguousarray(row).tobytes() for row in table.T]


def from_planes(parts: list[bytes], n_ids: int, planes: str) -> np.ndarray:
    """The ids whose planes ``to_planes`` made."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in parts])
    if planes == "bits":
        bits = np.unpackbits(rows, axis=1, count=n_ids).T
        return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view("<u4").ravel()
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


_encoders: dict[str, WordBpe] = {}


def _encoder(tokenizer_file: str) -> WordBpe:
    """One encoder per worker, so that its words serve later tasks."""
    if tokenizer_file not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[tokenizer_file] = WordBpe(tokenizer_file)
    return _encoders[tokenizer_file]


def _with_end_ids(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.insert(ids, np.cumsum(lengths), END_ID)


def _give_back_memory() -> None:
    """Returns freed memory to the system, as the worker process lives on and later tasks start with it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        ctypes.CDLL(None).malloc_trim(0)


def pack_segment(part: int, segment: int, doc_ids: list[int], doc_tokens: list[int], ids: np.ndarray, planes: str) -> dict:
    compress = zstandard.ZstdCompressor(level=3).compress
    packed = [compress(p) for at in range(0, len(ids), CHUNK_IDS) for p in to_planes(ids[at : at + CHUNK_IDS], planes)]
    return {
        "part": part, "segment": segment, "n_ids": len(ids), "doc_ids": doc_ids, "doc_tokens": doc_tokens,
        "chunk_ids": CHUNK_IDS, "planes": planes, "plane_bytes": [len(p) for p in packed], "payload": b"".join(packed),
    }


def unpack_segment(row: dict) -> np.ndarray:
    """All ids of a segment."""
    expand = zstandard.ZstdDecompressor().decompress
    ends = bounds_of(np.array(row["plane_bytes"], np.int64))
    per_chunk = 32 if row["planes"] == "bits" else 4
    parts = [expand(row["payload"][a:b]) for a, b in zip(ends[:-1], ends[1:])]
    chunks = [
        from_planes(parts[k : k + per_chunk], min(row["chunk_ids"], row["n_ids"] - k // per_chunk * row["chunk_ids"]), row["planes"])
        for k in range(0, len(parts), per_chunk)
    ]
    return np.concatenate(chunks) if chunks else np.zeros(0, np.uint32)


def write_token_planes(documents: DataFrame, path: str, tokenizer_file: str, planes: str = "bytes") -> None:
    """Encodes whole ``documents(doc_id, text)`` and writes their ids to ``path`` in ascending ``doc_id`` order.

    Every document ends with id 1; null or empty text has that id alone. Rows that repeat a ``doc_id``
    are written one after the other. Other columns are ignored. An empty table writes no segment.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        encoder = _encoder(tokenizer_file)
        doc_ids: list[int] = []
        tokens: list[int] = []
        waiting: list[np.ndarray] = []
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for first, last in row_runs(text_bytes(texts)[1], _RUN_BYTES):
                ids, bounds = encoder.encode(texts.slice(first, last - first))
                lengths = np.diff(bounds)
                waiting.append(_with_end_ids(ids, lengths))
                doc_ids += batch.column("doc_id").slice(first, last - first).to_pylist()
                tokens += (lengths + 1).tolist()
                if sum(map(len, waiting)) >= SEGMENT_IDS:
                    row = pack_segment(part, segment, doc_ids, tokens, np.concatenate(waiting), planes)
                    yield pa.RecordBatch.from_pylist([row], _SEGMENT)
                    segment, doc_ids, tokens, waiting = segment + 1, [], [], []
        if doc_ids:
            row = pack_segment(part, segment, doc_ids, tokens, np.concatenate(waiting), planes)
            yield pa.RecordBatch.from_pylist([row], _SEGMENT)
        _give_back_memory()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, SEGMENT_DDL).write.parquet(path)


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` as little-endian bytes.

    ``start`` is the number of ids of all documents before it.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = memoryview(unpack_segment(row).tobytes())
                ends = bounds_of(np.array(row["doc_tokens"], np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(row["first_id"] + ends[:-1]),
                        pa.array(row["doc_tokens"], pa.int64()),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
        _give_back_memory()

    segments = spark.read.schema(SEGMENT_DDL).parquet(path)
    starts = with_running_totals(segments.select("part", "segment", "n_ids"), ["part", "segment"], {"first_id": "n_ids"})
    placed = segments.join(starts.select("part", "segment", "first_id"), ["part", "segment"])
    return placed.mapInArrow(decode, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY")


def token_planes_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus encoded, written in planes and read back: each document's place, length and checksum."""
    path = new_run_dir(spark, "token-planes")
    write_token_planes(read_documents(spark, tables_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_planes(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
