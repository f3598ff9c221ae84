"""Stores a tokenized corpus as binary files of patched frame-of-reference (PFOR) blocks, ordered by ``doc_id``.

A dataset is a directory containing ``data/part-N.pfor`` and a Parquet ``manifest``. Each file is a sequence of
segments, which hold whole documents and are small enough to decode in memory. All numbers are little-endian::

    "PFOR", CRC-32 of the body (4 bytes), document count (4 bytes), body length (8 bytes)
    body: document ids (8 bytes each), token end offsets (8 bytes each), a ``PackedInts``

The manifest has one row per segment, with its byte offset in the file and its offset in the global token stream.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lensmill.llm.arrays import to_binary_array
from lensmill.llm.corpus import select_id_and_text, deduplicate_by_id
from lensmill.llm.pfor import PERCENTILE, PackedInts
from lensmill.llm.tasks import SLICE_BYTES, Batches, map_batches, slices
from lensmill.llm.tokens import text_encoder
from lensmill.operators.ranking import with_running_sum
from lensmill.sinks.folders import Location, drafting

_MAGIC = b"PFOR"
_HEADER = struct.Struct("<4sIIQ")

_SEGMENT_SCHEMA = "file string, position bigint, n_bytes bigint, first_doc_id bigint, n_docs bigint, n_tokens bigint"
_MANIFEST_SCHEMA = f"{_SEGMENT_SCHEMA}, start bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class Segment:
    """A group of consecutive documents. Document ``i`` has tokens ``tokens.decode(offsets[i], offsets[i + 1])``."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    tokens: PackedInts

    def to_bytes(self) -> bytes:
        index = np.concatenate((self.doc_ids, self.offsets[1:])).astype("<i8")
        body = index.tobytes() + self.tokens.to_bytes()
        return (
            _HEADER.pack(_MAGIC, zlib.crc32(body), len(self.doc_ids), len(body)) + body
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Segment:
        """Deserialize the segment at the start of ``content``. Raise ``ValueError`` on a magic or checksum mismatch."""
        magic, checksum, n_docs, length = _HEADER.unpack_from(content)
        body = memoryview(content)[_HEADER.size : _HEADER.size + length]
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise ValueError("A segment of a token file is damaged.")
        index = np.frombuffer(body, "<i8", 2 * n_docs).copy()
        return cls(
            index[:n_docs],
            np.append(0, index[n_docs:]),
            PackedInts.from_bytes(body[index.nbytes :]),
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = PERCENTILE,
    segment_text_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new dataset. Fail if ``output_dir`` exists.

    Null or empty text is encoded as ``end_id`` alone, and empty input produces no data files. Rows with a null
    id are dropped, duplicate ids keep the maximum text, and other columns are ignored. The directory is only
    published once complete. Tasks access it through ``pyarrow.fs``.
    """
    target = Location(docs.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)
    sorted_docs = (
        deduplicate_by_id(select_id_and_text(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    with drafting(target) as staging:
        (staging / "data").create_folder()
        (staging / "attempts").create_folder()
        encode = partial(_encode_segment, tokenizer_file, end_id, percentile)
        metadata = map_batches(
            sorted_docs,
            partial(_write_file, staging.uri, encode, segment_text_bytes),
            _SEGMENT_SCHEMA,
        )
        metadata.write.parquet((staging / "attempts" / "segments").path)
        segments = docs.sparkSession.read.schema(_SEGMENT_SCHEMA).parquet(
            (staging / "attempts" / "segments").path
        )
        start = (col("up_to_here") - col("n_tokens")).alias("start")
        manifest = with_running_sum(segments, "n_tokens", [], ["first_doc_id"]).select(
            *segments.columns, start
        )
        manifest.write.parquet((staging / "manifest").path)
        (staging / "attempts").discard()


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the manifest, with one row per segment. ``start`` is the segment's global token offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (Location(spark, dataset_dir) / "manifest").path
    )


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and token ``ids`` (little-endian 32-bit integers) per document."""
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    segments = read_manifest(spark, dataset_dir).repartition(n_partitions)
    return map_batches(
        segments,
        partial(_read_segments, Location(spark, dataset_dir).uri),
        _DOCUMENT_SCHEMA,
    )


def _encode_segment(
    tokenizer_file: str, end_id: int, percentile: float, docs: pa.RecordBatch
) -> Segment:
    ids, offsets = text_encoder(tokenizer_file).encode(docs["text"])
    tokens = PackedInts.encode(np.insert(ids, offsets[1:], end_id), percentile)
    return Segment(docs["doc_id"].to_numpy(), offsets + np.arange(len(offsets)), tokens)


def _write_file(
    folder_uri: str, encode, segment_text_bytes: int, batches: Batches
) -> Batches:
    """Write a partition's documents and yield segment metadata. Task retries overwrite the file idempotently."""
    segments = map(encode, slices(batches, "text", segment_text_bytes))
    first = next(segments, None)
    if first is None:
        return
    fs, root = FileSystem.from_uri(folder_uri)
    name = f"data/part-{TaskContext.get().partitionId():07d}.pfor"
    attempt_path = f"{root}/attempts/{uuid4().hex}"
    entries = []
    with fs.open_output_stream(attempt_path) as stream:
        for segment in chain([first], segments):
            location = {
                "file": name,
                "position": stream.tell(),
                "n_bytes": stream.write(segment.to_bytes()),
            }
            counts = {"n_docs": len(segment.doc_ids), "n_tokens": segment.tokens.size}
            entries.append(
                {**location, "first_doc_id": int(segment.doc_ids[0]), **counts}
            )
    fs.move(attempt_path, f"{root}/{name}")
    yield pa.RecordBatch.from_pylist(entries)


def _read_segments(folder_uri: str, batches: Batches) -> Batches:
    fs, root = FileSystem.from_uri(folder_uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{entry['file']}") as stream:
            segment = Segment.from_bytes(
                stream.read_at(entry["n_bytes"], entry["position"])
            )
        columns = {
            "doc_id": segment.doc_ids,
            "start": entry["start"] + segment.offsets[:-1],
            "n_tokens": np.diff(segment.offsets),
            "ids": to_binary_array(
                segment.tokens.decode().view(np.uint8), 4 * segment.offsets
            ),
        }
        yield pa.record_batch(columns)
