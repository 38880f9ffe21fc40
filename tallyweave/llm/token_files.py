"""Compressed, random-access storage for token ids in document order.

Ids are split into fixed-size blocks. Each block is transposed into byte planes or bit planes, and each plane is
compressed as a separate Zstandard frame: the high-order planes have low entropy, which the compressor can exploit
only once they are separated. A chunk holds the blocks of complete documents, so it can be decoded independently.

A store is a directory containing:

- ``chunks``: one Parquet row per chunk, with its frames, frame offsets, documents and checksum.
  Parquet is only used as a container, so that Spark commits the files and a failed task leaves no partial output.
- ``index``: one Parquet row per chunk, with its global ``start`` offset, sizes and document id range.
- ``format.json``: the :class:`PlaneFormat`. It is written last, and a store without it is rejected as incomplete.
"""

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from os import PathLike

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweave.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    to_binary_array,
    sanitize_text,
)
from tallyweave.llm.tokenizing import ID_TYPE, Encoder, Vocabulary
from tallyweave.operators.sizing import estimate_shuffle_tasks
from tallyweave.sources.files import Location, escape_glob
from tallyweave.sources.tables import write_table

# Cap the shard count because a table with one row per shard is broadcast.
MAX_SHARDS = 1_000_000

_CHUNK_SCHEMA = """
chunk bigint, ids_before bigint, n_ids bigint, n_bytes bigint, checksum bigint,
doc_ids array<{id_type}>, doc_tokens array<bigint>, frame_bounds array<bigint>, frames binary
"""

# Rows are large and already compressed, so disable compression and dictionary encoding and use small row groups.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class PlaneFormat:
    """Block layout: ``block_ids`` ids of ``id_bits`` bits each, in planes of ``plane_bits`` (1 or 8) bits per id."""

    id_bits: int
    plane_bits: int
    block_ids: int

    def __post_init__(self):
        if (
            self.plane_bits not in (1, 8)
            or self.block_ids < 1
            or not 1 <= self.id_bits <= 32
        ):
            raise ValueError(f"not a valid format: {self}")

    @property
    def shifts(self) -> range:
        """The bit offset of each plane."""
        return range(0, self.id_bits, self.plane_bits)

    def compress(self, ids: np.ndarray, level: int) -> list[bytes]:
        """Compress ids into one frame per plane per block, in block order."""
        compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        frames = []
        for offset in range(0, len(ids), self.block_ids):
            for shift in self.shifts:
                plane = (ids[offset : offset + self.block_ids] >> shift).astype(
                    np.uint8
                )
                frames.append(
                    compressor.compress(
                        np.packbits(plane & 1) if self.plane_bits == 1 else plane
                    )
                )
        return frames

    def decompress(
        self, frames: bytes, frame_bounds: list[int], start: int, stop: int
    ) -> np.ndarray:
        """Return a chunk's ids at positions ``[start, stop)``, decompressing only the blocks that contain them."""
        decompressor = zstandard.ZstdDecompressor()
        ids = np.zeros(stop - start, ID_TYPE)
        for block in range(start // self.block_ids, math.ceil(stop / self.block_ids)):
            offset = block * self.block_ids
            low = max(start, offset)
            high = min(stop, offset + self.block_ids)
            for frame, shift in enumerate(self.shifts, block * len(self.shifts)):
                plane_bytes = decompressor.decompress(
                    frames[frame_bounds[frame] : frame_bounds[frame + 1]]
                )
                plane = np.frombuffer(plane_bytes, np.uint8)
                if self.plane_bits == 1:
                    plane = np.unpackbits(plane)
                ids[low - start : high - start] |= (
                    plane[low - offset : high - offset].astype(ID_TYPE) << shift
                )
        return ids


class TokenStore:
    """Stores the token ids of a corpus in a directory on any filesystem that Spark supports."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self._spark = spark
        self._folder = Location(spark, path)
        limit_arrow_batch_size(spark)

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        plane_bits: int = 8,
        block_ids: int = 1 << 16,
        chunk_ids: int = 1 << 19,
        level: int = 3,
        n_shards: int | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        """Tokenize every row and write the token ids sorted by document id. The directory must not exist.

        Documents are range-partitioned across ``n_shards`` tasks. A chunk is flushed at the first document boundary
        where it has at least ``chunk_ids`` ids. Null or empty text produces only the end-of-document id. Null
        document ids sort first, and rows with duplicate ids are all kept, ordered by text.
        """
        if self._folder.exists():
            raise FileExistsError(f"{self._folder} already exists")
        planes = PlaneFormat(vocabulary.id_bits(), plane_bits, block_ids)
        texts = documents.select(id_column, sanitize_text(text_column)).toDF(
            "doc_id", "text"
        )
        shards = texts.repartitionByRange(
            min(n_shards or estimate_shuffle_tasks(texts), MAX_SHARDS), "doc_id"
        )

        schema = StructType.fromDDL(
            _CHUNK_SCHEMA.format(id_type=texts.schema["doc_id"].dataType.simpleString())
        )
        write_shard = partial(
            _write_shard, vocabulary, planes, chunk_ids, level, to_arrow_schema(schema)
        )
        chunks = shards.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_shard, schema
        )
        chunks_with_shard = chunks.withColumn("shard", F.spark_partition_id())
        chunks_with_shard.write.options(**_PARQUET_OPTIONS).parquet(
            str(self._folder / "chunks")
        )
        write_table(_build_index(self._table("chunks")), str(self._folder / "index"))
        (self._folder / "format.json").write_text(json.dumps(asdict(planes)))

    def index(self) -> DataFrame:
        """Return the index, with one row per ``shard`` and ``chunk``.

        The other columns are ``start``, ``n_ids``, ``n_bytes``, ``first_doc_id`` and ``last_doc_id``.
        """
        return self._table("index")

    def documents(self) -> DataFrame:
        """Return one row per document with ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

        Token ids are packed as little-endian 32-bit integers. A chunk checksum mismatch raises an error.
        """
        planes = self._format()
        chunks = self._placed(self._table("chunks"))
        id_type = chunks.schema["doc_ids"].dataType.elementType.simpleString()
        schema = f"doc_id {id_type}, start bigint, n_tokens bigint, token_ids binary"
        return chunks.mapInArrow(partial(_read_documents, planes), schema)

    def ids_between(self, start: int, stop: int) -> DataFrame:
        """Return the ids at positions ``[start, stop)``, as one row of ``start`` and ``token_ids`` per chunk."""
        planes = self._format()
        overlaps = F.greatest("start", F.lit(start)) < F.least(
            F.col("start") + F.col("n_ids"), F.lit(stop)
        )
        min_shard, max_shard = (
            self.index().where(overlaps).agg(F.min("shard"), F.max("shard")).first()
        )
        chunks = self._placed(
            self._table("chunks").where(F.col("shard").between(min_shard, max_shard))
        ).where(overlaps)
        return chunks.mapInArrow(
            partial(_read_range, planes, start, stop), "start bigint, token_ids binary"
        )

    def _format(self) -> PlaneFormat:
        file = self._folder / "format.json"
        if not file.exists():
            raise FileNotFoundError(f"{self._folder} is not a finished token store")
        return PlaneFormat(**json.loads(file.read_text()))

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(escape_glob(self._folder / name))

    def _placed(self, chunks: DataFrame) -> DataFrame:
        return _with_global_offsets(
            chunks, self.index().where("chunk = 0").select("shard", "start")
        )


def _with_global_offsets(chunks: DataFrame, shard_offsets: DataFrame) -> DataFrame:
    """Add each chunk's global ``start`` offset, broadcasting the shard offsets to avoid shuffling the chunks."""
    return chunks.join(F.broadcast(shard_offsets), "shard").withColumn(
        "start", F.col("start") + F.col("ids_before")
    )


def _build_index(chunks: DataFrame) -> DataFrame:
    sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_offsets = sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("start"),
    )
    doc_range = F.element_at("doc_ids", 1).alias("first_doc_id"), F.element_at(
        "doc_ids", -1
    ).alias("last_doc_id")
    return _with_global_offsets(chunks, shard_offsets).select(
        "shard", "chunk", "start", "n_ids", "n_bytes", *doc_range
    )


def _write_shard(
    vocabulary: Vocabulary,
    planes: PlaneFormat,
    chunk_ids: int,
    level: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ids_before = 0
    for chunk_index, documents in enumerate(
        _tokenize_into_chunks(Encoder(vocabulary), chunk_ids, batches)
    ):
        doc_ids, token_arrays = zip(*documents)
        ids = np.concatenate(token_arrays)
        frames = planes.compress(ids, level)
        frame_bounds = lengths_to_offsets([len(frame) for frame in frames])
        chunk = {
            "chunk": chunk_index,
            "ids_before": ids_before,
            "n_ids": len(ids),
            "n_bytes": frame_bounds[-1],
            "checksum": zlib.crc32(ids),
            "doc_ids": doc_ids,
            "doc_tokens": [len(tokens) for tokens in token_arrays],
            "frame_bounds": frame_bounds,
            "frames": b"".join(frames),
        }
        yield pa.RecordBatch.from_pylist([chunk], schema)
        ids_before += len(ids)


def _tokenize_into_chunks(
    encoder: Encoder, chunk_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    """Tokenize documents and yield each chunk as a list of ``(doc_id, token_ids)`` pairs."""
    documents, n_tokens = [], 0
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            documents.append((doc_id, token_ids))
            n_tokens += len(token_ids)
            if n_tokens >= chunk_ids:
                yield documents
                documents, n_tokens = [], 0
    if documents:
        yield documents


def _read_documents(
    planes: PlaneFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in batch.to_pylist():
            ids = planes.decompress(
                chunk["frames"], chunk["frame_bounds"], 0, chunk["n_ids"]
            )
            if zlib.crc32(ids) != chunk["checksum"]:
                raise ValueError(
                    f"chunk {chunk['chunk']} of shard {chunk['shard']} does not match its checksum"
                )
            offsets = lengths_to_offsets(chunk["doc_tokens"])
            columns = {
                "doc_id": pa.array(chunk["doc_ids"], batch["doc_ids"].type.value_type),
                "start": chunk["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_binary_array(
                    ids.view(np.uint8), offsets * ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
            yield pa.record_batch(columns)


def _read_range(
    planes: PlaneFormat, start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in batch.to_pylist():
            low = max(0, start - chunk["start"])
            high = min(chunk["n_ids"], stop - chunk["start"])
            ids = planes.decompress(chunk["frames"], chunk["frame_bounds"], low, high)
            yield pa.record_batch(
                {"start": [chunk["start"] + low], "token_ids": [ids.tobytes()]}
            )
