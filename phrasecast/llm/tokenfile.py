"""Token ids of a corpus in compressed files that answer queries themselves.

Each file is a wavelet matrix: one bit plane per bit of an id, highest first,
where every plane lists the ids in the order of the planes above it (zeros
before ones).  With counts of ones per block of 64 bits it gives the id at a
position, the count of an id in a range, and the place of its k-th occurrence,
all without unpacking the file.

Documents are sorted by id over the whole corpus and stored one behind the other.
A null text is empty and holds the end token only; a null id sorts first;
repeated ids are stored one behind the other.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from phrasecast.llm.frames import column, documents
from phrasecast.llm.tokens import default_tokenizer, encoder
from phrasecast.session import checkpoint_dir, store_dir

END = 2
#: Tokens after which a file is closed (one document is never split).
FILE_TOKENS = 1 << 20
# Mark, bit planes, documents, tokens, shard.
HEADER = struct.Struct("<4sIQQQ")
MARK = b"WVM1"


@dataclass
class WaveletMatrix:
    """Ids with rank and select support; ``planes`` are packed bits."""
    size: int
    planes: list[np.ndarray]  # uint64 words
    ones: list[np.ndarray]    # ones before each word, and in all

    @staticmethod
    def build(ids: np.ndarray) -> "WaveletMatrix":
        ids = ids.astype(np.uint16 if not len(ids) or ids.max() < 1 << 16 else np.uint32)
        planes = []
        for k in range(max(1, int(ids.max()).bit_length() if len(ids) else 1) - 1, -1, -1):
            bits = (ids >> k & 1).astype(bool)
            planes.append(np.packbits(np.append(bits, np.zeros(-len(bits) % 64, bool)), bitorder="little").view(np.uint64))
            ids = np.concatenate([ids[~bits], ids[bits]])
        return WaveletMatrix.of(len(ids), planes)

    @staticmethod
    def of(size: int, planes: list[np.ndarray]) -> "WaveletMatrix":
        return WaveletMatrix(size, planes, [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)])
                                            for p in planes])

    def _rank(self, k: int, at: np.ndarray) -> np.ndarray:
        """Ones of plane ``k`` before each position."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        value = np.append(self.planes[k], np.uint64(0))[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.ones[k][np.minimum(word, len(self.planes[k]))] + np.bitwise_count(value)

    def access(self, at: np.ndarray) -> np.ndarray:
        """Ids at positions ``at``."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for k, plane in enumerate(self.planes):
            bit = (plane[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._rank(k, at)
            at = np.where(bit, self.size - self.ones[k][-1] + ones, at - ones)
            out = out << 1 | bit
        return out

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            ones = self._rank(k, np.array([start, end]))
            if token >> (len(self.planes) - 1 - k) & 1:
                start, end = self.size - self.ones[k][-1] + ones
            else:
                start, end = start - ones[0], end - ones[1]
        return int(start), int(end)

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``token`` in [start, end)."""
        a, b = self._range(token, start, self.size if end is None else end)
        return b - a

    def find(self, token: int, nth: int) -> int:
        """Position of occurrence ``nth`` (from 0), or -1."""
        a, b = self._range(token, 0, self.size)
        at = a + nth
        if not 0 <= nth < b - a:
            return -1
        for k in range(len(self.planes) - 1, -1, -1):
            ones = self.ones[k]
            zeros = self.size - int(ones[-1])
            one = at >= zeros
            rank = at - zeros if one else at
            before = ones if one else np.arange(len(ones)) * 64 - ones
            word = int(np.searchsorted(before, rank, "right")) - 1
            bits = np.unpackbits(self.planes[k][word:word + 1].view(np.uint8), bitorder="little").astype(bool)
            at = word * 64 + int(np.flatnonzero(bits == one)[rank - int(before[word])])
        return at

    def all(self) -> np.ndarray:
        """All ids in order, from the lowest plane up."""
        out = np.zeros(self.size, np.uint32)
        for k, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane.view(np.uint8), count=self.size, bitorder="little").astype(bool)
            zeros, up = self.size - np.count_nonzero(bits), np.empty_like(out)
            up[~bits], up[bits] = out[:zeros], out[zeros:] | np.uint32(1 << k)
            out = up
        return out


def pack_file(shard: int, names: list[int | None], sizes: list[int], ids: np.ndarray) -> bytes:
    """A file's bytes: header, documents' ids (null: the smallest number) and
    sizes, bit planes."""
    matrix = WaveletMatrix.build(ids)
    null = np.iinfo(np.int64).min
    return b"".join([HEADER.pack(MARK, len(matrix.planes), len(names), len(ids), shard),
                     np.array([null if x is None else x for x in names], np.int64).tobytes(),
                     np.array(sizes, np.int64).tobytes(), *(p.tobytes() for p in matrix.planes)])


def read_file(content: bytes) -> tuple[int, np.ndarray, np.ndarray, WaveletMatrix]:
    """Shard, documents' ids and sizes, and the matrix of a file's bytes."""
    mark, planes, docs, tokens, shard = HEADER.unpack_from(content)
    if mark != MARK:
        raise ValueError("not a token file")
    names = np.frombuffer(content, np.int64, docs, HEADER.size)
    sizes = np.frombuffer(content, np.int64, docs, HEADER.size + 8 * docs)
    words, at = -(-tokens // 64), HEADER.size + 16 * docs
    bits = [np.frombuffer(content, np.uint64, words, at + 8 * words * k) for k in range(planes)]
    return shard, names, sizes, WaveletMatrix.of(tokens, bits)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, text: str = "text", key: str = "doc_id",
                 end: int = END, file_tokens: int = FILE_TOKENS) -> None:
    """Write token files below ``path``, a folder that all executors share."""
    rows = docs.select(column(key).cast("bigint").alias("id"), column(text).cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = encoder(tokenizer).encode, np.array([end], np.uint32)
        shard = TaskContext.get().partitionId() << 32
        names, parts, tokens = [], [], 0

        def close() -> pa.RecordBatch:
            content = pack_file(shard, names, [len(p) for p in parts], np.concatenate(parts))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                names.append(name)
                parts.append(np.append(ids, last))
                tokens += len(parts[-1])
                if tokens >= file_tokens:
                    yield close()
                    shard, names, parts, tokens = shard + 1, [], [], 0
        if names:
            yield close()

    # The text writer puts out bytes as they are: one row, one file.
    (rows.mapInArrow(run, "content binary").select(F.col("content").cast("string").alias("content"))
     .write.mode("errorifexists").option("maxRecordsPerFile", 1).text(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of all token files below ``path``: ``doc_id``, ``start`` (tokens
    of all documents before it), ``n_tokens``, ``ids_crc32``."""
    files = spark.read.format("binaryFile").load(path).select("content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard, names, sizes, matrix = read_file(content.as_buffer())
                ids, start = matrix.all(), np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(names), shard)), pa.array(names, mask=names == np.iinfo(np.int64).min),
                     pa.array(start), pa.array(sizes),
                     pa.array([zlib.crc32(ids[a:a + n]) for a, n in zip(start, sizes)], pa.int64())],
                    names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    checkpoint_dir(spark)
    found = files.mapInArrow(run, "shard long, doc_id long, start long, n_tokens long, ids_crc32 long").checkpoint()
    part = F.shiftright("shard", 32).alias("part")
    sizes = found.groupBy(part, "shard").agg(F.sum("n_tokens").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each range of ids, as many as the write had partitions.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("a"))
    sizes = sizes.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("b"))
    return (found.join(sizes.join(parts, "part"), "shard")
            .select("doc_id", (F.col("start") + F.col("a") + F.col("b")).alias("start"), "n_tokens", "ids_crc32"))


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store the folder's documents as token files and read them back."""
    path = f"{store_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(documents(spark, folder, "doc_id", "text"), path, default_tokenizer())
    return read_tokens(spark, path)
