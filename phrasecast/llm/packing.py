"""Sequence packing: token pieces of all documents fill sequences of one length.

Packing is vector bin packing.  A sequence has room for tokens, for segments
(pieces that attention must keep apart) and for loss-bearing tokens, and the
next piece is the one that fits and whose needs point most in the direction of
the room left (largest dot product).  When none fits, the longest is cut.

Each input partition packs its own documents in streaming order with a bounded
pool of pieces, so nothing is shuffled, and a lost task repeats the same result.
The last sequences of a partition are cut to powers of two, which need no
padding.  A null text is empty and holds the end token only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from phrasecast.llm.frames import column, documents
from phrasecast.llm.tokens import TextEncoder, default_tokenizer, encoder

SEQUENCE_TOKENS = 1024
END = 0
#: Segments and loss-bearing tokens that a sequence may hold.
MAX_SEGMENTS = 64
#: Pieces that wait for a sequence at the same time.
POOL = 2048
#: Word parts whose token ids a task keeps, if workers shall free them after it.
SMALL_STORE = 50_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, " \
         "offset long, loss_tokens long"


@dataclass
class Packer:
    """Places pieces (document, start, ids, loss flags) into sequences."""
    tokens: int = SEQUENCE_TOKENS
    segments: int = MAX_SEGMENTS
    loss: int = SEQUENCE_TOKENS
    pool: list = field(default_factory=list)
    sequence: int = 0

    def _cut(self, piece: tuple, n: int) -> tuple[tuple, tuple]:
        doc, start, ids, flags = piece
        return (doc, start, ids[:n], flags[:n]), (doc, start + n, ids[n:], flags[n:])

    def add(self, doc: int, ids: np.ndarray, flags: np.ndarray) -> Iterator[tuple]:
        """Take a document; yields (piece, sequence, offset) as sequences fill."""
        piece = (doc, 0, ids, flags)
        while len(piece[2]) >= self.tokens and flags.size and np.count_nonzero(piece[3][:self.tokens]) <= self.loss:
            full, piece = self._cut(piece, self.tokens)
            yield full, self.sequence, 0
            self.sequence += 1
        while len(piece[2]):
            part, piece = self._cut(piece, min(self.tokens, len(piece[2])))
            self.pool.append(part)
        if len(self.pool) >= POOL:
            yield from self.pack(len(self.pool) // 2)

    def pack(self, leave: int) -> Iterator[tuple]:
        """Fill sequences until at most ``leave`` pieces wait."""
        pool = self.pool
        need = np.array([(len(p[2]), 1, np.count_nonzero(p[3])) for p in pool], float).reshape(-1, 3)
        most = np.array([self.tokens, self.segments, self.loss], float)
        waiting = np.ones(len(pool), bool)
        left = len(pool)
        while left > leave:
            if not leave and need[waiting, 0].sum() < self.tokens:
                break
            room, offset = most.copy(), 0
            while room[0] and room[1] and left:
                fits = waiting & (need <= room).all(1)
                score = np.where(fits, need @ (room / most ** 2), -1)
                k = int(score.argmax())
                if score[k] < 0:  # none fits: cut the one with the most tokens
                    k = int(np.where(waiting, need[:, 0], -1).argmax())
                    n = self._prefix(pool[k][3], int(room[0]), int(room[2]))
                    if not n:
                        break
                    piece, pool[k] = self._cut(pool[k], n)
                    need[k] = len(pool[k][2]), 1, np.count_nonzero(pool[k][3])
                else:
                    piece, waiting[k], left = pool[k], False, left - 1
                yield piece, self.sequence, offset
                offset += len(piece[2])
                room -= len(piece[2]), 1, np.count_nonzero(piece[3])
            self.sequence += 1
        self.pool = [p for p, w in zip(pool, waiting) if w]

    @staticmethod
    def _prefix(flags: np.ndarray, tokens: int, loss: int) -> int:
        """Tokens of the longest prefix within both limits."""
        over = np.flatnonzero(np.cumsum(flags[:tokens]) > loss)
        return int(over[0]) if len(over) else min(tokens, len(flags))

    def finish(self) -> Iterator[tuple]:
        """Pack the rest, the last of it into sequences of power-of-two length."""
        yield from self.pack(0)
        total = sum(len(p[2]) for p in self.pool)
        while self.pool:
            size, offset, segments, loss = 1 << (total.bit_length() - 1), 0, 0, 0
            while offset < size and segments < self.segments:
                n = self._prefix(self.pool[0][3], min(size - offset, len(self.pool[0][2])), self.loss - loss)
                if not n:
                    break
                piece, rest = self._cut(self.pool[0], n)
                self.pool[:1] = [rest] if len(rest[2]) else []
                yield piece, self.sequence, offset
                offset, segments, loss = offset + n, segments + 1, loss + np.count_nonzero(piece[3])
            total -= offset
            self.sequence += 1


def pack(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", end: int = END,
         tokens: int = SEQUENCE_TOKENS, segments: int = MAX_SEGMENTS, loss: int | None = None,
         prompt: str | None = None, keep_encoder: bool = True) -> DataFrame:
    """Tokenize and pack ``docs``; one row per piece.

    ``prompt`` names a column whose text stands before ``text`` and bears no
    loss, for instruction data.  Workers keep the token ids of common words for
    later tasks; without ``keep_encoder`` they free that memory for other work.
    """
    rows = docs.select(column(key).cast("bigint").alias("id"), column(text).cast("string").alias("text"),
                       (column(prompt).cast("string") if prompt else F.lit(None).cast("string")).alias("prompt"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = (encoder(tokenizer) if keep_encoder else TextEncoder(tokenizer, SMALL_STORE)).encode
        packer = Packer(tokens, segments, tokens if loss is None else loss)
        task = TaskContext.get().partitionId() << 36
        last = np.array([end], np.uint32)

        def rows_of(placed: Iterator[tuple]) -> Iterator[tuple]:
            for (doc, start, ids, flags), sequence, offset in placed:
                name, total = doc
                yield (name, start, len(ids), zlib.crc32(ids.tobytes()), total, task + sequence, offset,
                       int(np.count_nonzero(flags)))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            names = [x.split()[0] for x in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names=names)

        out: list[tuple] = []
        for batch in batches:
            for name, ahead, body in zip(batch.column(0).to_pylist(), encode(batch.column(2)), encode(batch.column(1))):
                ids = np.concatenate([ahead, body, last])
                flags = np.ones(len(ids), bool)
                flags[:len(ahead)] = False
                out += rows_of(packer.add((name, len(ids)), ids, flags))
                if len(out) > 20_000:
                    yield batch_of(out)
                    out = []
        out += rows_of(packer.finish())
        if out:
            yield batch_of(out)

    return rows.mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of the folder's table."""
    return pack(documents(spark, folder, "doc_id", "text"), default_tokenizer())
