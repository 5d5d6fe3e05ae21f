"""Packing with few sequences: the fullest combination of lengths fills each bin.

This is minimum bin slack.  A bin starts with the longest piece left; a subset-sum
table over the lengths that are left, kept as the bits of one integer, tells which
sums the rest of the bin can reach, and the pieces of the largest sum are taken out.
Only how often each length occurs matters for that, so the combinations are found on
one small table of counts, whatever the size of the corpus, and a combination serves
as many bins as its pieces last.  The pieces themselves are numbered within their
length and look up their bin, each on its own.

A document is cut only if it is longer than a sequence.  A null text is empty and holds
the end token only; repeated rows are packed each on their own; a null id stays null.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from phrasecast.llm.frames import column, documents
from phrasecast.llm.tokens import default_tokenizer, encoder
from phrasecast.sources.store import TableStore, new_version_name

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
PLACES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def fullest(left: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length make the largest sum within ``room``; ``left``
    holds the count of each length, longest first."""
    reach, steps, goal = 1, [], 1 << room
    within = (goal << 1) - 1
    for length, count in left.items():
        if length > room:
            continue
        steps.append((length, reach))
        copies, block = min(count, room // length), 1
        while copies:  # blocks of 1, 2, 4, ... copies reach every number of them
            block = min(block, copies)
            reach |= reach << length * block & within
            copies, block = copies - block, block * 2
        if reach & goal:
            break
    taken, total = {}, reach.bit_length() - 1
    for length, before in reversed(steps):
        copies = 0
        while not before >> total & 1:
            total, copies = total - length, copies + 1
        if copies:
            taken[length] = copies
    return taken


@dataclass
class Plan:
    """Runs of pieces of one length, sorted by length and first number: piece ``first``
    and those after it go to ``bin`` and the bins after it, ``copies`` in each, from
    position ``offset`` on."""
    length: np.ndarray
    first: np.ndarray
    bin: np.ndarray
    copies: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bin and offset of pieces, given their length and number within it."""
        key = lambda size, nth: size << 44 | nth  # no length occurs 2**44 times
        at = np.searchsorted(key(self.length, self.first), key(length, number), "right") - 1
        inside = number - self.first[at]
        return (self.bin[at] + inside // self.copies[at],
                self.offset[at] + inside % self.copies[at] * length)


def plan(counts: dict[int, int], tokens: int) -> Plan:
    """Bins for ``counts`` pieces of each length up to ``tokens``."""
    left = dict(sorted(counts.items(), reverse=True))
    used, runs, bins = dict.fromkeys(left, 0), [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = fullest(left, tokens - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for length, copies in chosen.items():
            runs.append((length, used[length], bins, copies, offset))
            used[length] += times * copies
            offset += length * copies
            left[length] -= times * copies
            if not left[length]:
                del left[length]
        bins += times
    return Plan(*np.array(sorted(runs), np.int64).reshape(-1, 5).T)


def cut(docs: DataFrame, tokenizer: str, text: str, key: str, end: int, tokens: int) -> DataFrame:
    """Pieces of all documents, numbered within their length and input partition."""
    rows = docs.select(column(key).cast("bigint").alias("id"), column(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer).encode, TaskContext.get().partitionId(), [0] * (tokens + 1)
        for batch in batches:
            found = []
            for name, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end))
                for k, start in enumerate(range(0, len(ids), tokens)):
                    piece = ids[start:start + tokens]
                    found.append((name, k, start, len(piece), zlib.crc32(piece), part, seen[len(piece)]))
                    seen[len(piece)] += 1
            if found:
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)],
                                                 names=[x.split()[0] for x in PIECES.split(", ")])

    return rows.mapInArrow(run, PIECES)


def pack(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", end: int = END,
         tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` and pack them into few sequences; one row per piece."""
    # Stored once: the numbers within a length must not change between the steps.
    pieces = TableStore(docs.sparkSession).publish(cut(docs, tokenizer, text, key, end, tokens),
                                                   f"pieces/{new_version_name()}")
    sizes = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most one row for each length up to that of a sequence.
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    bins = plan(counts, tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = bins.place(batch.column(3).to_numpy(), batch.column(5).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             names=[x.split()[0] for x in PLACES.split(", ")])

    return (pieces.join(before, ["part", "length"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))
            .mapInArrow(run, PLACES))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of the folder's table into as few sequences as possible."""
    return pack(documents(spark, folder, "doc_id", "text"), default_tokenizer(TOKENIZER_FILE))
