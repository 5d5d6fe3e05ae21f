"""Line dedup: a line found in several documents stays in the first of them.

A line's key is the line without white space at its ends, in lower case; keys
shorter than ``min_chars`` always stay.  The lines that documents share are
indexed by shards of a minimal perfect hash: each distinct line hash gets its own
slot, and the slots are plain arrays of fingerprints, document counts and owners.
Documents look their lines up in the arrays; lines are never joined.

A null or empty text is one empty line.  Rows with equal ids are one document
when lines are counted, and each row is cleaned.  A null id ranks last.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from phrasecast.llm import words as W
from phrasecast.llm.blocks import ask, deal, unpack, use
from phrasecast.llm.frames import carry, documents, restore

MIN_CHARS = 10
NO_ID = np.iinfo(np.int64).max
SEEN = np.dtype([("low", np.int64), ("high", np.int64), ("rows", np.uint32)])


def line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int):
    """Hash of each line's key, whether it is long enough, and line spans."""
    start, end, first = W.line_spans(data, offsets)
    dark = np.flatnonzero(~W.SPACES[data])
    a, b = np.searchsorted(dark, start), np.searchsorted(dark, end)
    dark = np.append(dark, 0)
    full = b > a
    low, high = np.where(full, dark[np.minimum(a, len(dark) - 1)], 0), np.where(full, dark[b - 1] + 1, 0)
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    return W.span_hash(W.rolling(W.LOWER[data]), low, high), points[high] - points[low] >= min_chars, start, end, first


@dataclass
class PerfectHash:
    """Minimal perfect hash: keys alone in their cell of a level take the cell,
    the others go on to the next level; a key's slot is its cell's rank."""
    levels: list[tuple[int, np.ndarray, np.ndarray]]  # slots before, bits, ranks

    @staticmethod
    def _cell(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (W.mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def build(keys: np.ndarray) -> "PerfectHash":
        levels, before = [], 0
        while len(keys):
            size = 2 * len(keys) + 1
            cell = PerfectHash._cell(keys, len(levels), size)
            bits = np.bincount(cell, minlength=size) == 1
            levels.append((before, bits, (np.cumsum(bits) - bits).astype(np.uint32)))
            before += np.count_nonzero(bits)
            keys = keys[~bits[cell]]
        return PerfectHash(levels)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        """Slots of the keys it was built on; any slot or -1 for others."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (before, bits, ranks) in enumerate(self.levels):
            cell = self._cell(keys[left], level, len(bits))
            hit = bits[cell]
            out[left[hit]] = before + ranks[cell[hit]]
            left = left[~hit]
        return out


@dataclass
class LineIndex:
    """Arrays by slot.  A fingerprint has 64 bits, so that among a trillion
    lines no unknown one passes for a known one."""
    hash: PerfectHash
    fingerprint: np.ndarray
    documents: np.ndarray
    owner: np.ndarray

    @staticmethod
    def build(keys: np.ndarray, seen: np.ndarray) -> "LineIndex":
        perfect = PerfectHash.build(keys)
        order = np.argsort(perfect.slot(keys))
        return LineIndex(perfect, W.mix(keys[order]), seen["rows"][order], seen["low"][order])

    def owners(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether several documents hold each line, and the first that does."""
        slot = self.hash.slot(keys)
        known = slot >= 0
        known[known] = self.fingerprint[slot[known]] == W.mix(keys[known])
        return known, np.where(known, self.owner[np.where(known, slot, 0)] if len(self.owner) else 0, 0)


def _ids(table: pa.Table) -> np.ndarray:
    return table["id"].fill_null(int(NO_ID)).to_numpy()


def merged(keys: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their lowest and highest document and row count."""
    order = np.argsort(keys, kind="stable")
    keys, seen = keys[order], seen[order]
    edge = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    out = np.zeros(len(edge), SEEN)
    if len(edge):
        out["low"], out["high"] = np.minimum.reduceat(seen["low"], edge), np.maximum.reduceat(seen["high"], edge)
        out["rows"] = np.minimum(np.add.reduceat(seen["rows"].astype(np.int64), edge), 2**32 - 1)
    return keys[edge], out


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id",
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with cleaned texts, ``n_lines`` (before) and ``n_dropped``."""
    dealt = deal(carry(docs, text, key))

    def question(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        (data, offsets), ids, found = W.buffers(table["text"]), _ids(table), []
        for a, b in W.pieces(offsets):
            keys, long, _, _, first = line_keys(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], min_chars)
            seen = np.ones(np.count_nonzero(long), SEEN)
            seen["low"] = seen["high"] = np.repeat(ids[a:b], np.diff(first))[long]
            found.append(merged(keys[long], seen))
        return merged(*map(np.concatenate, zip(*found)))

    def answer(keys: np.ndarray, seen: np.ndarray, first: np.ndarray) -> list:
        all_keys, all_seen = merged(keys, seen)
        shared = all_seen["low"] != all_seen["high"]
        at = np.searchsorted(all_keys, keys)
        out = []
        for a, b in zip(first, first[1:]):
            mine = at[a:b][shared[at[a:b]]]
            out.append((all_keys[mine], all_seen[mine]))
        return out

    def clean(table: pa.Table, told: pa.Table) -> list:
        # One small index per shard: keys of different shards never meet.
        shards = {s: LineIndex.build(*unpack(told.slice(k, 1), SEEN)[:2]) for k, s in enumerate(told["shard"].to_pylist())}
        (data, offsets), ids = W.buffers(table["text"]), _ids(table)
        texts, lines, dropped = table["text"].to_pylist(), [], []
        for a, b in W.pieces(offsets):
            keys, long, start, end, first = line_keys(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], min_chars)
            doc, drop = np.repeat(np.arange(a, b), np.diff(first)), np.zeros(len(keys), bool)
            shard = np.where(long, (keys % np.uint64(n_shards)).astype(np.int64), -1)
            order = np.argsort(shard, kind="stable")
            for s, lo, hi in zip(*_groups(shard[order])):
                if s in shards:
                    at = order[lo:hi]
                    known, owner = shards[s].owners(keys[at])
                    drop[at] = known & (owner != ids[doc[at]])
            gone = np.bincount(doc[drop] - a, minlength=b - a)
            for d in np.flatnonzero(gone):
                stay = np.flatnonzero(~drop[first[d]:first[d + 1]]) + first[d]
                body, base = texts[a + d], offsets[a + d] - offsets[a]
                texts[a + d] = b"\n".join([body[start[k] - base:end[k] - base] for k in stay])
            lines.append(np.diff(first))
            dropped.append(gone)
        return [pa.array(texts, pa.binary()), pa.array(np.concatenate(lines), pa.int64()),
                pa.array(np.concatenate(dropped), pa.int64())]

    n_shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = use(dealt, ask(dealt, question, answer, SEEN), ["row"], "text binary, n_lines long, n_dropped long", clean)
    return restore(out, docs, ["n_lines", "n_dropped"], text)


def _groups(values: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Runs of equal values: value, start, end."""
    start = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[start].tolist(), start, np.append(start[1:], len(values))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every document of the folder's table; texts go out as digests."""
    found = drop_repeated_lines(documents(spark, folder, "doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped",
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
