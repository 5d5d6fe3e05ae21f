"""Repeated passages: remove every byte that a string of 400 bytes covers which
also starts anywhere else in the corpus.

Texts are parsed by their own content.  A rolling hash picks triggers, so equal
passages are cut at equal places, wherever they stand.  All strings that start
between two triggers are settled at once if the text from the first trigger to
400 bytes behind the second repeats, or if the text behind the second (their core)
is unique.  Single strings are counted only where a repeat begins or ends, and in
settled groups with the same core.

Bytes are judged on the input.  A null text is empty.  Rows with equal ids are
texts of their own.  The bytes left can cut a character in two, so they are binary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from phrasecast.llm import words as W
from phrasecast.llm.blocks import ask, deal, unpack, use
from phrasecast.llm.frames import carry, documents, restore

LENGTH = 400
#: Bytes that decide on a trigger, and one position in so many is one.
TRIGGER_BYTES = 8
ONE_IN = 40


@dataclass
class Parse:
    """Groups of string starts (``low`` to ``high``, both included) by the trigger
    that follows them."""
    sums: np.ndarray
    low: np.ndarray
    high: np.ndarray
    trigger: np.ndarray  # -1: none follows
    whole: np.ndarray    # hash from the trigger before to the end of the last string; 0: unknown
    core: np.ndarray     # hash of what all near strings of the group hold; 0: none do
    length: int

    def near(self) -> np.ndarray:
        """The first start whose string holds the core."""
        return np.where(self.core > 0, np.maximum(self.low, self.trigger - self.length // 2), self.high + 1)


def parse(data: np.ndarray, offsets: np.ndarray, length: int) -> Parse:
    sums = W.rolling(data)
    n = max(0, len(data) - TRIGGER_BYTES + 1)
    mark = (sums[TRIGGER_BYTES:TRIGGER_BYTES + n] - sums[:n]) * W.powers(W._BACK, len(sums))[:n]
    at = np.flatnonzero(mark < np.uint64(2**64 // ONE_IN))
    doc = np.searchsorted(offsets, at, "right") - 1
    inside = at + TRIGGER_BYTES <= offsets[doc + 1]
    at, doc = at[inside], doc[inside]
    # A last group in each document: starts behind its last trigger.
    docs = np.arange(len(offsets) - 1)
    of = np.concatenate([doc, docs])
    trigger = np.concatenate([at, np.full(len(docs), -1)])
    order = np.lexsort((np.where(trigger < 0, len(data), trigger), of))
    of, trigger = of[order], trigger[order]
    end, opens = offsets[of + 1], np.append(True, of[1:] != of[:-1])
    before = np.where(opens, -1, np.append(-1, trigger[:-1]))
    low = np.where(before < 0, offsets[of], before + 1)
    high = np.minimum(np.where(trigger < 0, len(data), trigger), end - length)
    some = high >= low
    of, trigger, end, before, low, high = (x[some] for x in (of, trigger, end, before, low, high))
    span = lambda ok, a, b: np.where(ok, W.span_hash(sums, np.where(ok, a, 0), np.where(ok, b, 0)) | np.uint64(1), np.uint64(0))
    whole = span((before >= 0) & (trigger >= 0) & (trigger + length <= end), before, trigger + length)
    core = span((trigger >= 0) & (trigger + length // 2 <= end), trigger, trigger + length // 2)
    return Parse(sums, low, high, trigger, whole, core, length)


def _spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from low to high, both included, range by range."""
    n = np.maximum(high - low + 1, 0)
    return np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


def _in(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


#: What a block is told about a key.
REPEATED, CONTESTED = 1, 2


def told_keys(told: pa.Table, what: int) -> np.ndarray:
    keys, facts, _ = unpack(told, np.uint8)
    return np.sort(keys[facts == what])


def open_starts(found: Parse, repeated: np.ndarray, contested: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Groups that repeat as a whole, and the starts of strings to count: those
    of other groups and, with ``contested`` cores, what they can be equal to."""
    settled = _in(found.whole, repeated)
    near, core = found.near(), _in(found.core, repeated)
    more = ~settled
    if contested is not None:
        more, core = np.ones(len(settled), bool), np.where(settled, _in(found.core, contested), core)
    far = _spread(found.low[more], np.minimum(near - 1, found.high)[more])
    core &= more
    return settled, np.concatenate([far, _spread(near[core], found.high[core])])


def _counted(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)
    return keys, np.minimum(counts, 2).astype(np.uint8)


def _repeated(keys: np.ndarray, counts: np.ndarray, first: np.ndarray) -> list:
    """For each block, those of its keys that occur twice or more anywhere."""
    order = np.argsort(keys, kind="stable")
    start = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    sums = np.add.reduceat(counts[order].astype(np.int64), start)
    many = np.empty(len(keys), bool)
    many[order] = np.repeat(sums > 1, np.diff(np.append(start, len(keys))))
    return [(keys[a:b][many[a:b]], np.ones(np.count_nonzero(many[a:b]), np.uint8)) for a, b in zip(first, first[1:])]


def _contested(keys: np.ndarray, unsettled: np.ndarray, first: np.ndarray) -> list:
    """For each block, those of its cores that an unsettled group has anywhere."""
    asked = np.unique(keys[unsettled > 0])
    hit = _in(keys, asked)
    return [(keys[a:b][hit[a:b]], np.full(np.count_nonzero(hit[a:b]), CONTESTED, np.uint8)) for a, b in zip(first, first[1:])]


def drop_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary)."""
    dealt = deal(carry(docs, text, key))

    def parses(table: pa.Table):
        data, offsets = W.buffers(table["text"])
        for a, b in W.pieces(offsets):
            part = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            yield *part, parse(*part, length)

    def groups(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _counted([x[x > 0] for *_, found in parses(table) for x in (found.whole, found.core)])

    def cores(table: pa.Table, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        repeated, keys, unsettled = told_keys(told, REPEATED), [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
        for *_, found in parses(table):
            some = _in(found.core, repeated)
            keys.append(found.core[some])
            unsettled.append(~_in(found.whole, repeated)[some])
        keys, unsettled = np.concatenate(keys), np.concatenate(unsettled)
        distinct = np.unique(keys)
        return distinct, _in(distinct, np.unique(keys[unsettled])).astype(np.uint8)

    def strings(table: pa.Table, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        repeated, contested, keys = told_keys(told, REPEATED), told_keys(told, CONTESTED), []
        for *_, found in parses(table):
            at = open_starts(found, repeated, contested)[1]
            keys.append(W.span_hash(found.sums, at, at + length) & ~np.uint64(1))
        return _counted(keys)

    def cut(table: pa.Table, told: pa.Table) -> list:
        repeated, out = told_keys(told, REPEATED), []
        for data, offsets, found in parses(table):
            settled, at = open_starts(found, repeated)
            at = at[_in(W.span_hash(found.sums, at, at + length) & ~np.uint64(1), repeated)]
            edge = np.bincount(np.concatenate([found.low[settled], at]), minlength=len(data) + 1)
            edge -= np.bincount(np.concatenate([found.high[settled], at]) + length, minlength=len(data) + 1)
            gone = np.cumsum(edge)[:-1] > 0
            opens = gone & ~np.append(False, gone[:-1])
            inner = offsets[:-1][np.diff(offsets) > 0]
            opens[inner] = gone[inner]
            sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            kept, removed = data[~gone], sums(gone)
            borders = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]).astype(np.int32)
            out.append((np.diff(offsets), removed, sums(opens), pa.Array.from_buffers(
                pa.binary(), len(removed), [None, pa.py_buffer(borders), pa.py_buffer(kept)])))
        return [*(np.concatenate([x[k] for x in out]) for k in range(3)), pa.chunked_array([x[3] for x in out])]

    told = ask(dealt, groups, _repeated, np.uint8)
    told = told.union(ask(dealt, cores, _contested, np.uint8, told))
    told = told.union(ask(dealt, strings, _repeated, np.uint8, told))
    out = use(dealt, told, ["text", "row"], "n_bytes long, n_removed long, n_spans long, kept binary", cut)
    return restore(out, docs, ["n_bytes", "n_removed", "n_spans", "kept"], text)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every document of the folder's table; what is left goes out as digests."""
    found = drop_repeated_passages(documents(spark, folder, "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
