"""Benchmark decontamination: which documents quote benchmark items word for word.

Every run of 13 item words is a window (a shorter item is one window).  A
window's words are ordered by how rare they are in the corpus, and a document
can hold the window only if it holds the rarest one, so only that word is looked
up.  A match fixes where the window would start; what fits the document there
is compared as a whole.

Items are the query side: they are dealt into blocks of bounded size, each block
is broadcast, and every document is scanned against every block.  Null texts
have no words; an item with a null id goes by the empty string; rows with equal
item ids are one item; repeated document rows are judged one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from phrasecast.llm import words as W
from phrasecast.llm.frames import carry, column, documents, per_batch, restore

#: Letters, digits and all bytes beyond ASCII make words.
BREAKS = np.ones(256, bool)
for _span in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    BREAKS[slice(*_span)] = False

WINDOW = 13
#: Bytes of item text in a block, which bounds what is broadcast at once.
BLOCK_BYTES = 32 << 20
#: A document is contaminated if one word in so many is a benchmark's.
ONE_WORD_IN = 20


def split(column_: pa.Array) -> W.Words:
    data, offsets = W.buffers(column_)
    return W.words(data, offsets, BREAKS)


def window_hashes(sums: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    back = W.powers(W._BACK, len(sums))
    return W.mix((sums[start + size] - sums[start]) * back[start] + size.astype(np.uint64))


def word_sums(hashes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * W.powers(W._STEP, len(hashes)))])


@dataclass
class Index:
    """Windows of a block of items by their rarest word."""
    word: np.ndarray      # sorted
    position: np.ndarray  # of the word in its window
    size: np.ndarray
    hash: np.ndarray
    item: np.ndarray
    names: list[str]


def index(names: list[str], words: W.Words, vocabulary: np.ndarray, counts: np.ndarray) -> Index:
    length = np.diff(words.first)
    size = np.minimum(length, WINDOW)
    n = np.where(length > 0, length - size + 1, 0)
    item = np.repeat(np.arange(len(n)), n)
    start = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
    size = size[item]
    rarity = counts[np.searchsorted(vocabulary, words.hash)] if len(vocabulary) else np.zeros(0, np.int64)
    best, at = np.full(len(item), np.iinfo(np.int64).max), np.zeros(len(item), np.int64)
    for k in range(WINDOW):
        here = np.flatnonzero(size > k)
        less = here[rarity[start[here] + k] < best[here]]
        best[less], at[less] = rarity[start[less] + k], k
    hashes = window_hashes(word_sums(words.hash), start, size)
    rare = words.hash[start + at]
    _, one = np.unique(np.stack([item.astype(np.uint64), hashes]), axis=1, return_index=True)
    one = one[np.argsort(rare[one], kind="stable")]
    return Index(rare[one], at[one], size[one], hashes[one], item[one], names)


def find(words: W.Words, at: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word, size and item of each occurrence of a window."""
    a, b = np.searchsorted(at.word, words.hash), np.searchsorted(at.word, words.hash, "right")
    hit = np.flatnonzero(b > a)
    n = (b - a)[hit]
    where = np.repeat(hit, n)
    entry = np.repeat(a[hit], n) + np.arange(len(where)) - np.repeat(np.cumsum(n) - n, n)
    doc = np.searchsorted(words.first, where, "right") - 1
    start, size = where - at.position[entry], at.size[entry]
    fits = np.flatnonzero((start >= words.first[doc]) & (start + size <= words.first[doc + 1]))
    doc, start, size, entry = doc[fits], start[fits], size[fits], entry[fits]
    same = window_hashes(word_sums(words.hash), start, size) == at.hash[entry]
    return doc[same], start[same], size[same], at.item[entry[same]]


def rarity(docs: DataFrame, vocabulary, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """How often each word of the broadcast ``vocabulary`` occurs in the corpus."""
    def count(batches):
        known = vocabulary.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            data, offsets = W.buffers(batch.column(0))
            for a, b in W.pieces(offsets):
                found = W.words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], BREAKS).hash
                at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
                if len(known):
                    total += np.bincount(at[known[at] == found], minlength=len(known))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["word", "n"])

    found = (docs.select(column(text).cast("binary").alias("text")).mapInArrow(count, "word long, n long")
             .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(vocabulary.value), np.int64)
    counts[found["word"].to_numpy()] = found["n"].to_numpy()
    return vocabulary.value, counts


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id",
                  item_text: str = "text", item_key: str = "item_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a window), ``item_ids``
    (sorted) and ``contaminated``."""
    spark = docs.sparkSession
    items = items.select(F.coalesce(column(item_key).cast("string"), F.lit("")).alias("item"),
                         column(item_text).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    rows = carry(docs, text, key).withColumn("found", F.lit(None).cast("array<binary>"))
    for k in range(blocks):
        block = (items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)).toArrow()
        words = split(block["text"])
        vocabulary = spark.sparkContext.broadcast(np.unique(words.hash))
        at = spark.sparkContext.broadcast(index(block["item"].to_pylist(), words, *rarity(docs, vocabulary, text)))
        rows = per_batch(rows, ["id", "text", "row"], "found array<binary>", _scan(at))
    out = per_batch(rows, ["text", "row"], "n_words long, n_hit long, item_ids array<string>, contaminated boolean", _sum_up)
    return restore(out, docs, out.columns[2:], text)


def _scan(at):
    """Add to each document's ``found`` the spans in its words that a block's
    windows cover, then the items: one array of numbers, then names."""
    def work(batch: pa.RecordBatch) -> list:
        data, offsets = W.buffers(batch.column(1))
        out = batch.column(3).to_pylist()
        for a, b in W.pieces(offsets):
            words = W.words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], BREAKS)
            doc, start, size, item = find(words, at.value)
            order = np.argsort(doc, kind="stable")
            edge = np.searchsorted(doc[order], np.arange(b - a + 1))
            for d in range(b - a):
                of = order[edge[d]:edge[d + 1]]
                spans = np.stack([start[of] - words.first[d], size[of]])
                names = [at.value.names[x].encode() for x in np.unique(item[of])]
                n = words.first[d + 1] - words.first[d]
                out[a + d] = [*(out[a + d] or [int(n).to_bytes(8, "little")]), spans.tobytes(), b"%d" % len(names), *names]
        return [pa.array(out, pa.list_(pa.binary()))]
    return work


def _sum_up(batch: pa.RecordBatch) -> list:
    words, hits, names = [], [], []
    for n, *rest in batch.column(3).to_pylist():
        n, items, spans = int.from_bytes(n, "little"), set(), []
        while rest:
            spans.append(np.frombuffer(rest[0], np.int64).reshape(2, -1))
            count = int(rest[1])
            items.update(x.decode() for x in rest[2:2 + count])
            rest = rest[2 + count:]
        start, size = np.concatenate(spans, 1)
        edge = np.zeros(n + 1, np.int64)
        if len(start):
            np.add.at(edge, start, 1)
            np.add.at(edge, start + size, -1)
        words.append(n)
        hits.append(int(np.count_nonzero(np.cumsum(edge)[:n])))
        names.append(sorted(items))
    return [pa.array(words, pa.int64()), pa.array(hits, pa.int64()), pa.array(names, pa.list_(pa.string())),
            [h > 0 and ONE_WORD_IN * h >= n for n, h in zip(words, hits)]]


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document against all benchmark items, without texts."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = decontaminate(documents(spark, folder, "doc_id", "text"), items)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
