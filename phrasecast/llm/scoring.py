"""Language-model scoring: log10 probability of whole texts under a bigram model
of the corpus, next to the score of single words.

Counts are gathered from all training documents.  Each block of documents gets
the counts of the n-grams it holds and lays them out as a trie in a mapped file:
Elias-Fano coded pointers lead from a word to its successors, the successors'
numbers are Elias-Fano coded relative to their context, and smoothed
probabilities are kept in 16 bits.

    p(w | v) = (count(v w) + PRIOR * p(w)) / (count(v) + PRIOR)

Documents whose id has a crc32 divisible by ten (as text) are held out; a null id
counts as the empty text and is held out.  A null or empty text is its end only.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from phrasecast.llm import words as W
from phrasecast.llm.blocks import PACKET, ask, by_shard, deal, dump, load, use
from phrasecast.llm.frames import carry, documents

#: Weight of the single-word probability in a context, in occurrences.
PRIOR = 20.0
#: Added to every word's count.
ADDED = 0.1
#: Stand for the end of a text and for its beginning as a context.
STOP, START = np.uint64(1), np.uint64(2)
PAIR = np.uint64(1 << 63)
STEPS = 2**16 - 1


@dataclass
class EliasFano:
    """A non-decreasing sequence: low bits as numbers, high bits in unary."""
    low: np.ndarray
    high: np.ndarray  # packed bits: a one for each value, a zero closes a bucket
    shift: int

    @staticmethod
    def build(values: np.ndarray, most: int) -> "EliasFano":
        shift = max(0, int(most // max(len(values), 1)).bit_length() - 1)
        top = (values >> shift).astype(np.int64)
        bits = np.zeros(len(values) + int(most >> shift) + 1, bool)
        bits[top + np.arange(len(values))] = True
        kind = np.uint16 if shift <= 16 else np.uint32 if shift <= 32 else np.uint64
        return EliasFano((values & ((1 << shift) - 1)).astype(kind), np.packbits(bits, bitorder="little"), shift)

    def buckets(self) -> np.ndarray:
        """Where the values of each bucket begin."""
        bits = np.unpackbits(self.high, bitorder="little")
        close = np.flatnonzero(bits == 0)
        return np.concatenate([[0], close - np.arange(len(close))])

    def values(self) -> np.ndarray:
        top = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(len(self.low))
        return (top << self.shift) + self.low.astype(np.int64)

    def find(self, wanted: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Index of each wanted value, or -1: search within its bucket."""
        top, low = wanted >> self.shift, (wanted & ((1 << self.shift) - 1)).astype(self.low.dtype)
        a, end = buckets[top], buckets[top + 1]
        b = end.copy()
        while len(self.low) and (open_ := a < b).any():
            middle = (a + b) >> 1
            less = open_ & (self.low[np.minimum(middle, len(self.low) - 1)] < low)
            a, b = np.where(less, middle + 1, a), np.where(less | ~open_, b, middle)
        if not len(self.low):
            return np.full(len(wanted), -1)
        return np.where((a < end) & (self.low[np.minimum(a, len(self.low) - 1)] == low), a, -1)


def mapped(array: np.ndarray) -> np.ndarray:
    """The array in a file of its own that goes when the array does."""
    if not array.size:
        return array
    with tempfile.TemporaryFile() as file:
        array.tofile(file)
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


@dataclass
class Trie:
    """Words by number, and their successors as word numbers from the context's
    own range on."""
    words: int
    single: np.ndarray     # log10 p(w), quantised
    context: np.ndarray    # log10 of what a context leaves to single words
    successors: EliasFano  # context * words + word
    pair: np.ndarray       # log10 p(w | v), quantised
    scale: float

    @staticmethod
    def build(p: np.ndarray, in_context: np.ndarray, context: np.ndarray, word: np.ndarray, counts: np.ndarray) -> "Trie":
        """``in_context``: occurrences by context, one more than words (the
        beginning); ``context``, ``word``: sorted pairs with their ``counts``."""
        left = np.log10(PRIOR / (in_context + PRIOR))
        joint = np.log10((counts + PRIOR * p[word]) / (in_context[context] + PRIOR))
        least = min(np.log10(p).min(), left.min(), joint.min(initial=0), -1e-9)
        code = lambda x: mapped(np.round(x / least * STEPS).astype(np.uint16))
        n = len(p)
        coded = EliasFano.build(context.astype(np.int64) * n + word, n * (n + 1))
        return Trie(n, code(np.log10(p)), code(left), EliasFano(mapped(coded.low), mapped(coded.high), coded.shift),
                    code(joint), least / STEPS)

    def score(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 p(word | context)."""
        buckets = self.successors.buckets()
        out = np.empty(len(word))
        for a in range(0, len(word), 1 << 18):
            v, w = context[a:a + (1 << 18)].astype(np.int64), word[a:a + (1 << 18)]
            at = self.successors.find(v * self.words + w, buckets)
            backed_off = self.context[v].astype(np.int64) + self.single[w]
            out[a:a + len(w)] = np.where(at >= 0, self.pair[at] if len(self.pair) else 0, backed_off) * self.scale
        return out


def tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by STOP, and where texts begin."""
    (data, offsets), found, sizes = W.buffers(table["text"]), [], []
    for a, b in W.pieces(offsets):
        words = W.words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        of = np.repeat(np.arange(b - a), np.diff(words.first))
        out = np.full(len(of) + b - a, STOP)
        out[np.arange(len(of)) + of] = words.hash >> np.uint64(1)
        found.append(out)
        sizes.append(np.diff(words.first) + 1)
    return np.concatenate(found), np.cumsum(np.concatenate([[0], *sizes]))


@dataclass
class Grams:
    """Distinct words and pairs of a block, and those of each token."""
    keys: np.ndarray
    counts: np.ndarray  # in the block's training documents
    first: np.ndarray
    words: np.ndarray
    word: np.ndarray
    context: np.ndarray  # word number; the number of words: the beginning
    pairs: np.ndarray    # context * words + word


def grams(table: pa.Table) -> Grams:
    hashes, first = tokens(table)
    training = np.repeat(~table["held_out"].to_numpy(), np.diff(first))
    words, word = np.unique(hashes, return_inverse=True)
    context = np.append(len(words), word[:-1])
    context[first[:-1]] = len(words)
    pairs, pair = np.unique(context * len(words) + word, return_inverse=True)
    before = np.append(words, START)
    keys = W.mix(before[pairs // len(words)] * np.uint64(W._STEP) + words[pairs % len(words)]) | PAIR
    counts = np.concatenate([np.bincount(word[training], minlength=len(words)),
                             np.bincount(pair[training], minlength=len(pairs))])
    return Grams(np.concatenate([words, keys]), counts.astype(np.uint32), first, words, word, context, pairs)


def _totals(keys: np.ndarray, counts: np.ndarray, first: np.ndarray) -> list:
    """Corpus counts of the keys of each block, and how many words there are."""
    order = np.argsort(keys, kind="stable")
    start = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    sums = np.add.reduceat(counts[order].astype(np.int64), start)
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(sums, np.diff(np.append(start, len(keys))))
    single = keys[order][start] < PAIR
    none = np.zeros(0, np.uint64)
    return [(none, totals[a:b].astype(np.uint32)) for a, b in zip(first, first[1:])] + [
        (none, np.array([sums[single].sum(), np.count_nonzero(sums[single])]))]


def score(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each row its ``id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (single words) and ``score``."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held_out = F.crc32(F.coalesce(F.col("id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    dealt = deal(carry(docs, text, key).select("id", "text", held_out.alias("held_out")))

    def question(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = grams(table)
        return found.keys, found.counts

    def sum_up(table: pa.Table) -> pa.Table:
        """Tokens and distinct ones of all shards, for every block."""
        total = np.sum([load(x.as_buffer(), np.int64) for x in table["facts"]], 0)
        return pa.table({"block": pa.array(range(shards), pa.int32()), "shard": pa.array([-1] * shards, pa.int32()),
                         "keys": [b""] * shards, "facts": [dump(total)] * shards})

    told = ask(dealt, question, _totals, np.uint32)
    # One row from each shard makes this group.
    sizes = told.where("block = -1").groupBy("block").applyInArrow(sum_up, PACKET)

    def judge(table: pa.Table, told: pa.Table) -> list:
        found = grams(table)
        order, edge = by_shard(found.keys, shards)
        totals = np.empty(len(order), np.int64)
        for s, facts in zip(told["shard"].to_pylist(), told["facts"]):
            if s < 0:
                n, distinct = load(facts.as_buffer(), np.int64).tolist()
            else:
                totals[order[edge[s]:edge[s + 1]]] = load(facts.as_buffer(), np.uint32)
        size = len(found.words)
        count, pairs = totals[:size], totals[size:]
        p = (count + ADDED) / (n + ADDED * (distinct + 1))
        # A training text has one end and one beginning.  An end is no context.
        ends = count[found.words == STOP].sum()
        seen = pairs > 0
        trie = Trie.build(p, np.append(count, ends), found.pairs[seen] // size, found.pairs[seen] % size, pairs[seen])
        add = lambda x: np.add.reduceat(x, found.first[:-1])
        return [np.diff(found.first), add((count > 0)[found.word].astype(np.int64)), np.full(table.num_rows, n),
                add(np.log10(p)[found.word]), add(trie.score(found.context, found.word))]

    return use(dealt, told.where("block >= 0").union(sizes), ["id", "held_out"],
               "n_tokens long, n_known long, train_tokens long, base_score double, score double", judge)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the folder's table."""
    return score(documents(spark, folder, "doc_id", "text")).withColumnRenamed("id", "doc_id")
