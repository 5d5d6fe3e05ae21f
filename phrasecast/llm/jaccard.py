"""Near duplicates: all documents whose word shingles have a Jaccard similarity
of at least 0.75 are linked, and linked documents share a component.

The hash range of shingles is cut into segments, more for larger sets.  Two
similar sets differ in few shingles, so by the pigeonhole principle they agree
on many segments.  Sets are compared within bands of size; each set signs its
segments for its own band and for the next, where it can be the smaller partner.
A segment is signed by all its shingles, or also with each one left out, which
survives two differences at the price of more signatures; ``allocate`` weighs the
costs for a band.  An empty segment says nothing, as unrelated sets share it.  If a
set fills too few segments, all sets like it do, too, and they sign those of another
cut.  Where no difference is allowed, there is nothing to find and nothing to sign.

Sets must share several signatures, so each may forget its most frequent ones
up to one less than that number: those come from passages that unrelated
documents quote.  A parity sketch of each set rules out most of what still meets: every bit in
which two sketches differ is at least one differing shingle.  The rest is compared
shingle by shingle.

A text with fewer words than a shingle is one shingle; without words it is
linked with nothing.  A null id is the largest.  Rows with equal ids are judged
one by one.  Equal sets count as one in the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from phrasecast.llm import words as W
from phrasecast.llm.components import components
from phrasecast.llm.frames import carry, documents, per_batch, restore
from phrasecast.session import checkpoint_dir

SHINGLE = 5
#: Similarity from which documents are linked, in hundredths.
PERCENT = 75
NO_ID = 2**63 - 1
#: Numbers of 64 bits in a set's sketch.
SKETCH = 8
#: Bits of the filter that tells which texts to read again: 8 MB, at every size.
#: It lets more texts through as it fills up, never fewer than are asked for.
FILTER_BITS = 26
#: Cost of a segment that unrelated sets share by chance, in signatures.
CHANCE_COST = 4
#: Ways to cut the hash range, each for the sets that fill too few segments of the
#: one before; a tenth of the sets of any size at most.
CUTS = 8
#: Parts of a shard's signatures that are sorted one after the other.
MEET_SLICES = 8


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, and where they begin."""
    words = W.words(data, offsets)
    n, docs = np.diff(words.first), len(offsets) - 1
    doc = np.repeat(np.arange(docs), n)
    runs = W.shingles(words.hash, size)
    inside = doc[:len(runs)] == doc[size - 1:] if len(runs) else np.zeros(0, bool)
    keys, of = [runs[inside]], [doc[:len(runs)][inside]]
    for k in range(1, size):
        short = np.flatnonzero(n == k)
        keys.append(W.shingles(words.hash, k)[words.first[short]] if len(short) else np.zeros(0, np.uint64))
        of.append(short)
    keys, of = np.concatenate(keys), np.concatenate(of)
    order = np.lexsort((keys, of))
    keys, of = keys[order], of[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])) if len(keys) else np.zeros(0, bool)
    return keys[new], np.searchsorted(of[new], np.arange(docs + 1))


def set_ids(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(keys), dtype=np.uint64)])
    return W.mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def sketches(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, in ``SKETCH`` numbers, the parity of its shingles by bit."""
    width = 64 * SKETCH
    bit = np.repeat(np.arange(len(first) - 1), np.diff(first)) * width + (W.mix(keys) % np.uint64(width)).astype(np.int64)
    odd = np.bincount(bit, minlength=(len(first) - 1) * width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64).reshape(-1, SKETCH)


@cache
def bands(percent: int, most: int) -> list[int]:
    """Upper sizes of the bands; similar sets are in one band or neighbours."""
    out = [1]
    while out[-1] < most:
        out.append(ceil(out[-1] * 100 / percent))
    return out


def differences(size, most, percent: int):
    """Most shingles in which a set of ``size`` differs from a similar one of up
    to ``most``."""
    return (size + np.minimum(size * 100 // percent, most)) * (100 - percent) // (100 + percent)


@cache
def allocate(most: int, percent: int) -> tuple[int, int]:
    """Segments for sets of up to ``most`` shingles, and how many of them are
    also signed with one shingle left out: the cheapest that similar sets can't
    escape, with some signatures to spare."""
    allowed = int(differences(most, most, percent))
    best = (float("inf"), 1, 1)
    for segments in range(1, most + 1) if most < 40 else {round(most * k / 200) for k in range(10, 130)}:
        size = most / segments
        for left_out in {0, segments // 4, segments // 2, segments}:
            whole = segments - left_out
            filled = whole * (1 - exp(-size)) + left_out * (1 - (1 + size) * exp(-size))
            escaped = min(allowed, whole) + max(0, allowed - whole) / 3
            if filled - escaped >= 1 + most / 20 or segments == left_out == 1 and allowed < 3:
                cost = whole + left_out * (1 + size) + CHANCE_COST * segments * exp(-size)
                best = min(best, (cost, segments, left_out))
    return best[1:]


def signatures(keys: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set (its index), signature, and how many of its most frequent signatures
    the set may forget in that band."""
    size = np.diff(first)
    tops = np.array(bands(percent, int(size.max()) if len(size) else 1))
    own = np.searchsorted(tops, size)
    spread = W.mix(keys)
    out = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for band in np.unique(np.concatenate([own, own + 1])).tolist():
        most = bands(percent, int(tops[-1]) * 2 + 2)[band]
        docs = np.flatnonzero(((own == band) | (own + 1 == band)) & (size > 0) & (differences(size, most, percent) > 0))
        segments, left_out = allocate(most, percent)
        for cut in range(CUTS):
            if not len(docs):
                break
            at = np.repeat(first[docs] - np.cumsum(size[docs]) + size[docs], size[docs]) + np.arange(size[docs].sum())
            doc = np.repeat(np.arange(len(docs)), size[docs])
            place = W.mix(keys[at] + np.uint64(cut)) if cut else keys[at]
            segment = ((place >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
            if cut:
                order = np.lexsort((segment, doc))
                at, segment = at[order], segment[order]
            cell = doc * segments + segment
            start = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            count = np.diff(np.append(start, len(cell)))
            total = np.add.reduceat(spread[at], start)
            label = lambda cells, sums: W.mix(sums + W.mix((cells % segments + (band << 32) + (cut << 48)).astype(np.uint64)))
            loose = segment[start] < left_out
            found = [(doc[start], label(cell[start], total))]
            # With one shingle left out; what is then empty says nothing.
            some = np.repeat(loose & (count > 1), count)
            found.append((doc[some], label(cell[some], np.repeat(total, count)[some] - spread[at][some])))
            telling = np.bincount(doc[start[~loose | (count > 1)]], minlength=len(docs))
            allowed, whole = differences(size[docs], most, percent), segments - left_out
            spare = telling - np.minimum(allowed, whole) - np.maximum(0, allowed - whole) // 3 - 1
            poor = np.flatnonzero(spare < 0)
            # Too few telling segments in every cut: the empty ones must count, too.
            for d in poor if cut == CUTS - 1 else ():
                mine = slice(*np.searchsorted(doc[start], [d, d + 1]))
                empty = np.ones(segments, bool)
                empty[segment[start][mine][~loose[mine] | (count[mine] > 1)]] = False
                cells = np.flatnonzero(empty)
                found.append((np.full(len(cells), d), label(cells, np.zeros(len(cells), np.uint64))))
            of, sign = map(np.concatenate, zip(*found))
            out.append((docs[of], sign, np.maximum(spare, 0)[of]))
            docs = docs[poor]
    return tuple(map(np.concatenate, zip(*out)))


def _send(shards: int, percent: int, size: int):
    """Signatures of each Arrow batch, packed by shard: sets with their counts,
    then 40 bits of each signature (chance matches are compared and dropped)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = W.buffers(batch.column(0))
            for a, b in W.pieces(offsets):
                keys, first = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)
                names = set_ids(keys, first)
                _, once = np.unique(names, return_index=True)
                doc, sign, spare = signatures(keys, first, percent)
                mine = np.isin(doc, once)
                doc, sign, spare = doc[mine], sign[mine], spare[mine]
                shard = (sign % np.uint64(shards)).astype(np.int64)
                order = np.lexsort((spare, doc, shard))
                doc, sign, spare, shard = doc[order], sign[order] // np.uint64(shards), spare[order], shard[order]
                edge = np.searchsorted(shard, np.arange(shards + 1))
                rows = []
                for s in np.flatnonzero(np.diff(edge)):
                    of = slice(edge[s], edge[s + 1])
                    new = np.flatnonzero(np.append(True, (doc[of][1:] != doc[of][:-1]) | (spare[of][1:] != spare[of][:-1])))
                    rows.append((int(s), names[doc[of][new]].tobytes(), spare[of][new].astype(np.uint32).tobytes(),
                                 np.diff(np.append(new, edge[s + 1] - edge[s])).astype(np.uint32).tobytes(),
                                 sign[of].astype(np.uint32).tobytes(), (sign[of] >> np.uint64(32)).astype(np.uint8).tobytes()))
                if rows:
                    shard, *packed = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *map(pa.array, packed)],
                                                     names=["shard", "sets", "spare", "counts", "low", "high"])
        W.free_memory()
    return run


def _meet(table: pa.Table) -> pa.Table:
    """Signatures of one shard that several sets share, found slice by slice of
    the signatures' range, so that only one slice at a time is sorted."""
    read = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
    low, high, counts = read("low", np.uint32), read("high", np.uint8), read("counts", np.uint32)
    entry = np.repeat(np.arange(len(counts), dtype=np.uint32), counts)
    all_sets, all_spare, shard = read("sets", np.int64), read("spare", np.uint32), table["shard"][0].as_py()
    found = []
    for k in range(MEET_SLICES):
        at = np.flatnonzero(high % MEET_SLICES == k)
        keys = low[at] | high[at].astype(np.uint64) << np.uint64(32)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        order = order[np.append(same, False) | np.append(False, same)] if len(keys) else order
        keys, of = keys[order], entry[at[order]]
        sets, spare = all_sets[of], all_spare[of]
        order = np.lexsort((spare, sets, keys))
        keys, sets, spare = keys[order], sets[order], spare[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])) if len(keys) else np.zeros(0, bool)
        keys, sets, spare = keys[new], sets[new], spare[new]
        start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        n = np.diff(np.append(start, len(keys)))
        n = np.repeat(n, n)
        some = n > 1
        found.append(pa.table({"sign": (keys[some] | np.uint64(shard) << np.uint64(40)).view(np.int64), "set": sets[some],
                               "spare": spare[some].astype(np.int64), "n": n[some]}))
    return pa.concat_tables(found)


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _bits(ids: np.ndarray) -> np.ndarray:
    return W.mix(ids.astype(np.int64).view(np.uint64)) >> np.uint64(64 - FILTER_BITS)


def _filter(ids: DataFrame) -> np.ndarray:
    """Packed bits of the filter that all ``ids`` pass."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _bits(batch.column(0).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)),
                                              pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], names=["word", "bits"])

    found = ids.mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def _passes(words: np.ndarray, ids: pa.Array) -> np.ndarray:
    at = _bits(ids.fill_null(NO_ID).to_numpy(zero_copy_only=False))
    return (words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def link_similar(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = PERCENT,
                 size: int = SHINGLE) -> DataFrame:
    """For each row of ``docs`` its ``id``, ``set`` of shingles, the ``root`` that
    linked sets share, ``n_shingles``, and ``component_id``, the smallest id
    among the documents that links lead to."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = carry(docs, text, key)

    def sets(batch: pa.RecordBatch) -> list:
        data, offsets = W.buffers(batch.column(1))
        found = [shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size) for a, b in W.pieces(offsets)]
        bits = np.concatenate([sketches(*x) for x in found])
        return [np.concatenate([np.diff(first) for _, first in found]), np.concatenate([set_ids(*x) for x in found]),
                pa.ListArray.from_arrays(np.arange(0, bits.size + 1, SKETCH, np.int32), bits.ravel())]

    members = per_batch(rows.select("id", "text"), ["id"], "n_shingles long, set long, sketch array<long>", sets).checkpoint()
    met = (rows.select("text").mapInArrow(_send(shards, percent, size), "shard int, sets binary, spare binary, "
                                          "counts binary, low binary, high binary")
           .groupBy("shard").applyInArrow(_meet, "sign long, set long, spare long, n long"))
    # Each band of a set has its own ``spare``; bands that happen to have the same
    # one forget fewer, which is safe.
    frequent = Window.partitionBy("set", "spare").orderBy(F.desc("n"), "sign")
    met = (met.withColumn("place", F.row_number().over(frequent)).where("place > spare")
           .select("sign", "set").checkpoint())

    # One document stands for all with the same set.
    texts = (members.where("n_shingles > 0").groupBy("set")
             .agg(F.min(F.coalesce("id", F.lit(NO_ID))).alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("bits")))
    side = lambda x: texts.select(F.col("set").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}"))

    # What two similar sets may differ in, and what their sketches prove.
    allowed = F.floor((F.col("n_a") + F.col("n_b")) * (100 - percent) / (100 + percent))
    proven = sum((F.bit_count(F.col("bits_a")[k].bitwiseXOR(F.col("bits_b")[k])) for k in range(SKETCH)), F.lit(0))
    near = (F.abs(F.col("n_a") - F.col("n_b")) <= allowed) & (proven <= allowed)

    def compare(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of sets that are similar."""
        pairs = pairs.checkpoint()
        asked = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        wanted = spark.sparkContext.broadcast(_filter(texts.join(asked, "set").select("id")))

        def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pa.array(_passes(wanted.value, batch.column(0))))
                data, offsets = W.buffers(batch.column(1))
                for a, b in W.pieces(offsets):
                    keys, first = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(set_ids(keys, first)),
                         pa.array([keys[x:y].tobytes() for x, y in zip(first, first[1:])], pa.binary())], names=["set", "shingles"])
            W.free_memory()

        known = (rows.select("id", "text").mapInArrow(shingled, "set long, shingles binary")
                 .join(asked, "set").dropDuplicates(["set"]))
        one, other = (known.select(F.col("set").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
        return (pairs.join(one, "a").join(other, "b").select("a", "b", "of_a", "of_b")
                .mapInArrow(_similar(percent), "a long, b long"))

    def still_apart(roots: DataFrame) -> DataFrame:
        """Sets with their roots, by signatures that sets of several roots share."""
        placed = (met.join(roots, met["set"] == roots["node"], "left")
                  .select("sign", "set", F.coalesce("root", "set").alias("root")))
        apart = placed.groupBy("sign").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("sign")
        return placed.join(apart, "sign").checkpoint()

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = pairs.distinct()
        return compare(pairs.join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b"))

    # First each set with the least of those it meets: most groups have one centre.
    least = met.groupBy("sign").agg(F.min("set").alias("a"))
    links = similar(met.join(least, "sign").where("a <> set").select("a", F.col("set").alias("b"))).checkpoint()
    # A group without one falls apart into many. Each signature now picks a set in
    # an order of its own, so a set is compared with as many others as it has
    # signatures, and the parts of the group find each other.
    # For this, linked to the same centre is known well enough.
    placed = still_apart(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")))
    picked = placed.groupBy("sign").agg(F.min(F.struct(F.xxhash64("sign", "set"), F.col("set"), F.col("root"))).alias("pick"))
    links = links.union(similar(placed.join(picked, "sign").where("root <> pick.root").select(
        F.least("set", "pick.set").alias("a"), F.greatest("set", "pick.set").alias("b")))).checkpoint()
    # Last, all that are still apart.
    placed = still_apart(components(links).checkpoint())
    left, right = (placed.select("sign", F.col("set").alias(x), F.col("root").alias(f"root_{x}")).join(side(x), x) for x in "ab")
    pairs = left.join(right, (left["sign"] == right["sign"]) & (F.col("root_a") < F.col("root_b")) & near)
    roots = components(links.union(compare(pairs.select("a", "b").distinct()))).checkpoint()

    found = members.join(roots, members["set"] == roots["node"], "left").select(
        "id", "n_shingles", "set", F.coalesce("root", "set").alias("root"))
    lowest = found.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    return (found.join(lowest, "root", "left")
            .select("id", "set", "root", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = PERCENT,
                         size: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest
    id.  Documents without words all stay, but equal rows of them are one."""
    found = link_similar(docs, text, key, percent, size)
    alone = F.when(F.col("n_shingles") == 0, F.coalesce("id", F.lit(0)))
    stay = (found.groupBy("root", alone).agg(F.min(F.struct(F.coalesce("id", F.lit(NO_ID)), "set")).alias("x"))
            .select("x.*").toDF("stay_id", "stay_set"))

    def sets(batch: pa.RecordBatch) -> list:
        data, offsets = W.buffers(batch.column(1))
        return [np.concatenate([set_ids(*shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size))
                                for a, b in W.pieces(offsets)])]

    rows = per_batch(carry(docs, text, key), ["id", "text", "row"], "set long", sets)
    kept = (rows.withColumn("id", F.coalesce("id", F.lit(NO_ID)))
            .join(stay, (F.col("id") == F.col("stay_id")) & (F.col("set") == F.col("stay_set")))
            .dropDuplicates(["id", "set"]))
    return restore(kept, docs, [], text)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document of the folder's table."""
    return link_similar(documents(spark, folder, "doc_id", "text")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id")
