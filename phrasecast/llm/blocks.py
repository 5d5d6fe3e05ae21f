"""Questions from blocks of documents to shards of keys, and the answers back.

Corpus-wide facts about lines, words or passages (how often, where first) are
worked out without a join on them.  Documents are dealt into blocks by a hash.
Each block sends every shard the distinct keys it holds, as packed arrays; the
shard merges what all blocks sent and answers each block about its own keys; the
block's documents then read the answers from arrays.  A key that a third of all
documents hold is one entry per block, so no key, however hot, makes a large
group.  Blocks and shards are as many as ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from phrasecast.llm.frames import schema

PACKET = "block int, shard int, keys binary, facts binary"

#: Returns distinct keys (uint64) of a block and a row of facts for each.
Ask = Callable[..., tuple[np.ndarray, np.ndarray]]
#: Gets keys and facts of all blocks, and where each block's begin; returns for
#: each block the keys to tell it about and their answers.  Answers to all keys in
#: the order asked need no keys.  One more pair is a fact about the shard itself
#: and comes out as block -1.
Answer = Callable[[np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def deal(rows: DataFrame) -> DataFrame:
    """Deal rows with ``id`` and ``text`` into blocks (column ``block``)."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int")).repartition(n, "block")


def dump(array: np.ndarray) -> bytes:
    """Bytes of an array, the first byte of every item first, then the second,
    and so on, so that small numbers leave long runs of zeros to compress."""
    return np.ascontiguousarray(array.view(np.uint8).reshape(len(array), -1).T).tobytes() if len(array) else b""


def load(buffer, kind: np.dtype | type) -> np.ndarray:
    kind = np.dtype(kind)
    return np.ascontiguousarray(np.frombuffer(buffer, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _packets(blocks, shards, keys: list[np.ndarray], facts: list[np.ndarray]) -> pa.Table:
    return pa.table({"block": pa.array(blocks, pa.int32()), "shard": pa.array(shards, pa.int32()),
                     "keys": pa.array([dump(np.diff(k, prepend=np.uint64(0))) for k in keys], pa.binary()),
                     "facts": pa.array([dump(f) for f in facts], pa.binary())})


def unpack(table: pa.Table, kind: np.dtype | type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, facts, and where each packet's begin."""
    keys = [np.cumsum(load(x.as_buffer(), np.uint64), dtype=np.uint64) for x in table["keys"]]
    facts = [load(x.as_buffer(), kind) for x in table["facts"]]
    first = np.cumsum([0, *map(len, keys)])
    return (np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, kind), *facts]), first)


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order in which keys go to shards, and where each shard's begin."""
    shard = (keys % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def ask(dealt: DataFrame, question: Ask, answer: Answer, kind: np.dtype | type,
        told: DataFrame | None = None) -> DataFrame:
    """Answers for every block, as packets of keys and facts.  ``kind`` is the
    numpy type of one key's facts in questions.  With ``told``, the answers to an
    earlier question, ``question`` also gets the packets its block was sent."""
    shards = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(table: pa.Table, *earlier: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _packets([], [], [], [])
        block = table["block"][0].as_py()
        keys, facts = question(table, *earlier)
        order, edge = by_shard(keys, shards)
        some = np.flatnonzero(np.diff(edge))
        cut = [order[edge[s]:edge[s + 1]] for s in some]
        return _packets(np.full(len(some), block), some, [keys[c] for c in cut], [facts[c] for c in cut])

    def reply(table: pa.Table) -> pa.Table:
        found = answer(*unpack(table, kind))
        blocks, some = table["block"].to_pylist() + [-1], [k for k, (_, facts) in enumerate(found) if len(facts)]
        return _packets([blocks[k] for k in some], np.full(len(some), table["shard"][0].as_py()),
                        [found[k][0] for k in some], [found[k][1] for k in some])

    if told is None:
        asked = dealt.groupBy("block").applyInArrow(send, PACKET)
    else:
        asked = dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
            lambda table, earlier: send(table, earlier), PACKET)
    # Dealt by block here, so that all who read the answers share one shuffle.
    return asked.groupBy("shard").applyInArrow(reply, PACKET).repartition(shards, "block")


def use(dealt: DataFrame, answers: DataFrame, keep: list[str], added: str,
        work: Callable[[pa.Table, pa.Table], list]) -> DataFrame:
    """Each block's ``keep`` columns with the arrays that ``work`` returns for
    the block's documents and the answers it got."""
    fields = schema(dealt, keep, added)

    def run(docs: pa.Table, told: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.table([pa.array([], docs.schema.field(c).type) if c in docs.column_names else pa.array([])
                             for c in keep] + [pa.array([])] * (len(fields) - len(keep)), names=fields.names)
        return pa.table([docs[c] for c in keep] + work(docs, told), names=fields.names)

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, fields)
