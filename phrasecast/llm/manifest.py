"""A Merkle tree over a table: one root digest, and a proof for every row.

Every row is a leaf.  Leaves of one language stand in the order of their ids, and every
eight consecutive nodes have a parent until one is left, the subroot; the subroots, in
the order of their languages, are joined to the root in the same way.

Digests travel by time-forward processing: nodes are labelled so that parents come after
their children, a queue ordered by label holds each digest until the sweep reaches its
receiver, and a second sweep in reverse order carries the siblings met on the way from the
root down to the leaves.  A task sweeps a block of at most ``BLOCK`` consecutive nodes;
what goes to nodes of other blocks passes through Spark's sorted shuffle, which is the
part of the queue that lies on disk.

Null columns count as ``-``; null and repeated ids are leaves like any others (a null id
comes first, equal ids in the order of their digests).  An empty table has no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from phrasecast.llm.frames import column, documents, schema
from phrasecast.sources.store import TableStore, new_version_name

ARITY = 8
#: Nodes that one task sweeps at a time; a power of ARITY.
BLOCK = ARITY ** 4
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A node's way to the root: its place in its run, and the run's other digests, by level.
Steps = list[tuple[int, str]]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rise(leaves: list[str], levels: int) -> Iterator[tuple[tuple[int, int, int], list[str]]]:
    """Sweep ``levels`` levels up; yields each parent as (its last leaf, level, place in
    its level) with the digests of its children.  The last one is the top."""
    queue: list[tuple[int, int, int, str]] = []  # receiver's last leaf and level, place of the sender, digest
    last = len(leaves) - 1
    for place, leaf in enumerate(leaves if levels else []):
        heappush(queue, (min(place | ARITY - 1, last), 1, place, leaf))
        # The receivers whose last child has sent its digest.
        while queue and queue[0][0] == place:
            (end, level, child, _), run = queue[0], []
            while queue and queue[0][:2] == (end, level):
                run.append(heappop(queue)[3])
            node = child // ARITY
            yield (end, level, node), run
            if level < levels:
                width = ARITY ** (level + 1)
                heappush(queue, (min(end // width * width + width - 1, last), level + 1, node, digest("".join(run))))


def fall(runs: list[tuple[tuple[int, int, int], list[str]]], above: Steps) -> Iterator[tuple[int, Steps]]:
    """Sweep down from the top, reached by the steps ``above``; yields (leaf, steps)."""
    waiting = {runs[-1][0][1:]: above}
    for (_, level, node), run in reversed(runs):
        steps = waiting.pop((level, node))
        for k in reversed(range(len(run))):
            mine = [(k, "".join(run[:k] + run[k + 1:])), *steps]
            if level == 1:
                yield node * ARITY + k, mine
            else:
                waiting[level - 1, node * ARITY + k] = mine


def fold(leaf: str, steps: Steps) -> str:
    """The root that a leaf and its siblings give."""
    for place, others in steps:
        leaf = digest(others[:64 * place] + leaf + others[64 * place:])
    return leaf


def levels_in_block(size: int, most: int) -> int:
    """Levels that a block of up to ``most`` nodes has above it in a tree of ``size``."""
    levels, width = 0, most
    while size > 1 and width > 1:
        levels, size, width = levels + 1, -(-size // ARITY), width // ARITY
    return levels


def number(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Store ``rows`` with their ``place`` in the ``order`` of their ``tree`` and its
    ``size``.  Rows are sorted in slices of the whole table, whose counts are added up, so
    no task holds a tree."""
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = TableStore(rows.sparkSession).publish(
        rows.repartitionByRange(slices, "tree", *order).withColumn("slice", F.spark_partition_id()), name)
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    counts = (stored.groupBy("tree", "slice").agg(F.count(F.lit(1)).alias("n"))
              .select("tree", "slice", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size")))
    inside = F.row_number().over(Window.partitionBy("tree", "slice").orderBy(*order))
    return (stored.withColumn("inside", inside).join(counts, ["tree", "slice"])
            .withColumn("place", F.col("before") + F.col("inside") - 1).drop("slice", "inside", "before"))


def blocks(nodes: DataFrame, most: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / most))


def climb(nodes: DataFrame, name: str, most: int) -> list[DataFrame]:
    """``nodes`` (tree, place, size, digest) and the tops of their blocks, of the blocks of
    these, and so on, until every tree has one node left."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, place, size = (block[c][0].as_py() for c in ("tree", "block", "size"))
        found = block["digest"].to_pylist()
        for _, run in rise(found, levels_in_block(size, most)):
            found = [digest("".join(run))]
        return pa.table({"tree": [tree], "place": [place], "size": [-(-size // most)], "digest": found})

    tables, store = [nodes], TableStore(nodes.sparkSession)
    while (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        nodes = blocks(nodes.select("tree", "place", "size", "digest"), most).groupBy("tree", "block").applyInArrow(
            top, "tree string, place long, size long, digest string")
        nodes = store.publish(nodes, f"{name}/{len(tables)}")
        tables.append(nodes)
    return tables


#: What nodes learn from above: the steps from them to the root, and the digests there.
TOLD = "steps array<struct<place: int, others: string>>, subroot string, root string"


def descend(nodes: DataFrame, above: DataFrame, keep: list[str], added: str,
            use: Callable[[pa.Table, list[Steps], str | None, str], list], most: int) -> DataFrame:
    """Columns ``keep`` of ``nodes`` and what ``use`` makes of each block's nodes, their
    steps, the subroot and the root; ``above`` has what the tops of the blocks know."""
    fields = schema(nodes, keep, added)
    above = above.select(F.col("tree").alias("above_tree"), F.col("place").alias("above"), "steps", "subroot", "root")

    def run(block: pa.Table, top: pa.Table) -> pa.Table:
        block, top = block.sort_by("place"), top.to_pylist()[0]
        known = [(s["place"], s["others"]) for s in top["steps"]]
        runs = list(rise(block["digest"].to_pylist(), levels_in_block(block["size"][0].as_py(), most)))
        steps = [known] * block.num_rows
        for leaf, way in fall(runs, known) if runs else []:
            steps[leaf] = way
        return pa.table([*(block[c] for c in keep), *use(block, steps, top["subroot"], top["root"])], names=fields.names)

    return (blocks(nodes, most).groupBy("tree", "block").cogroup(above.groupBy("above_tree", "above"))
            .applyInArrow(run, fields))


def _pass_on(block: pa.Table, steps: list[Steps], subroot: str | None, root: str) -> list:
    """Nodes of the tree of languages are subroots themselves."""
    own = block["digest"] if subroot is None else pa.array([subroot] * block.num_rows)
    return [pa.array([[{"place": k, "others": x} for k, x in way] for way in steps],
                     pa.list_(pa.struct({"place": pa.int32(), "others": pa.string()}))),
            own, pa.array([root] * block.num_rows)]


def row_digest(fields: list[Column]) -> Column:
    """Digest of a row: each value's bytes with their count before them, nulls as ``-``."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-"))
             for f in fields]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def prove(docs: DataFrame, added: str, use: Callable, fields: list[str] = FIELDS, key: str = "doc_id",
          group: str = "lang", changed: dict[str, Column] | None = None, block: int = BLOCK) -> DataFrame:
    """Build the tree over ``docs`` and call ``use`` on its leaves, as in :func:`descend`;
    their column ``now`` is the digest of the row with the ``changed`` columns."""
    name, store = f"manifest/{new_version_name()}", TableStore(docs.sparkSession)
    now = [(changed or {}).get(f, column(f)) for f in fields]
    # A null language sorts before the empty one.
    tree = F.coalesce(F.concat(F.lit("="), column(group).cast("string")), F.lit(""))
    leaves = store.publish(docs.select(tree.alias("tree"), column(key).alias(key),
                                       row_digest([column(f) for f in fields]).alias("digest"),
                                       row_digest(now).alias("now")), f"{name}/rows")
    trees = climb(number(leaves, [key, "digest"], f"{name}/leaves"), f"{name}/trees", block)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = climb(number(subroots, ["group"], f"{name}/subroots"), f"{name}/groups", block)
    no_subroot = F.lit(None).cast("string")
    told = groups[-1].select("tree", "place", F.array().cast("array<struct<place: int, others: string>>").alias("steps"),
                             no_subroot.alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(groups[1:-1]):
        told = descend(nodes, told, ["tree", "place"], TOLD, _pass_on, block).withColumn("subroot", no_subroot)
    told = descend(groups[0], told, ["group"], TOLD, _pass_on, block)
    told = told.withColumnRenamed("group", "tree").withColumn("place", F.lit(0).cast("bigint"))
    for nodes in reversed(trees[1:-1]):
        told = descend(nodes, told, ["tree", "place"], TOLD, _pass_on, block)
    return descend(trees[0], told, [key, "digest"], added, use, block)


def proofs(docs: DataFrame, **options) -> DataFrame:
    """Each row's key, ``leaf`` digest, proof ``steps``, ``subroot`` and ``root``."""
    return prove(docs, TOLD, _pass_on, **options).withColumnRenamed("digest", "leaf")


def audit(docs: DataFrame, changed: dict[str, Column], **options) -> DataFrame:
    """Check rows whose columns may have ``changed`` since against the tree: the root that
    each row's present digest gives with its proof, and whether it is the true one."""

    def check(block: pa.Table, steps: list[Steps], subroot: str, root: str) -> list:
        folded = [fold(now, way) for now, way in zip(block["now"].to_pylist(), steps)]
        return [pa.array([subroot] * len(steps)), pa.array([root] * len(steps)),
                pa.array([digest("".join(others for _, others in way)) for way in steps]),
                pa.array(folded), pa.array([f == root for f in folded])]

    added = "subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return prove(docs, added, check, changed=changed, **options).withColumnRenamed("digest", "leaf")


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the folder's documents after the text of about a third lost its capitals."""
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.when(hit, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    return audit(documents(spark, folder), {"text": lowered})
