"""The Merkle tree over a table against a plain one, over made-up rows."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from phrasecast.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, place string"


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def up(nodes: list[str]) -> tuple[str, list[str]]:
    """The top of a tree and the siblings of each of its leaves, joined from below."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        proofs = [p + "".join(x for j, x in enumerate(nodes[a // 8 * 8:a // 8 * 8 + 8], a // 8 * 8) if j != a)
                  for p, a in zip(proofs, at)]
        nodes, at = [h("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)], [a // 8 for a in at]
    return nodes[0], proofs


def leaf(row: tuple) -> str:
    return h("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]))


def made_up_rows() -> list[tuple]:
    rnd = random.Random(2)
    langs = [None, "", "en", "é"] + ["de"] * 30
    rows = [(i, rnd.choice(["a", None]), rnd.choice(langs), rnd.choice([3, None]),
             rnd.choice([None, "", "Éa", "text", "A TEXT " * rnd.randrange(900)]), "clash", "clash") for i in range(-5, 700)]
    return rows + [(9999, None, "zz", None, None, None, None)] + [rows[20]] + [(None, *rows[30][1:])]


@pytest.mark.parametrize("block", [8, 64, 4096])
def test_audit_equals_a_plain_tree(spark, block):
    rows = made_up_rows()
    trees: dict[str, list[tuple]] = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault("" if r[2] is None else "=" + r[2], []).append(r)
    order = sorted(trees, key=str.encode)
    tops = {t: up([leaf(r) for r in trees[t]]) for t in order}
    root, above = up([tops[t][0] for t in order])
    want = []
    for t, more in zip(order, above):
        for r, proof in zip(trees[t], tops[t][1]):
            same = r[4] is None or r[0] is None or r[0] % 3 or r[4].lower() == r[4]
            want.append((r[0], leaf(r), tops[t][0], root, h(proof + more), bool(same)))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = manifest.audit(docs, {"text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))}, block=block)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    key = lambda r: (r[0] is not None, r)
    found = found.collect()
    assert sorted([(*r[:5], r.verified) for r in found], key=key) == sorted(want, key=key)
    assert all(r.verified == (r.folded_root == root) for r in found)


def test_proofs_lead_to_the_root(spark):
    docs = spark.createDataFrame(made_up_rows()[:100], SCHEMA)
    for r in manifest.proofs(docs).collect():
        assert manifest.fold(r.leaf, [(s.place, s.others) for s in r.steps]) == r.root


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame(made_up_rows()[:1], SCHEMA)
    r = manifest.audit(one, {}).first()
    assert r.leaf == r.subroot == r.root == r.folded_root and r.verified and r.proof_sha256 == h("")
    assert manifest.audit(one.where("false"), {}).count() == 0
