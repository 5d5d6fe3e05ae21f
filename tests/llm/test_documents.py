"""Operators on documents against plain versions, over small made-up rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phrasecast.llm import contamination, jaccard, lines, packing, passages, quality, scoring, slack, tokenfile, tokens

SCHEMA = "doc_id long, text string, row string, n_lines string"


def made_up_texts() -> list[str | None]:
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdefgé") for _ in range(rnd.randrange(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rnd.choice(words) + rnd.choice(["", "", ".", ",\n"]) for _ in range(n))
    base, long = text(120), text(3000)
    near = base.split(" ")
    near[60] = "other"
    passage = "A passage that many texts hold word for word, with   spaces. " * 8
    return [None, "", " \n\t", "one", "two words", "two words", base, base, " ".join(near), base.upper(), long,
            "a" * 900, "x y " * 300, *(text(30) + passage + text(20) for _ in range(6)), *(text(k) for k in range(1, 40))]


@pytest.fixture(scope="module")
def rows():
    found = [(i, t, "clash", "clash") for i, t in enumerate(made_up_texts())]
    # A null id, an id with two texts, and a row that comes twice.
    return found + [(None, found[6][1], None, None), (6, "two words", None, None), found[10]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def same(got, want):
    order = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def words_of(text):
    return (text or "").encode().lower().split()


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_lines_stay_in_their_first_document(docs, rows):
    key = lambda line: line.strip(" \t\n\r\v\f").encode().lower().decode()
    rank = lambda i: 2**70 if i is None else i
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(rank(i))
    want = []
    for i, text, *_ in rows:
        all_ = (text or "").split("\n")
        kept = [x for x in all_ if len(key(x)) < 10 or rank(i) == min(holders[key(x)])]
        want.append((i, len(all_), len(all_) - len(kept), "\n".join(kept)))
    found = lines.drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "row", "n_lines", "n_dropped"]
    same(found.select("doc_id", "n_lines", "n_dropped", F.coalesce("text", F.lit(""))).collect(), want)


def test_repeated_bytes_go_everywhere(docs, rows):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    count = Counter(b[k:k + 400] for _, b in texts for k in range(len(b) - 399))
    want = []
    for i, b in texts:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 399):
            if count[b[k:k + 400]] > 1:
                gone[k:k + 400] = True
        runs = int(np.count_nonzero(gone[:-1] & ~np.append(False, gone[:-2]))) if b else 0
        want.append((i, len(b), int(gone.sum()), runs, sha(bytes(x for x, g in zip(b, gone) if not g))))
    found = passages.drop_repeated_passages(docs)
    same(found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect(), want)


def test_linked_documents_share_a_component(docs, rows):
    sets = []
    for _, text, *_ in rows:
        w = words_of(text)
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = [r[0] for r in rows]
    lowest = lambda g: min(i for i, x in zip(ids, group) if x == g and i is not None)
    want = [(i, len(s), lowest(g) if s else i) for i, s, g in zip(ids, sets, group)]
    same(jaccard.link_similar(docs).select("id", "n_shingles", "component_id").collect(), want)
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    with_words = [r for r in kept.collect() if words_of(r.text)]
    assert len(with_words) == len({g for g, s in zip(group, sets) if s})


def signed(sets: list[set[int]], percent: int = jaccard.PERCENT) -> list[set[int]]:
    """Signatures of each set of shingle hashes."""
    keys = np.concatenate([np.sort(np.array(list(x), np.uint64)) for x in sets])
    doc, sign, _ = jaccard.signatures(keys, np.cumsum([0, *map(len, sets)]), percent)
    found = [set() for _ in sets]
    for d, x in zip(doc.tolist(), sign.tolist()):
        found[d].add(x)
    return found


def test_unrelated_short_texts_share_no_signature():
    rnd = random.Random(7)
    for size in range(1, 21):
        holders = Counter(x for found in signed([{rnd.getrandbits(64) for _ in range(size)} for _ in range(1000)]) for x in found)
        assert max(holders.values(), default=0) <= 1, size


def test_similar_sets_share_a_signature():
    rnd = random.Random(8)
    pairs = []
    for _ in range(20000):
        common = {rnd.getrandbits(64) for _ in range(rnd.randrange(3, 30))}
        more = [rnd.getrandbits(64) for _ in range(len(common) * 100 // 75 - len(common))]
        cut = rnd.choice([0, len(more), rnd.randrange(len(more) + 1)])
        pairs += [common | set(more[:cut]), common | set(more[cut:])]
    found = signed(pairs)
    assert all(a & b for a, b, x, y in zip(found[::2], found[1::2], pairs[::2], pairs[1::2]) if x != y)


def test_items_are_found_word_for_word(spark, docs, rows):
    find = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    quoted = " ".join(rows[10][1].split()[40:60])
    items = [(1, quoted), (1, quoted), (2, "two WORDS"), (3, None), (4, "never, seen"), (10, "passage that many")]
    windows = defaultdict(set)
    for i, t in items:
        w = find(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k:k + 13])].add(str(i))
    want = []
    for i, text, *_ in rows:
        w, hit, names = find(text), set(), set()
        for window, of in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= of
        want.append((i, len(w), len(hit), ",".join(sorted(names)), bool(hit) and 20 * len(hit) >= len(w)))
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 60):  # one block of items, and several
        found = contamination.decontaminate(docs, table, block_bytes=block_bytes)
        same(found.select("doc_id", "n_words", "n_hit", F.array_join("item_ids", ","), "contaminated").collect(), want)


def test_scores_follow_the_counts_of_training_documents(docs, rows):
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0
    single, pair = Counter(), Counter()
    texts = [(i, words_of(t) + [None]) for i, t, *_ in rows]
    for i, w in texts:
        if not held(i):
            single.update(w)
            pair.update(zip([0] + w, w))
    n, v = sum(single.values()), len(single)
    p = lambda x: (single[x] + 0.1) / (n + 0.1 * (v + 1))
    before = lambda x: single[None if x == 0 else x]
    want = {}
    for i, w in texts:
        model = sum(log10((pair[a, x] + scoring.PRIOR * p(x)) / (before(a) + scoring.PRIOR)) for a, x in zip([0] + w, w))
        want[i, len(w)] = held(i), sum(single[x] > 0 for x in w), n, sum(log10(p(x)) for x in w), model
    for r in scoring.score(docs).collect():
        held_out, known, trained, base, model = want[r.id, r.n_tokens]
        assert (r.held_out, r.n_known, r.train_tokens) == (held_out, known, trained)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(model, rel=1e-3)


def test_quality_counts_and_labels(spark, docs):
    good = [(i, " ".join(f"word{i}x{k}" for k in range(40)) + ".", 1) for i in range(30)]
    bad = [(100 + i, " ".join(f"word{i}x{k}&&&" for k in range(40)), 0) for i in range(30)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    found = quality.judge(table, quality.fit(table, table.select("doc_id", "quality")))
    assert {(r.quality, r.kept) for r in found.collect()} == {(1, True), (0, False)}
    one = spark.createDataFrame([(1, "a b#\n\na b#\n" + "q w e r t z u i " * 2)], "doc_id long, text string")
    r = quality.judge(one, None).first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (20, 22, 2, 1, 16)
    assert r.base_failed and not r.kept
    assert quality.judge(docs, None).count() == docs.count()
    assert quality.fit(table, table.select("doc_id", "quality").where("quality = 1")) is None


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_library(rows, name):
    path = tokens.default_tokenizer(name)
    library, rnd = Tokenizer.from_file(path), random.Random(9)
    odd = ["a", "B", "é", "É", "İ", "Σ", "中", "🙂", "\u0301", "'s", "'", "1", "22", "word", ".", ",", ")", "’", "。", "<|endoftext|>",
           *" " * 8, "  ", "\n", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u2003", "\u3000"]
    texts = ["".join(rnd.choices(odd, k=rnd.randrange(30))) for _ in range(5000)] + [r[1] for r in rows]
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    small = tokens.TextEncoder(path, keep=50)
    for _ in range(2):
        assert [x.tolist() for x in small.encode(pa.array(texts))] == want


def encoded(texts, end: int, name: str = tokens.TOKENIZER_FILE) -> list[list[int]]:
    library = Tokenizer.from_file(tokens.default_tokenizer(name))
    return [library.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, np.uint32).tobytes())


def test_packing_places_every_token_once(docs, rows):
    placed = packing.pack(docs, tokens.default_tokenizer(), tokens=256, segments=5).collect()
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    padding = 0
    for pieces in sequences.values():
        pieces.sort()
        assert len(pieces) <= 5 and [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        total = sum(n for _, n in pieces)
        assert total <= 256
        padding += 256 - total if total & (total - 1) else 0
    documents = list(zip([r[0] for r in rows], encoded([r[1] for r in rows], 0)))
    ids_of = {(i, len(ids)): ids for i, ids in documents}
    assert all(r.ids_crc32 == crc(ids_of[r.doc_id, r.doc_tokens][r.start:r.start + r.length]) for r in placed)
    assert (Counter((r.doc_id, r.doc_tokens, r.start + k) for r in placed for k in range(r.length))
            == Counter((i, len(ids), k) for i, ids in documents for k in range(len(ids))))
    assert padding < 0.1 * sum(r.length for r in placed)


def test_fullest_combination_equals_trying_all():
    rnd = random.Random(4)
    for _ in range(200):
        left = dict(sorted(Counter(rnd.randrange(1, 30) for _ in range(rnd.randrange(9))).items(), reverse=True))
        room = rnd.randrange(60)
        sums = {0}
        for n in Counter(left).elements():
            sums |= {s + n for s in sums if s + n <= room}
        taken = slack.fullest(left, room)
        assert sum(n * k for n, k in taken.items()) == max(sums) and all(left[n] >= k for n, k in taken.items())


def test_few_sequences_hold_every_token_once(docs, rows):
    placed = slack.pack(docs, tokens.default_tokenizer(slack.TOKENIZER_FILE), tokens=256).collect()
    want = [(r[0], k // 256, k, len(ids[k:k + 256]), crc(ids[k:k + 256]))
            for r, ids in zip(rows, encoded([r[1] for r in rows], 0, slack.TOKENIZER_FILE)) for k in range(0, len(ids), 256)]
    same([(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in placed], want)
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256
    assert len(sequences) <= -(-sum(w[3] for w in want) // 256) + 1


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    path = str(tmp_path / "tokens")
    tokenfile.write_tokens(docs, path, tokens.default_tokenizer(), file_tokens=2000)
    want, start, ordered = [], 0, sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is not None, r))
    for (i, _), ids in zip(ordered, encoded([t for _, t in ordered], 2)):
        want.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    same(tokenfile.read_tokens(spark, path).collect(), want)
    ids = np.random.default_rng(1).integers(0, 50, 500)
    matrix = tokenfile.WaveletMatrix.build(ids)
    at = np.flatnonzero(ids == 7)
    assert (matrix.access(np.arange(500)) == ids).all() and matrix.count(7) == len(at)
    assert [matrix.find(7, k) for k in range(len(at) + 1)] == [*at, -1]


def test_empty_table(docs):
    none = docs.where("false")
    path = tokens.default_tokenizer()
    for found in (lines.drop_repeated_lines(none), passages.drop_repeated_passages(none), jaccard.link_similar(none),
                  jaccard.drop_near_duplicates(none), scoring.score(none), quality.judge(none, None), packing.pack(none, path),
                  slack.pack(none, path)):
        assert found.count() == 0
