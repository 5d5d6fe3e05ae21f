"""Quality filter: a linear-chain conditional random field labels each line of a
document content or boilerplate, and the share of words in content lines decides.

Rules on word counts and repetition reject a document first.  The field is
trained on a bounded sample of labelled documents; every document is judged.

A null or empty text has no words and fails the rules.  Repeated ids are judged
row by row.  Without labelled documents of both kinds only the rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from phrasecast.llm import words as W
from phrasecast.llm.frames import carry, column, documents, per_batch, restore

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Labelled documents of each kind that the field is trained on.
TRAINING_DOCUMENTS = 1000
MIN_CONTENT_SHARE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " \
          "content_share double, base_failed boolean, kept boolean"


def _sums(flags: np.ndarray) -> np.ndarray:
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


def _repeated(doc: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether (doc, key) occurs again, and whether it occurred before."""
    order = np.lexsort((key, doc))
    same = (doc[order][1:] == doc[order][:-1]) & (key[order][1:] == key[order][:-1])
    again, before = np.zeros(len(doc), bool), np.zeros(len(doc), bool)
    again[order[:-1]] |= same
    again[order[1:]] |= same
    before[order[1:]] = same
    return again, before


def measure(data: np.ndarray, offsets: np.ndarray):
    """Counts by document, and features and words by line."""
    words = W.words(data, offsets, lower=False)
    doc = W.doc_of(words.first, len(words.start))
    n_docs = len(offsets) - 1
    points = _sums((data & 0xC0) != 0x80)
    symbols = _sums(SYMBOLS[data])
    chars = points[words.end] - points[words.start]

    windows = W.shingles(words.hash, WINDOW)
    inside = doc[:len(windows)] == doc[WINDOW - 1:] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    again, _ = _repeated(doc[at], windows[at])
    cover = np.zeros(len(doc) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + WINDOW, -1)
    covered = np.cumsum(cover)[:-1] > 0

    start, end, first = W.line_spans(data, offsets)
    line_doc = W.doc_of(first, len(start))
    word_at = np.searchsorted(words.start, np.append(start, len(data)))
    in_line = np.searchsorted(words.start, end) - word_at[:-1]
    line_hash = W.span_hash(W.rolling(data), start, end)
    full = np.flatnonzero(in_line > 0)
    repeats = np.zeros(len(start), bool)
    repeats[full] = _repeated(line_doc[full], line_hash[full])[1]

    by_doc = lambda at, weights=None: np.bincount(at, weights, n_docs).astype(np.int64)
    counts = np.stack([by_doc(doc), by_doc(doc, chars), symbols[offsets[1:]] - symbols[offsets[:-1]],
                       by_doc(line_doc[repeats]), by_doc(doc[covered])])

    rate = lambda sums, per: (sums[end] - sums[start]) / np.maximum(per, 1)
    size = points[end] - points[start]
    upper, digits = _sums((data >= 65) & (data <= 90)), _sums((data >= 48) & (data <= 57))
    marks, last = _sums((data == 33) | (data == 63)), data[np.maximum(end - 1, 0)] if len(data) else np.zeros(len(end), int)
    features = np.stack([
        np.ones(len(start)), np.minimum(rate(symbols, in_line), 3), np.minimum(rate(upper, size) * 2, 2),
        np.minimum(rate(marks, in_line), 2), rate(digits, size) * 2, np.log1p(in_line) / 3, in_line < 4,
        np.isin(last, list(b".!?")) & (end > start), repeats], 1).astype(np.float64)
    return counts, features, in_line, first


@dataclass
class LineField:
    """Two-label linear-chain field: weights of a content line's features, and
    of a line having its neighbour's label."""
    weights: np.ndarray
    stay: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights

    def label(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Viterbi decoding of all documents at once, line by line: True is
        content.  A tie counts as content."""
        score, length = self.scores(features), np.diff(first)
        order = np.argsort(-length, kind="stable")
        begin, length = first[:-1][order], length[order]
        back = np.zeros((len(score), 2), bool)
        no = np.zeros(len(order))
        yes = score[begin].copy() if len(begin) else no.copy()
        alive = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), "right")
        for t in range(1, len(alive)):
            k = alive[t]
            at = begin[:k] + t
            back[at, 0], back[at, 1] = yes[:k] > no[:k] + self.stay, yes[:k] + self.stay >= no[:k]
            no[:k], yes[:k] = (np.maximum(no[:k] + self.stay, yes[:k]),
                               np.maximum(yes[:k] + self.stay, no[:k]) + score[at])
        out = np.zeros(len(score), bool)
        now = yes >= no
        for t in range(len(alive) - 1, -1, -1):
            k = alive[t]
            at = begin[:k] + t
            out[at] = now[:k]
            if t:
                now[:k] = back[at, now[:k].astype(int)]
        return out


def train(features: np.ndarray, first: np.ndarray, content: np.ndarray, steps: int = 60) -> LineField:
    """Fit the field by gradient ascent on the regularised likelihood of
    documents whose lines all have the label ``content`` of the document."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length, content = first[:-1][order], length[order], content[order].astype(float)
    alive = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right")
    truth = np.repeat(content, length)
    lines = np.concatenate([np.arange(a, a + n) for a, n in zip(begin, length)])
    # Each document weighs the same, however many lines it has.
    weight = np.zeros(len(features))
    weight[lines] = np.repeat(1 / length, length)
    goal = np.zeros(len(features))
    goal[lines] = truth
    field = LineField(np.zeros(features.shape[1]), 1.0)
    speed = np.zeros(features.shape[1])
    for step in range(steps):
        score = field.scores(features)
        ahead = np.zeros(len(features))  # log odds from the lines before
        behind = np.zeros(len(features))
        pass_on = lambda odds: np.logaddexp(0, odds + field.stay) - np.logaddexp(field.stay, odds)
        for t in range(1, len(alive)):
            at = begin[:alive[t]] + t
            ahead[at] = pass_on(ahead[at - 1] + score[at - 1])
        for t in range(len(alive) - 2, -1, -1):
            at = begin[:alive[t + 1]] + t
            behind[at] = pass_on(behind[at + 1] + score[at + 1])
        chance = 1 / (1 + np.exp(-np.clip(ahead + behind + score, -500, 500)))
        slope = features.T @ (weight * (goal - chance)) / len(length) - 1e-3 * field.weights
        speed = 0.8 * speed + slope
        field.weights = field.weights + 4.0 * speed
    return field


def fit(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS, text: str = "text",
        key: str = "doc_id") -> LineField | None:
    """Train on at most ``sample`` documents with quality 1 and as many with 0,
    those whose ids have the smallest hashes.  An id with both labels is bad."""
    labels = (labels.where("quality in (0, 1)").groupBy(column(key).cast("bigint").alias("label_id"))
              .agg(F.min("quality").alias("quality")).withColumn("at", F.xxhash64("label_id")))
    parts = [labels.where(F.col("quality") == q).orderBy("at", "label_id").limit(sample) for q in (0, 1)]
    # At most twice ``sample`` ids, so the broadcast has a fixed bound.
    rows = (docs.select(column(key).alias("id"), column(text).cast("binary").alias("text"))
            .join(F.broadcast(parts[0].union(parts[1])), F.col("id") == F.col("label_id"))
            .select("text", "quality", "label_id").dropDuplicates(["label_id"]).orderBy("label_id").toArrow())
    good = rows["quality"].to_numpy()
    if len(set(good.tolist())) < 2:
        return None
    data, offsets = W.buffers(rows["text"])
    features, lengths = [], []
    for a, b in W.pieces(offsets, 1 << 20):
        _, found, _, first = measure(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        features.append(found)
        lengths.append(np.diff(first))
    return train(np.concatenate(features), np.cumsum(np.concatenate([[0], *lengths])), good == 1)


def judge(docs: DataFrame, field: LineField | None, text: str = "text", key: str = "doc_id",
          min_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """``docs`` with the counts, ``content_share``, ``base_failed`` and ``kept``."""
    def work(batch: pa.RecordBatch) -> list:
        data, offsets = W.buffers(batch.column(1))
        found = []
        for a, b in W.pieces(offsets):
            counts, features, in_line, first = measure(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            content = field.label(features, first) if field else np.ones(len(features), bool)
            inside = np.add.reduceat(in_line * content, first[:-1])
            found.append(np.vstack([counts, inside / np.maximum(counts[0], 1)]))
        all_ = np.concatenate(found, 1)
        n, repeated, share = all_[0], all_[4], all_[5]
        failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
        return [*all_[:5].astype(np.int64), share, failed, ~failed & (share >= min_share)]

    rows = carry(docs, text, key)
    keep = ["text", "row"] if text in docs.columns else ["row"]
    out = per_batch(rows, keep, VERDICT, work)
    return restore(out, docs, out.columns[len(keep):], text)


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the folder's table, without returning texts."""
    docs = documents(spark, folder, "doc_id", "text")
    return judge(docs, fit(docs, quality_labels(spark, folder))).drop("text")
