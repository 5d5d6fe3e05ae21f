"""Tokenizer edges, phrase expansion and model build on small hand-made rows."""

from collections import Counter

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from phrasecast.operators.model import model_from_counts
from phrasecast.operators.ngrams import corpus_phrase_counts, expand_ngrams, sentence_tokens
from phrasecast.params import ModelParams
from phrasecast.plans.build import build_model
from phrasecast.sources.corpus import sentences, split_sentences


def counts_of(spark, texts, max_n=3, drop_leading_blank=False):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    sents = split_sentences(docs)
    rows = corpus_phrase_counts(sents, max_n, drop_leading_blank).collect()
    return {r["phrase"]: r["count"] for r in rows}


def test_stored_totals_share_the_shuffle_of_new_phrases(spark):
    from phrasecast.operators.ngrams import count_windows, token_windows
    windows = token_windows(spark.createDataFrame([(["", "big", "data", "wins"],)], "tokens array<string>"))
    # "big" is a lone word behind an empty first token; "old words" no longer occurs.
    totals = spark.createDataFrame([("big data", 4), ("big", 2), ("old words", 1)], "phrase string, count bigint")
    counted = count_windows(windows, totals=totals)
    assert {r["phrase"]: r["count"] for r in counted.collect()} == {
        "big": 3, "big data": 6, "big data wins": 2, "data wins": 1, "old words": 1}
    assert counted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1


def test_one_count_shows_the_impact_of_empty_first_tokens(spark):
    from phrasecast.plans.build import blank_token_impact
    lines = spark.createDataFrame([(1, 0, '"Big data. "Big data. Big cats. Big cats')], "file_id long, line_no long, line string")
    found = blank_token_impact(lines)
    assert sorted(map(tuple, found.collect())) == [("", "big", 2, None, "only_a"), ("big", "data", 4, 2, "changed")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression [_place") == 1


CORPUS = "I love big data. I love big cats. I love you.\nI like big data. Big data wins"


def test_corpus_counts(spark):
    got = counts_of(spark, [CORPUS])
    assert got["i love"] == 3 and got["big data"] == 3
    assert got["love big"] == 2 and got["i love big"] == 2
    assert len(got) == 15 and sum(1 for c in got.values() if c == 1) == 11


def test_model_from_corpus(spark):
    docs = spark.createDataFrame([(CORPUS,)], "text string")
    model = build_model(split_sentences(docs), ModelParams(max_n=3))
    rows = sorted(tuple(r) for r in model.collect())
    assert rows == [("big", "data", 3), ("i", "love", 3), ("i love", "big", 2), ("love", "big", 2)]
    top1 = build_model(split_sentences(docs), ModelParams(max_n=3, min_count=1, top_k=1)).collect()
    assert len(top1) == 10
    assert [r["following_word"] for r in top1 if r["starting_phrase"] == "love big"] == ["cats"]


@pytest.mark.parametrize("text,expected", [
    ('"I love big data', {"i": 1, "i love": 2, "i love big": 1, "love big": 1, "love big data": 1,
                          "big data": 1}),
    ("\n\t I love", {"i love": 1}),
    ("don't stop", {"don t": 1, "don t stop": 1, "t stop": 1}),
    ("go! now?\nyes", {"go now": 1, "go now yes": 1, "now yes": 1}),
    ("pi is 3.14 today", {"pi is": 1, "today": 1}),
    ("Été chaud", {"t": 1, "t chaud": 2}),
    ("big data!!", {"big data": 1}),
    ("a a a", {"a a": 2, "a a a": 1}),
    ("hello", {}),
    ("123 !!", {}),
    ("", {}),
])
def test_tokenizer_edges(spark, text, expected):
    assert counts_of(spark, [text]) == expected


def test_null_text_gives_nothing(spark):
    docs = spark.createDataFrame([(None,)], "text string")
    assert corpus_phrase_counts(split_sentences(docs), 3).count() == 0


def test_textbook_tokens(spark):
    got = counts_of(spark, ['"I love big data'], drop_leading_blank=True)
    assert "i" not in got and got["i love"] == 1


def test_sentences_of_lines(spark):
    # Lines of two invented files; sentences cross lines and never files.
    rows = [(1, 1, "Hello wor"), (1, 2, "ld. Next"), (1, 3, "one."), (2, 5, "Solo"), (2, 5, "Solo"),
            (3, 1, "")]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")
    got = sorted(tuple(r) for r in sentences(lines).collect())
    assert got == [(1, 0, "Hello wor\nld"), (1, 1, " Next\none"), (2, 0, "Solo")]


def test_sentence_numbering_across_blocks(spark):
    from phrasecast.operators.ordering import running_total
    df = spark.createDataFrame([(1, i * 7919, i % 3) for i in range(200)], "g bigint, o bigint, v bigint")
    got = {r["o"]: r["t"] for r in running_total(df, "g", "o", "v", "t", block_size=64).collect()}
    acc, want = 0, {}
    for i in range(200):
        want[i * 7919] = acc
        acc += i % 3
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "c"]), min_size=0, max_size=12))
def test_occurrence_law(spark, words):
    text = " ".join(words)
    toks = sentence_tokens(spark.createDataFrame([(text,)], "sentence string"))
    n = expand_ngrams(toks, 5).count()
    length = len(words)
    assert n == sum(max(0, length - k + 1) for k in range(2, 6))


def test_model_laws_and_partitioning(spark, sf001):
    from phrasecast.plans.build import corpus_counts
    counts = corpus_counts(spark, sf001)
    model = model_from_counts(counts).cache()
    per_ctx = model.groupBy("starting_phrase").count().agg(F.max("count")).first()[0]
    assert per_ctx <= 10
    assert model.where(F.col("count") < 2).count() == 0
    assert model.where(~F.col("following_word").rlike("^[a-z]+$")).count() == 0
    spread = model_from_counts(corpus_counts(spark, sf001).repartition(13))
    assert Counter(map(tuple, model.collect())) == Counter(map(tuple, spread.collect()))


def test_spread_rank_equals_window_rank(spark):
    from phrasecast.operators.model import rank_candidates, rank_candidates_spread
    # One hot context with many equal counts, plus small ones.
    rows = [("", f"w{i:04d}", 2 + (i % 3 == 0)) for i in range(600)]
    rows += [("a", "x", 5), ("a", "y", 5), ("a", "b", 7), ("b c", "d", 2)]
    cands = spark.createDataFrame(rows, "starting_phrase string, following_word string, count bigint")
    def ranks(df):
        return {(r["starting_phrase"], r["following_word"]): r["rank"] for r in df.collect()}
    assert ranks(rank_candidates_spread(cands, slices=7)) == ranks(rank_candidates(cands))
    from phrasecast.operators.model import rank_candidates_exact
    assert ranks(rank_candidates_exact(cands, hot_rows=100)) == ranks(rank_candidates(cands))


def test_giant_sentences_without_assembly(spark, sf001):
    from phrasecast.operators.ngrams import corpus_occurrences
    from phrasecast.sources.tables import corpus_lines
    lines = corpus_lines(spark, sf001)
    for blank in (False, True):
        assembled = corpus_occurrences(lines, drop_leading_blank=blank)
        tokenwise = corpus_occurrences(lines, drop_leading_blank=blank, giant_chars=0)
        assert Counter(map(tuple, tokenwise.collect())) == Counter(map(tuple, assembled.collect()))


def test_giant_path_edges(spark):
    from phrasecast.operators.ngrams import corpus_occurrences
    # Invented lines: a quoted opening spread over blank lines, digits, a copy.
    rows = [(1, 1, "  "), (1, 2, '"Hello'), (1, 3, "big 42 wide"), (1, 3, "big 42 wide"), (1, 4, "world. x"),
            (2, 1, "no dots here"), (2, 2, ""), (3, 1, "a."), (3, 2, "")]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")
    for blank in (False, True):
        assembled = corpus_occurrences(lines, drop_leading_blank=blank)
        tokenwise = corpus_occurrences(lines, drop_leading_blank=blank, giant_chars=0)
        assert Counter(map(tuple, tokenwise.collect())) == Counter(map(tuple, assembled.collect()))
    lone = [r["phrase"] for r in corpus_occurrences(lines, giant_chars=0).collect() if r["start"] == 0]
    assert "hello" in lone


def test_model_from_text_files(spark, tmp_path):
    from phrasecast.plans.build import build_model_from_text
    texts = [CORPUS, "Big data is big. I love big data.\nI love\nbig data"]
    for i, text in enumerate(texts):
        (tmp_path / f"part{i}.txt").write_text(text)
    from_files = build_model_from_text(spark, str(tmp_path), ModelParams(max_n=3))
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    from_table = build_model(split_sentences(docs), ModelParams(max_n=3))
    assert Counter(map(tuple, from_files.collect())) == Counter(map(tuple, from_table.collect()))


def test_running_total_with_sparse_order(spark):
    from phrasecast.operators.ordering import running_total
    # Very sparse order values: every row in its own block at every level but the last.
    rows = [(g, i ** 3 * 1009 + g, (i * 7 + g) % 5) for g in (1, 2) for i in range(150)]
    df = spark.createDataFrame(rows, "g bigint, o bigint, v bigint")
    got = {(r["g"], r["o"]): r["t"] for r in running_total(df, "g", "o", "v", "t", block_size=4, levels=3).collect()}
    want, acc = {}, {1: 0, 2: 0}
    for g, o, v in sorted(rows):
        want[(g, o)] = acc[g]
        acc[g] += v
    assert got == want


def test_taking_out_files_twice_subtracts_once(spark, tmp_path):
    from phrasecast.operators.ngrams import corpus_counts_of_lines
    from phrasecast.plans.build import replaced_files, take_out_files
    from phrasecast.sources.store import TableStore
    # Invented files: 1 was uploaded again as 2, at the same time; 9 is in no manifest.
    files = spark.sql("SELECT * FROM VALUES (1L, 'a', 5), (2L, 'a', 5), (3L, 'b', 1) AS t(file_id, path, added_at)")
    lines = spark.createDataFrame([(1, 1, "old words here. big data"), (2, 1, "big data"), (3, 1, "big data"),
                                   (9, 1, "big data")], "file_id bigint, line_no bigint, line string")
    store = TableStore(spark, str(tmp_path))
    store.write(corpus_counts_of_lines(lines).selectExpr("phrase", "count", "CAST(NULL AS BIGINT) AS file_id"), "totals")
    for _ in range(2):
        totals = take_out_files(spark, store, "totals", lines, replaced_files(files))
        assert {r["phrase"]: r["count"] for r in totals.collect()} == {"big data": 3}


def test_slices_rank_like_one_window_without_exchange_reuse(spark):
    from phrasecast.operators.model import rank_candidates, rank_candidates_spread
    rows = spark.range(5000).selectExpr("'' AS starting_phrase", "CONCAT('w', id) AS following_word", "id % 3 AS count")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = rank_candidates_spread(rows)
        assert got.exceptAll(rank_candidates(rows).select(got.columns)).count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_counting_shuffles_one_row_per_word(spark):
    words = [a + b for a in "abcdefghij" for b in "klmnopqrst"]
    sents = spark.createDataFrame([(" ".join(words),), ("- " + " ".join(words),)], "sentence string")

    def shuffled(plan):
        found = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        return ((found.get().value() if found.isDefined() else 0)
                + sum(shuffled(children.apply(k)) for k in range(children.size())))

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counts = corpus_phrase_counts(sents)
        got = {r["phrase"]: r["count"] for r in counts.collect()}
        # 99 starts in each sentence; the blank one before the second adds a phrase and a lone word.
        assert shuffled(counts._jdf.queryExecution().executedPlan()) == 2 * 99 + 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    want = {" ".join(words[i:i + n]): 2 for n in range(2, 6) for i in range(101 - n)}
    want |= {" ".join(words[:n]): 3 for n in range(2, 5)} | {words[0]: 1}
    assert got == want


def test_long_texts_are_counted_in_more_tasks(spark, monkeypatch):
    from phrasecast.operators import ngrams
    lines = spark.createDataFrame([(1, k, "one two three. ") for k in range(40)], "file_id bigint, line_no bigint, line string")
    monkeypatch.setattr(ngrams, "COUNTED_CHARS", 40)
    counted = ngrams.corpus_counts_of_lines(lines)
    assert "_place#" in (plan := counted._jdf.queryExecution().optimizedPlan().toString())
    assert f", {40 * 16 // 40}" in next(x for x in plan.splitlines() if "RepartitionByExpression [_place#" in x)
    assert {r["phrase"]: r["count"] for r in counted.collect()}["one two three"] == 40
