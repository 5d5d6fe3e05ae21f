"""Lookup matching, formatting and feedback on the small model M."""

import datetime as dt
from collections import Counter

import pytest
from phrasecast.operators import lookup

MODEL_M = [("big", "data", 3), ("i", "love", 3), ("i love", "big", 2), ("love", "big", 2)]
SCHEMA = "starting_phrase string, following_word string, count bigint"


@pytest.fixture
def model(spark):
    return spark.createDataFrame(MODEL_M, SCHEMA)


@pytest.mark.parametrize("keyword,expected", [
    ("i", ["i love", "i love big"]),
    ("I", ["i love", "i love big"]),
    ("i ", ["i love big"]),
    ("i lo", ["i love big"]),
    ("i love b", []),
    ("", ["big data", "i love", "i love big", "love big"]),
    ("_ove", ["love big"]),
    ("%love", ["i love big", "love big"]),
    ("\\i", ["i love", "i love big"]),
    ("i\\", []),
    ("zzz", []),
])
def test_suggest(model, keyword, expected):
    rows = lookup.suggest(model, keyword).orderBy("rank").collect()
    assert [r["suggestion"] for r in rows] == expected
    assert [r["rank"] for r in rows] == list(range(1, len(expected) + 1))


def test_batch_equals_single(spark, model):
    keywords = ["i", "I", "i ", "i lo", "i love b", "", "_ove", "%love", "\\i", "i\\", "zzz", "love big x"]
    reqs = spark.createDataFrame(list(enumerate(keywords)) + [(0, "i"), (99, None)],
                                 "request_id bigint, keyword string")
    batch = lookup.suggest_batch(model, reqs)
    got = Counter(tuple(r) for r in batch.drop("request_id").collect())
    want = Counter()
    for k in keywords:
        for r in lookup.suggest(model, k).collect():
            want[(k, r["rank"], r["starting_phrase"], r["following_word"], r["count"],
                  r["suggestion"], r["highlighted"])] += 1
    assert got == want


def test_keywords_that_begin_alike_are_joined_apart(spark):
    keywords = [f"the same beginning {k}" for k in range(50)] + [f"the% {k} ending" for k in range(50)]
    keys = lookup.keyword_keys(spark.createDataFrame([(k,) for k in keywords], "keyword_lower string"))
    assert keys.where("plain").select("prefix").distinct().count() == 50
    assert keys.where("not plain").select("prefix", "inner").distinct().count() == 50


def test_batch_equals_single_for_long_and_wildcard_keywords(spark):
    long = "word " * 20
    contexts = [long + "one", long + "two", "Word 50% off", "word 50 off", "the big x86_64 box", "the x86 64 box"]
    model = spark.createDataFrame([(c, w, n) for c in contexts for n, w in enumerate("abc", 1)], SCHEMA)
    keywords = [long, long + "t", long + "x", "word 50\\%", "word 50%off", "%", "_", "the%x86_64", "the%x86\\_64",
                "the%%box", "the_x86%box%", "th\\e b", "%ord%two", "word 50\\", ""]
    reqs = spark.createDataFrame(list(enumerate(keywords)), "request_id bigint, keyword string")
    got = {(r["keyword"], r["rank"], r["suggestion"]) for r in lookup.suggest_batch(model, reqs).collect()}
    assert got == {(k, r["rank"], r["suggestion"]) for k in keywords for r in lookup.suggest(model, k).collect()}


def test_contexts_are_not_sent_to_each_of_their_substrings(spark, model):
    keywords = spark.createDataFrame([("i",), ("%love",), ("a long keyword here",)], "keyword_lower string")
    plan = lookup.keyword_matches(model, keywords)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join Inner" in line and "inner#" in line]


def test_the_log_of_typed_texts_is_read_once(spark, model, tmp_path):
    spark.createDataFrame([("i",), ("%love",), ("i",)], "keyword_lower string").write.parquet(str(tmp_path / "log"))
    answers = lookup.keyword_matches(model, spark.read.parquet(str(tmp_path / "log")))
    assert "parquet" not in answers._jdf.queryExecution().optimizedPlan().toString()
    assert {r["keyword_lower"] for r in answers.collect()} == {"i", "%love"}


def test_lists_are_rendered_once_for_each_text(spark, model):
    from phrasecast.plans.lookup import rendered_lists
    requests = spark.createDataFrame([(1, "i"), (2, "i"), (3, "I"), (4, "no such text")], "request_id bigint, keyword string")
    found = rendered_lists(model, requests)
    html = {r["request_id"]: (r["items"], r["html"]) for r in found.collect()}
    assert html[1] == html[2] != html[3] and html[1][0] == html[3][0] > 0 and html[4] == (0, "")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate" in line and "collect_list(struct(rank" in line]
    assert len(grouped) == 1 and "Aggregate [keyword" in grouped[0]


def test_prefix_join_has_no_nested_loop(spark, model):
    reqs = spark.createDataFrame([(1, "i"), (2, "%love"), (3, "a long keyword here")],
                                 "request_id bigint, keyword string")
    plan = lookup.suggest_batch(model, reqs)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_prefix_cache_plans_group_limit(spark, model):
    plan = lookup.prefix_cache(model)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


SUBMISSIONS = [(1, "i"), (2, "I"), (3, "i love"), (4, "Spark"), (5, "spark"), (6, "it's"), (7, "i%"),
               (8, "Spark ")]


def test_small_operators(spark, model):
    from phrasecast.operators.render import collect_responses, compose_suggestions, render_items
    assert [tuple(r) for r in lookup.match_exact(model, "I love ").collect()] == [("i love", "big", 2)]
    assert lookup.match_exact(model, "i", limit=1).count() == 1
    reqs = spark.createDataFrame([(1, "i"), (2, "zz"), (3, "")], "request_id bigint, keyword string")
    assert lookup.filter_min_length(reqs, 1).count() == 2
    pairs = lookup.join_prefix(model, reqs)
    assert pairs.where("request_id = 1").count() == 2 and pairs.where("request_id = 3").count() == 4
    top = lookup.top_matches_per_request(pairs, 2).where("request_id = 3").orderBy("rank").collect()
    assert [(r["starting_phrase"], r["rank"]) for r in top] == [("big", 1), ("i", 2)]
    items = render_items(compose_suggestions(top_df := lookup.top_matches_per_request(pairs, 10)))
    responses = {r["request_id"]: r for r in collect_responses(items.select("request_id", "rank", "item"),
                                                               reqs).collect()}
    assert responses[2]["response"] == "" and responses[2]["items"] == 0
    assert responses[1]["items"] == 2 and responses[1]["response"].count("<li") == 2
    assert top_df.count() == 6


@pytest.mark.parametrize("keyword", ["", "i", "I love", "i love b", "i love big data", "%love", "i%ig", "_", "\\", "zz"])
def test_batch_lookup_equals_single_lookup(spark, keyword):
    """Short, long and wildcard keywords, over contexts with repeated and tied rows."""
    rows = MODEL_M + MODEL_M + [("I love big", f"w{k}", 2) for k in range(12)] + [("i love big data sets", "x", 1)]
    model = spark.createDataFrame(rows, SCHEMA)
    reqs = spark.createDataFrame([(1, keyword), (1, keyword), (2, keyword.upper()), (3, None)],
                                 "request_id bigint, keyword string")
    found = lookup.suggest_batch(model, reqs).collect()
    for request, typed in ((1, keyword), (2, keyword.upper())):
        assert (sorted(tuple(r)[2:] for r in found if r.request_id == request)
                == sorted(map(tuple, lookup.suggest(model, typed).collect())))
    assert {r.request_id for r in found} <= {1, 2}


def test_stored_cache_gives_same_answers(spark, sf001):
    from phrasecast.plans.lookup import prefix_suggestion_cache
    from phrasecast.sources import tables
    model, reqs = tables.ngram_model(spark, sf001), tables.keystrokes(spark, sf001)
    stored = prefix_suggestion_cache(spark, sf001)
    with_cache = lookup.suggest_batch(model, reqs, cache=stored)
    without = lookup.suggest_batch(model, reqs)
    assert Counter(map(tuple, with_cache.collect())) == Counter(map(tuple, without.collect()))


def test_started_words_are_completed_from_the_words_before(spark):
    from phrasecast.operators.completion import complete_words
    rows = [("i love", "big", 2), ("i love", "big", 5), ("love", "bigger", 9), ("love", "", 9), ("love", "cats", 1)]
    texts = ["how much i love b", "i love c", "we love ", "love", "", "i-love!b", "i love x"]
    found = complete_words(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t,) for t in texts], "keyword_lower string"))
    got = {}
    for r in found.orderBy("keyword_lower", "rank").collect():
        got.setdefault(r.keyword_lower, []).append((r.context, r.following_word, r["count"]))
    assert got == {"how much i love b": [("i love", "big", 5)], "i love c": [("love", "cats", 1)],
                   "we love ": [("love", "bigger", 9), ("love", "cats", 1)], "i-love!b": [("i love", "big", 5)]}
