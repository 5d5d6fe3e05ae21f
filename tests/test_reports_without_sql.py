"""Queries without a fixed SQL result, checked against brute-force versions."""

from collections import Counter

from pyspark.sql import functions as F

from phrasecast.plans import build, lookup
from phrasecast.sources import tables
from tests.compare import data_dir


def test_sampled_model_full_fraction_is_the_model(spark):
    folder = data_dir("sf0.001")
    full = build.sampled_model(spark, folder, fraction=1.0)
    model = build.build_model_textbook(spark, folder)
    exact = build.model_from_counts(build.corpus_counts(spark, folder))
    assert Counter(map(tuple, full.collect())) == Counter(map(tuple, exact.collect()))
    assert model.count() > 0
    half = build.sampled_model(spark, folder, fraction=0.5)
    assert Counter(map(tuple, half.collect())) == Counter(map(tuple, build.sampled_model(
        spark, folder, fraction=0.5).collect()))
    assert half.where(F.col("count") % 2 != 0).count() == 0


def test_render_lists_match_suggestions(spark):
    folder = data_dir("sf0.001")
    lists = {r["request_id"]: r for r in lookup.render_suggestion_lists(spark, folder).collect()}
    answers = lookup.suggest_requests(spark, folder)
    per_request = Counter(r["request_id"] for r in answers.select("request_id").collect())
    with_text = (tables.keystrokes(spark, folder).where(F.col("keyword").isNotNull())
                 .select("request_id").distinct().count())
    assert len(lists) == with_text
    for rid, row in lists.items():
        assert row["items"] == per_request.get(rid, 0)
        assert row["html"].count("<li ") == row["items"]
        assert (row["html"] == "") == (row["items"] == 0)
    raw = lookup.render_suggestion_lists(spark, folder, escape_html=False)
    assert raw.count() == len(lists)
