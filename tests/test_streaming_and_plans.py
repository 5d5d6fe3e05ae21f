"""Streams against their batch results, replay safety, and plan shape."""
from phrasecast.operators.model import model_from_counts
from phrasecast.sources.corpus import sentences

MODEL = [("big", "data", 3), ("i", "love", 3), ("i love", "big", 2), ("love", "big", 2), ("i", "like", 1)]
SUBS = [(1, "i"), (2, "I"), (3, "i love"), (4, "Spark"), (5, "spark"), (6, "it's"), (7, "i%"), (8, "Spark ")]


def _files(spark, folder, parts, schema):
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_build_plan_is_jvm_only_with_group_limit(spark, sf001):
    from phrasecast.plans.build import corpus_counts
    model = model_from_counts(corpus_counts(spark, sf001))
    plan = model._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_scan_prunes_columns(spark, sf001):
    from phrasecast.plans.lookup import suggest_keyword
    plan = suggest_keyword(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<starting_phrase:string,following_word:string,count:bigint>" in plan
