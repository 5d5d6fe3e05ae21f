"""Lookup jobs over the stored model table and the logged key releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from phrasecast.functions.render import suggestion
from phrasecast.functions.text import PREFIX_KEY_LENGTH, has_like_specials
from phrasecast.functions.time import utc_date
from phrasecast.operators import lookup, render
from phrasecast.operators.asof import last_at_or_before
from phrasecast.operators.completion import complete_words
from phrasecast.operators.feedback import valid_submissions
from phrasecast.operators.savings import typing_saved
from phrasecast.plans.feedback import rebuilt_model
from phrasecast.sources import tables
from phrasecast.sources.store import TableStore

# The keyword the single-keyword lookup job answers.
DEFAULT_KEYWORD = "th"
# Keywords reported by the most-typed report.
TOP_TYPED = 100
# Characters typed before the page sends a lookup, in the report of saved typing.
FIRST_LOOKUP = 2


def suggest_keyword(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Ten ranked, highlighted suggestions for one typed keyword."""
    return lookup.suggest(tables.ngram_model(spark, tables_dir), keyword)


def suggest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged lookup answered with its ranked, highlighted suggestions."""
    return lookup.suggest_batch(tables.ngram_model(spark, tables_dir),
                                tables.keystrokes(spark, tables_dir))


def distinct_keyword_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions per distinct lower-cased keyword, with how many requests share it."""
    reqs = lookup.requests_with_keyword(tables.keystrokes(spark, tables_dir))
    demand = reqs.groupBy("keyword_lower").agg(F.count(F.lit(1)).alias("requests"))
    answers = lookup.keyword_matches(tables.ngram_model(spark, tables_dir), demand)
    return (answers.join(demand, "keyword_lower")
            .select("keyword_lower", "requests", "rank", *lookup.MODEL_COLUMNS))


def _zero_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with a keyword, one per request_id, flagged ``zero`` when unanswered."""
    reqs = lookup.requests_with_keyword(tables.keystrokes(spark, tables_dir))
    unanswered = (lookup.unanswered_keywords(tables.ngram_model(spark, tables_dir), reqs)
                  .withColumn("zero", F.lit(True)))
    return (reqs.join(unanswered, "keyword_lower", "left")
            .withColumn("zero", F.coalesce("zero", F.lit(False))))


def zero_result_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed keywords with no suggestion at all, with request and session counts."""
    flagged = _zero_flagged(spark, tables_dir).where("zero")
    return (flagged.groupBy("keyword_lower")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("session_id").alias("sessions")))


def keyword_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups, empty answers and sessions per typed length (in code points)."""
    flagged = _zero_flagged(spark, tables_dir)
    return (flagged.groupBy(F.length("keyword").cast("bigint").alias("length"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.col("zero").cast("bigint")).alias("zero_results"),
                 F.countDistinct("session_id").alias("sessions")))


def prefix_suggestion_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten suggestions for every 0..8-character prefix of every stored
    context, written range-partitioned and sorted by prefix for key reads."""
    cache = lookup.prefix_cache(tables.ngram_model(spark, tables_dir))
    cache = cache.repartitionByRange("prefix")
    return TableStore(spark).publish(cache, "prefix_cache", sort_within=["prefix", "rank"])


def render_suggestion_lists(spark: SparkSession, tables_dir: str, escape_html: bool = True) -> DataFrame:
    """Per request, the list markup the page shows: one clickable item per
    suggestion in rank order, '' when nothing matched."""
    reqs = lookup.requests_with_keyword(tables.keystrokes(spark, tables_dir)).select(
        "request_id", "keyword")
    return rendered_lists(tables.ngram_model(spark, tables_dir), reqs, escape_html)


def rendered_lists(model: DataFrame, requests: DataFrame, escape_html: bool = True) -> DataFrame:
    """The list markup of each request.  Requests with the same text, case included, show
    the same list, so each text's list is rendered once."""
    texts = requests.select("keyword").distinct()
    answers = lookup.suggest_batch(model, texts.withColumn("request_id", F.col("keyword")))
    items = render.render_items(answers, escape_html=escape_html).select("keyword", "rank", "item")
    lists = render.collect_responses(items, texts, key="keyword")
    return (requests.join(lists, "keyword")
            .select("request_id", "keyword", "items", F.col("response").alias("html")))


def top_typed_keywords(spark: SparkSession, tables_dir: str, top: int = TOP_TYPED) -> DataFrame:
    """The most frequently typed keywords, case ignored."""
    reqs = lookup.requests_with_keyword(tables.keystrokes(spark, tables_dir))
    per_kw = reqs.groupBy("keyword_lower").agg(F.count(F.lit(1)).alias("requests"))
    order = [F.col("requests").desc(), F.col("keyword_lower")]
    best = per_kw.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                       "keyword_lower", "requests")


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per browser session: lookups, empty answers, first and last lookup time,
    and submissions."""
    ks = tables.keystrokes(spark, tables_dir).distinct()
    reqs = lookup.requests_with_keyword(ks)
    unanswered = lookup.unanswered_keywords(tables.ngram_model(spark, tables_dir), reqs)
    zero = (reqs.join(unanswered, "keyword_lower", "left_semi")
            .groupBy("session_id").agg(F.count(F.lit(1)).alias("zero_results")))
    looked = (ks.groupBy("session_id")
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.min("received_at").alias("first_seen"),
                   F.max("received_at").alias("last_seen")))
    subs = (valid_submissions(tables.submissions(spark, tables_dir)).groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("submissions")))
    out = looked.join(zero, "session_id", "left").join(subs, "session_id", "full")
    return out.select("session_id",
                      F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                      F.coalesce("zero_results", F.lit(0)).cast("bigint").alias("zero_results"),
                      "first_seen", "last_seen",
                      F.coalesce("submissions", F.lit(0)).cast("bigint").alias("submissions"))


def suggestion_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each submission, whether its text was among the suggestions shown by
    the session's last lookup at or before the submission."""
    model = tables.ngram_model(spark, tables_dir)
    reqs = lookup.requests_with_keyword(tables.keystrokes(spark, tables_dir))
    subs = valid_submissions(tables.submissions(spark, tables_dir))
    last = last_at_or_before(
        facts=reqs.select("session_id", F.col("received_at").alias("ts"), "request_id"),
        probes=subs.select("session_id", F.col("submitted_at").alias("ts"), "seq"),
        key="session_id", value="request_id", probe_id="seq")
    with_last = subs.join(last, "seq", "left").withColumnRenamed("request_id", "last_request_id")
    shown = (with_last.where(F.col("last_request_id").isNotNull())
             .select("seq", "keyword", "last_request_id")
             .join(reqs.select(F.col("request_id").alias("last_request_id"), "keyword_lower"),
                   "last_request_id"))
    answers = lookup.keyword_matches(model, shown.select("keyword_lower"))
    hits = (shown.join(answers.select("keyword_lower", suggestion().alias("suggestion")), "keyword_lower")
            .where(F.col("suggestion") == F.col("keyword"))
            .select("seq").distinct().withColumn("accepted", F.lit(True)))
    return (with_last.join(hits, "seq", "left")
            .select("seq", "session_id", "last_request_id",
                    F.coalesce("accepted", F.lit(False)).alias("accepted")))


def lookup_cache_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: lookups, how many the prefix cache answers directly (no
    '%', '_' or backslash and at most 8 characters), and their share."""
    reqs = lookup.requests_with_keyword(tables.keystrokes(spark, tables_dir))
    cacheable = (~has_like_specials("keyword_lower")
                 & (F.length("keyword_lower") <= F.lit(PREFIX_KEY_LENGTH)))
    return (reqs.groupBy(utc_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(cacheable.cast("bigint")).alias("cacheable"))
            .withColumn("cacheable_share", F.col("cacheable") / F.col("requests")))


def prefix_cache_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged lookup answered, short plain keywords from the stored prefix
    cache and the rest from the model; ``answered_from`` says which.

    Raises when the answers differ from those of :func:`suggest_requests`, so a
    stale or damaged cache is never served."""
    answers = lookup.suggest_batch(tables.ngram_model(spark, tables_dir), tables.keystrokes(spark, tables_dir),
                                   cache=prefix_suggestion_cache(spark, tables_dir))
    keyword = F.lower("keyword")
    cached = ~has_like_specials(keyword) & (F.length(keyword) <= F.lit(PREFIX_KEY_LENGTH))
    answers = TableStore(spark).publish(
        answers.withColumn("answered_from", F.when(cached, F.lit("cache")).otherwise(F.lit("model"))),
        "answered_requests")
    plain, ours = suggest_requests(spark, tables_dir), answers.drop("answered_from")
    differing = ours.exceptAll(plain).unionByName(plain.exceptAll(ours)).count()
    if differing:
        raise ValueError(f"{differing} answers from the prefix cache and from the model differ")
    return answers


def answer_changes(served: DataFrame, rebuilt: DataFrame, requests: DataFrame) -> DataFrame:
    """How the suggestions of every typed keyword differ between two models."""
    demand = (lookup.requests_with_keyword(requests).groupBy("keyword_lower")
              .agg(F.count(F.lit(1)).alias("requests")))
    pair = F.struct("starting_phrase", "following_word")

    def answered(model: DataFrame, name: str) -> DataFrame:
        return (lookup.keyword_matches(model, demand).groupBy("keyword_lower")
                .agg(F.count(F.lit(1)).alias(name), F.collect_set(pair).alias(f"{name}_pairs"),
                     F.min(F.when(F.col("rank") == 1, pair)).alias(f"{name}_first")))

    both = (demand.join(answered(served, "served"), "keyword_lower", "left")
            .join(answered(rebuilt, "rebuilt"), "keyword_lower", "left"))
    common = F.size(F.array_intersect("served_pairs", "rebuilt_pairs"))
    return both.select("keyword_lower", "requests",
                       F.coalesce("served", F.lit(0)).cast("bigint").alias("served"),
                       F.coalesce("rebuilt", F.lit(0)).cast("bigint").alias("rebuilt"),
                       F.when(F.col("served").isNull() | F.col("rebuilt").isNull(), F.lit(0))
                       .otherwise(common).cast("bigint").alias("kept"),
                       (~F.col("served_first").eqNullSafe(F.col("rebuilt_first"))).alias("first_changed"))


def rebuild_answer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed keyword, how its suggestions would change if the nightly
    rebuild replaced the served model."""
    return answer_changes(tables.ngram_model(spark, tables_dir), rebuilt_model(spark, tables_dir),
                          tables.keystrokes(spark, tables_dir))


def keystrokes_saved(spark: SparkSession, tables_dir: str, min_length: int = FIRST_LOOKUP) -> DataFrame:
    """For each submitted text, how many characters a suggestion could have saved, and
    after how many typed ones, with lookups from ``min_length`` characters on."""
    subs = valid_submissions(tables.submissions(spark, tables_dir)).withColumn("text", F.lower("keyword"))
    saved = typing_saved(tables.ngram_model(spark, tables_dir), subs, min_length)
    return subs.join(saved, "text", "left").select(
        "seq", F.length("text").cast("bigint").alias("length"), "typed",
        F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved"))


def suggestion_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each suggestion shown, in how many lookups and sessions, and how often users
    submitted it next, to find suggestions that only take up room."""
    asked = tables.keystrokes(spark, tables_dir).select("request_id", "session_id").distinct()
    shown = (suggest_requests(spark, tables_dir).select("request_id", "suggestion").distinct()
             .join(asked, "request_id").groupBy("suggestion")
             .agg(F.count(F.lit(1)).alias("shown"), F.countDistinct("session_id").alias("sessions")))
    posted = valid_submissions(tables.submissions(spark, tables_dir)).select("seq", F.col("keyword").alias("suggestion"))
    accepted = (suggestion_acceptance(spark, tables_dir).where("accepted").select("seq").join(posted, "seq")
                .groupBy("suggestion").agg(F.count(F.lit(1)).alias("accepted")))
    return (shown.join(accepted, "suggestion", "left").fillna(0, ["accepted"])
            .withColumn("accepted_share", F.col("accepted") / F.col("shown")))


def next_word_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every typed text, how the word being typed may go on after the words before it."""
    texts = (tables.keystrokes(spark, tables_dir).where(F.col("keyword").isNotNull())
             .select(F.lower("keyword").alias("keyword_lower")).distinct())
    return complete_words(tables.ngram_model(spark, tables_dir), texts)
