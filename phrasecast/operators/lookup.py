"""Prefix lookup of the model: one keyword, or whole tables of keywords.

A keyword matches a stored row when ``lower(starting_phrase)`` matches the
pattern ``lower(keyword) + '%'`` ('%' any string, '_' one character, a
backslash makes the next character literal).  Matches are ranked by count
descending, then context and next word in code-point order.

For tables of keywords a join on ``startswith`` would be a nested-loop join
(keywords x model rows).  The best k contexts of each keyword hold its best k rows.  They
are found by reading contexts and keywords once in sorted order; those for keywords with
wildcards among the contexts that begin with the text before the first wildcard (see
:mod:`phrasecast.operators.scans`).

Where all matches are wanted, each distinct context is expanded into all its prefixes, and a
keyword without wildcards joins the one that equals it.  Keywords with wildcards join on the
text before the first wildcard together with the next few literal characters, which must
occur somewhere in the rest of the context, and are then compared by LIKE.  All this grows
with the contexts and the keywords, not with their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from phrasecast.functions.render import highlight, suggestion
from phrasecast.functions.text import (
    PREFIX_KEY_LENGTH, has_like_specials, like_pattern, literal_prefix)
from phrasecast.operators.scans import best_of_patterns, best_of_prefixes
from phrasecast.params import SUGGESTIONS
from phrasecast.session import checkpoint_dir

# Longest prefix, in characters, that keywords are joined on.  Of longer keywords the
# rest is compared by LIKE.
JOIN_KEY_LENGTH = 64
# Literal characters behind a keyword's first wildcard that take part in the join.
INNER_KEY_LENGTH = 8

def match_order() -> list:
    """Ranking of matches: count descending, then context and next word."""
    return [F.col("count").desc(), F.col("starting_phrase"), F.col("following_word")]


MODEL_COLUMNS = ["starting_phrase", "following_word", "count"]


def match_prefix(model: DataFrame, keyword: str, case_sensitive: bool = False) -> DataFrame:
    """Stored rows whose context starts with the typed keyword (LIKE rules)."""
    pattern = like_pattern(F.lit(keyword), case_sensitive)
    context = F.col("starting_phrase") if case_sensitive else F.lower("starting_phrase")
    return model.where(F.like(context, pattern))


def top_matches(matches: DataFrame, limit: int = SUGGESTIONS) -> DataFrame:
    """The ``limit`` best matches with ``rank`` 1..limit (sort with limit)."""
    best = matches.orderBy(*match_order()).limit(limit)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*match_order())).cast("bigint"))


def suggest(model: DataFrame, keyword: str, limit: int = SUGGESTIONS) -> DataFrame:
    """Ranked, highlighted suggestions for one typed keyword."""
    best = top_matches(match_prefix(model.select(*MODEL_COLUMNS), keyword), limit)
    return best.select("rank", *MODEL_COLUMNS, suggestion().alias("suggestion"),
                       highlight(suggestion(), F.lit(keyword)).alias("highlighted"))


def context_prefixes(rows: DataFrame, max_len: int = PREFIX_KEY_LENGTH) -> DataFrame:
    """Each row once per prefix (0..max_len characters) of its lower-cased context."""
    ctx = F.lower("starting_phrase")
    lengths = F.sequence(F.lit(0), F.least(F.length(ctx), F.lit(max_len)))
    return rows.select("*", ctx.alias("context_lower"),
                       F.explode(F.transform(lengths, lambda n: F.substring(ctx, 1, n))).alias("prefix"))


def prefix_cache(model: DataFrame, limit: int = SUGGESTIONS,
                 max_len: int = PREFIX_KEY_LENGTH) -> DataFrame:
    """Top ``limit`` stored rows for every prefix of up to ``max_len`` characters."""
    w = Window.partitionBy("prefix").orderBy(*match_order())
    return (context_prefixes(model.select(*MODEL_COLUMNS), max_len)
            .withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= F.lit(limit))
            .select("prefix", "rank", *MODEL_COLUMNS))


def best_by_context(model: DataFrame, limit: int = SUGGESTIONS) -> DataFrame:
    """One row per context with its best ``limit`` rows, as ``rows``, and their highest
    count, as ``best``: no lookup can return more of them."""
    w = Window.partitionBy("starting_phrase").orderBy(F.col("count").desc(), "following_word")
    return (model.select(*MODEL_COLUMNS).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(limit)).groupBy("starting_phrase")
            .agg(F.max("count").alias("best"),
                 F.collect_list(F.struct("following_word", "count")).alias("rows")))


def keyword_keys(keywords: DataFrame) -> DataFrame:
    """Each ``keyword_lower`` with its ``pattern`` and what it is joined on: the literal
    ``prefix``, and ``inner``, the next literal characters behind it.  ``plain`` keywords
    match exactly the contexts that start with their prefix."""
    pattern = F.col("pattern")
    rest = F.expr("substring(pattern, length(prefix) + 1)")
    return (keywords.select("keyword_lower", like_pattern("keyword_lower", case_sensitive=True).alias("pattern"))
            .withColumn("prefix", F.substring(literal_prefix(pattern), 1, JOIN_KEY_LENGTH))
            .withColumn("inner", F.regexp_extract(rest, rf"([^%_\\]{{1,{INNER_KEY_LENGTH}}})", 1))
            .withColumn("plain", pattern == F.concat("prefix", F.lit("%"))))


def join_patterns(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Pairs of a ``keyword_lower`` and a row that its pattern matches, for any keywords."""
    rest = F.expr("substring(context_lower, length(prefix) + 1)")
    runs = F.transform(F.sequence(F.lit(1), F.length("rest")), lambda i: F.transform(
        F.sequence(F.lit(1), F.lit(INNER_KEY_LENGTH)), lambda n: F.substring(F.col("rest"), i, n)))
    inner = F.array_distinct(F.concat(F.array(F.lit("")), F.flatten(runs)))
    return (context_prefixes(rows, JOIN_KEY_LENGTH).join(keys.select("prefix").distinct(), "prefix")
            .withColumn("rest", rest).withColumn("inner", F.explode(inner))
            .join(keys, ["prefix", "inner"]).where(F.like(F.col("context_lower"), F.col("pattern")))
            .select("keyword_lower", *rows.columns))


def join_keywords(rows: DataFrame, keywords: DataFrame) -> DataFrame:
    """Pairs of a ``keyword_lower`` and a row whose lower-cased ``starting_phrase``
    matches the keyword's pattern."""
    keys = keyword_keys(keywords)
    plain = context_prefixes(rows, JOIN_KEY_LENGTH).join(keys.where("plain"), "prefix")
    return (plain.select("keyword_lower", *rows.columns)
            .unionByName(join_patterns(rows, keys.where("not plain"))))


def best_contexts(contexts: DataFrame, keywords: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` contexts with the highest ``best`` for each ``keyword_lower``."""
    def first(df: DataFrame, key: str) -> DataFrame:
        w = Window.partitionBy(key).orderBy(F.col("best").desc(), "starting_phrase")
        return df.withColumn("place", F.row_number().over(w)).where(F.col("place") <= F.lit(limit))

    # Stored, as they are read several times below: the log of typed texts is read once, and
    # each distinct keyword, not each lookup, is taken apart.
    checkpoint_dir(keywords.sparkSession)
    keys = keyword_keys(keywords).checkpoint()
    # Contexts without a count come last.
    contexts = contexts.select("starting_phrase", F.expr("nvl(best, -1L << 62)").alias("best"))
    plain, others = keys.where("plain"), keys.where("not plain")
    begun = first(best_of_prefixes(contexts, plain.select("prefix").distinct(), limit), "prefix")
    return (begun.join(plain, "prefix").select("keyword_lower", "starting_phrase").unionByName(
        first(best_of_patterns(contexts, others, limit), "keyword_lower").select("keyword_lower", "starting_phrase")))


def keyword_matches(model: DataFrame, keywords: DataFrame, limit: int = SUGGESTIONS,
                    cache: DataFrame | None = None) -> DataFrame:
    """Top ``limit`` matches of every distinct lower-cased keyword.

    ``keywords`` has a column ``keyword_lower``; the result has
    ``(keyword_lower, rank, starting_phrase, following_word, count)`` and no
    rows for keywords without a match.  ``cache`` is a stored
    :func:`prefix_cache` of the same model (with at least ``limit`` ranks), from
    which short keywords without wildcards are then read.
    """
    kws = keywords.select("keyword_lower").distinct()
    short = (~has_like_specials("keyword_lower")
             & (F.length("keyword_lower") <= F.lit(PREFIX_KEY_LENGTH)))
    w = Window.partitionBy("keyword_lower").orderBy(*match_order())
    contexts = best_by_context(model, limit)
    found = (best_contexts(contexts, kws if cache is None else kws.where(~short), limit)
             .join(contexts, "starting_phrase")
             .select("keyword_lower", "starting_phrase", F.inline("rows"))
             .withColumn("rank", F.row_number().over(w).cast("bigint"))
             .where(F.col("rank") <= F.lit(limit))
             .select("keyword_lower", "rank", *MODEL_COLUMNS))
    if cache is None:
        return found
    cached = cache.where(F.col("rank") <= F.lit(limit)).withColumnRenamed("prefix", "keyword_lower")
    return found.unionByName(kws.where(short).join(cached, "keyword_lower")
                             .select("keyword_lower", "rank", *MODEL_COLUMNS))


def requests_with_keyword(requests: DataFrame) -> DataFrame:
    """Requests with a keyword, one row per request_id, plus ``keyword_lower``."""
    # Rows with equal request_id are copies, so a hash distinct of the row
    # removes exactly the redeliveries.
    return (requests.where(F.col("keyword").isNotNull()).distinct()
            .withColumn("keyword_lower", F.lower("keyword")))


def suggest_batch(model: DataFrame, requests: DataFrame, limit: int = SUGGESTIONS,
                  min_length: int = 0, cache: DataFrame | None = None) -> DataFrame:
    """Ranked, highlighted suggestions for every request of a table.

    ``requests`` has ``request_id`` and ``keyword``.  Each distinct lower-cased
    keyword is answered once, then the answers are joined back to requests.
    """
    reqs = requests_with_keyword(requests.select("request_id", "keyword"))
    if min_length > 0:
        reqs = reqs.where(F.length("keyword") >= F.lit(min_length))
    answers = keyword_matches(model, reqs, limit, cache=cache)
    joined = reqs.join(answers, "keyword_lower")
    return joined.select("request_id", "keyword", "rank", *MODEL_COLUMNS,
                         suggestion().alias("suggestion"),
                         highlight(suggestion(), F.col("keyword")).alias("highlighted"))


def unanswered_keywords(model: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct ``keyword_lower`` values that match no stored row."""
    kws = keywords.select("keyword_lower").distinct()
    hits = keyword_matches(model, kws, 1).select("keyword_lower")
    return kws.join(hits, "keyword_lower", "left_anti")


def match_exact(model: DataFrame, keyword: str, limit: int | None = None) -> DataFrame:
    """Rows whose context equals the keyword under the match key (lower case,
    trailing spaces ignored); with ``limit=1`` an existence probe."""
    from phrasecast.functions.text import match_key
    rows = model.where(match_key("starting_phrase") == match_key(F.lit(keyword)))
    return rows.limit(limit) if limit is not None else rows


def filter_min_length(requests: DataFrame, min_length: int = 0) -> DataFrame:
    """Drop requests whose typed text is shorter than ``min_length`` code points."""
    return requests.where(F.col("keyword").isNotNull() & (F.length("keyword") >= F.lit(min_length)))


def join_prefix(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Every (request, stored row) pair whose context matches the request's
    keyword; each distinct keyword is matched once."""
    reqs = requests.where(F.col("keyword").isNotNull()).withColumn("keyword_lower", F.lower("keyword"))
    matched = join_keywords(model.select(*MODEL_COLUMNS), reqs.select("keyword_lower").distinct())
    return reqs.join(matched, "keyword_lower").select("request_id", "keyword", *MODEL_COLUMNS)


def top_matches_per_request(matches: DataFrame, limit: int = SUGGESTIONS,
                            key: str = "request_id") -> DataFrame:
    """The ``limit`` best matches within each request, with ``rank``."""
    w = Window.partitionBy(key).orderBy(*match_order())
    return (matches.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= F.lit(limit)))
