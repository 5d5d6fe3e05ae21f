"""Completing the word being typed from the words before it.

The prefix lookup compares a whole text with stored contexts, so it finds nothing once a
text is longer than any of them.  Here only the last words count: the longest run of them
that is a context with a fitting next word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from phrasecast.params import MAX_N, SUGGESTIONS


def typed_contexts(texts: DataFrame, most: int = MAX_N - 1) -> DataFrame:
    """Each ``keyword_lower`` once per run of its last 1..``most`` whole words, as
    ``context`` of ``n`` words, with the started word ``part`` ('' after a space)."""
    plain = F.regexp_replace("keyword_lower", "[^a-z]", " ")
    split = (texts.select("keyword_lower", F.substring_index(plain, " ", -1).alias("part"), plain.alias("plain"))
             .withColumn("words", F.filter(F.split(F.expr("substring(plain, 1, length(plain) - length(part))"), " +"),
                                           lambda w: w != "")))
    runs = F.filter(F.sequence(F.lit(1), F.lit(most)), lambda n: n <= F.size("words"))
    return (split.withColumn("n", F.explode(runs))
            .select("keyword_lower", "part", "n", F.array_join(F.expr("slice(words, -n, n)"), " ").alias("context")))


def complete_words(model: DataFrame, texts: DataFrame, limit: int = SUGGESTIONS) -> DataFrame:
    """The most frequent next words that start as typed, for distinct ``keyword_lower``.

    A pair stored several times counts once, with its highest count.
    """
    pairs = (model.where(F.col("following_word") != "")
             .groupBy(F.col("starting_phrase").alias("context"), "following_word").agg(F.max("count").alias("count")))
    found = (typed_contexts(texts).join(pairs, "context").where(F.startswith("following_word", "part"))
             .withColumn("longest", F.max("n").over(Window.partitionBy("keyword_lower")))
             .where(F.col("n") == F.col("longest")))
    order = Window.partitionBy("keyword_lower").orderBy(F.col("count").desc(), "following_word")
    return (found.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= limit)
            .select("keyword_lower", "rank", "context", "following_word", "count"))
