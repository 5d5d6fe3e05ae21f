"""How much typing suggestions can save for texts typed one character at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from phrasecast.functions.render import suggestion
from phrasecast.functions.text import PREFIX_KEY_LENGTH
from phrasecast.operators.lookup import filter_min_length, keyword_matches


def shown_text():
    """A suggestion as it is compared with typed text: lower case, no trailing spaces."""
    return F.rtrim(F.lower(suggestion()))


def longest_help(model: DataFrame, texts: DataFrame) -> DataFrame:
    """Each distinct ``text`` that begins with a suggestion, with the length of the longest
    one: only lookups with fewer characters typed can save any."""
    head = F.substring("shown", 1, PREFIX_KEY_LENGTH)
    shown = model.select(shown_text().alias("shown")).distinct().withColumn("head", head)
    heads = F.transform(F.sequence(F.lit(1), F.lit(PREFIX_KEY_LENGTH)), lambda n: F.substring("text", 1, n))
    return (texts.select("text").distinct().withColumn("head", F.explode(F.array_distinct(heads)))
            .join(shown, "head").where(F.startswith("text", "shown"))
            .groupBy("text").agg(F.max(F.length("shown")).alias("longest")))


def typing_saved(model: DataFrame, texts: DataFrame, min_length: int) -> DataFrame:
    """For each distinct ``text`` (lower case) that a suggestion helps with: ``saved``, the
    most characters that taking one suggestion saves, and ``typed``, the fewest characters
    after which it does.

    Lookups start at ``min_length`` characters.  Texts that begin alike share them.
    """
    typed = F.explode(F.sequence(F.lit(1), F.col("longest") - 1)).alias("typed")
    steps = (longest_help(model, texts).where(F.col("longest") > 1).select("text", typed)
             .withColumn("keyword", F.expr("substring(text, 1, typed)")))
    steps = filter_min_length(steps, min_length).withColumnRenamed("keyword", "keyword_lower")
    answers = keyword_matches(model, steps).select("keyword_lower", shown_text().alias("shown"))
    helps = (steps.join(answers, "keyword_lower")
             .where(F.startswith("text", "shown") & (F.length("shown") > F.col("typed"))))
    best = F.max(F.struct((F.length("shown") - F.col("typed")).alias("saved"), (-F.col("typed")).alias("early")))
    return (helps.groupBy("text").agg(best.alias("best"))
            .select("text", F.col("best.saved").cast("bigint").alias("saved"),
                    (-F.col("best.early")).cast("bigint").alias("typed")))
