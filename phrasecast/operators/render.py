"""Suggestion formatting over whole tables of suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from phrasecast.functions.render import highlight, render_item, suggestion


def compose_suggestions(df: DataFrame) -> DataFrame:
    """Add ``suggestion``: context, a space, next word."""
    return df.withColumn("suggestion", suggestion())


def highlight_matches(df: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """Add ``highlighted``: the suggestion with the typed keyword in bold."""
    return df.withColumn("highlighted", highlight(F.col("suggestion"), F.col(keyword_col)))


def render_items(df: DataFrame, keyword_col: str = "keyword", escape_html: bool = True) -> DataFrame:
    """Add ``item``: the clickable list item of each suggestion."""
    return df.withColumn("item", render_item(F.col("suggestion"), F.col(keyword_col), escape_html))


def collect_responses(items: DataFrame, requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Each request's items joined in rank order without a separator ('' when
    nothing matched), with the number of items.  A request has at most as many
    items as the lookup limit, so each group is small."""
    lists = (items.groupBy(key)
             .agg(F.count(F.lit(1)).alias("items"),
                  F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "item"))),
                                           lambda x: x["item"]), "").alias("response")))
    return (requests.join(lists, key, "left")
            .withColumn("items", F.coalesce("items", F.lit(0)).cast("bigint"))
            .withColumn("response", F.coalesce("response", F.lit(""))))
