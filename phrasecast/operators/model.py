"""Phrase counts to the next-word model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from phrasecast.params import MIN_COUNT, TOP_K
from phrasecast.session import checkpoint_dir

MODEL_COLUMNS = ["starting_phrase", "following_word", "count"]


def filter_min_count(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Keep phrases seen at least ``min_count`` times (inclusive)."""
    return counts.where(F.col("count") >= F.lit(min_count))


def split_context(counts: DataFrame, phrase_col: str = "phrase") -> DataFrame:
    """Normalized phrase -> (starting_phrase, following_word, count).

    The last word is the next word and the words before it the context; a
    lone word gets the context ''.
    """
    p = F.col(phrase_col)
    last = F.substring_index(p, " ", -1)
    context = F.expr(f"substring(`{phrase_col}`, 1, greatest(length(`{phrase_col}`) - "
                     f"length(substring_index(`{phrase_col}`, ' ', -1)) - 1, 0))")
    others = [c for c in counts.columns if c not in (phrase_col, "count")]
    return counts.select(*others, context.alias("starting_phrase"), last.alias("following_word"),
                         F.col("count").cast("bigint").alias("count"))


def split_context_words(counts: DataFrame, phrase_col: str = "phrase") -> DataFrame:
    """As :func:`split_context` for phrases with arbitrary white space and case.

    Words are the runs between white-space characters; the context is the
    words before the last one joined by single spaces.
    """
    words = F.filter(F.split(F.col(phrase_col), r"\s+"), lambda w: w != "")
    others = [c for c in counts.columns if c not in (phrase_col, "count")]
    return (counts.withColumn("_w", words).where(F.size("_w") >= 1)
            .select(*others,
                    F.array_join(F.slice("_w", 1, F.size("_w") - 1), " ").alias("starting_phrase"),
                    F.element_at("_w", -1).alias("following_word"),
                    F.col("count").cast("bigint").alias("count")))


def candidate_order(partition: list[str] | None = None) -> Window:
    """Next words of a context: highest count first, ties by next word."""
    parts = ["starting_phrase"] if partition is None else partition
    return Window.partitionBy(*parts).orderBy(F.col("count").desc(), F.col("following_word"))


def rank_candidates(candidates: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, ... without gaps) within each context."""
    return candidates.withColumn("rank", F.row_number().over(candidate_order(partition)).cast("bigint"))


def top_k_per_context(candidates: DataFrame, top_k: int = TOP_K,
                      partition: list[str] | None = None) -> DataFrame:
    """Keep at most ``top_k`` next words per context.

    ``row_number() <= k`` plans as a WindowGroupLimit on both sides of the
    shuffle, so a context with many candidates ships only k rows per task.
    """
    if top_k < 1:
        raise ValueError("top_k must be at least 1")
    return (rank_candidates(candidates, partition).where(F.col("rank") <= F.lit(top_k)).drop("rank"))


def model_from_counts(counts: DataFrame, min_count: int = MIN_COUNT, top_k: int = TOP_K) -> DataFrame:
    """Normalized phrase counts to model rows."""
    return top_k_per_context(split_context(filter_min_count(counts, min_count)), top_k)


def count_histogram(candidates: DataFrame) -> DataFrame:
    """Per (context, count): how many candidates share that count, and how
    many in the context have a higher one.  One row per distinct count of a
    context, so even a context with very many candidates stays small here."""
    hist = candidates.groupBy("starting_phrase", "count").agg(F.count(F.lit(1)).alias("same"))
    higher = (Window.partitionBy("starting_phrase").orderBy(F.col("count").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    return hist.withColumn("higher", F.coalesce(F.sum("same").over(higher), F.lit(0)).cast("bigint"))


def rank_candidates_spread(candidates: DataFrame, slices: int | None = None) -> DataFrame:
    """Exact ``rank`` within each context, without sorting a context in one task.

    rank = (candidates of the context with a higher count)
         + (candidates with the same count and a smaller next word) + 1.
    The first term comes from :func:`count_histogram`.  For the second, the
    candidates are range-partitioned on (context, count desc, next word), so a
    large group of equal counts is cut into ordered slices; each row is ranked
    inside its slice, and each slice is offset by the sizes of the earlier
    slices of its group.  The slice numbers are stored once, as both need them.
    """
    spark = candidates.sparkSession
    checkpoint_dir(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = count_histogram(candidates).select("starting_phrase", "count", "higher")
    ranged = (candidates.repartitionByRange(n, "starting_phrase", F.col("count").desc(), "following_word")
              .withColumn("_slice", F.spark_partition_id()).checkpoint())
    in_slice = Window.partitionBy("_slice", "starting_phrase", "count").orderBy("following_word")
    local = ranged.withColumn("_local", F.row_number().over(in_slice))
    sizes = ranged.groupBy("_slice", "starting_phrase", "count").agg(F.count(F.lit(1)).alias("_size"))
    before = (Window.partitionBy("starting_phrase", "count").orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_slice", "starting_phrase", "count",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_slice", "starting_phrase", "count"])
            .join(hist, ["starting_phrase", "count"])
            .withColumn("rank", (F.col("higher") + F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_slice", "_local", "_offset", "higher"))


# Candidates above which a context counts as hot and is ranked in slices.
HOT_CONTEXT_ROWS = 1 << 20


def rank_candidates_exact(candidates: DataFrame, hot_rows: int = HOT_CONTEXT_ROWS) -> DataFrame:
    """Exact ``rank`` in every context; contexts with more than ``hot_rows``
    candidates are ranked with :func:`rank_candidates_spread`, all others
    with one window.  The hot set has at most rows/hot_rows entries, so it is
    broadcast.  Candidates are checkpointed first: range partitioning samples
    its input, which would otherwise recompute the whole upstream plan."""
    checkpoint_dir(candidates.sparkSession)
    cands = candidates.checkpoint()
    hot = (cands.groupBy("starting_phrase").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") > F.lit(hot_rows)).select("starting_phrase"))
    hot = F.broadcast(hot)
    cold = rank_candidates(cands.join(hot, "starting_phrase", "left_anti"))
    spread = rank_candidates_spread(cands.join(hot, "starting_phrase", "left_semi"))
    return cold.unionByName(spread.select(*cold.columns))
