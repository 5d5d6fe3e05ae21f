"""Validation of logged and stored rows: copies, missing text, bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest number of copies one generated array holds when rows are repeated.
REPEAT_CHUNK = 1 << 16


def repeat_rows(df: DataFrame, times_col: str) -> DataFrame:
    """Each row repeated ``times_col`` times (none when it is 0 or less).

    The copies are generated in chunks of at most ``REPEAT_CHUNK`` so that a
    row standing for very many copies never builds one huge array.
    """
    t = F.col(times_col)
    chunks = F.sequence(F.lit(0), (F.ceil(t / F.lit(REPEAT_CHUNK)) - 1).cast("bigint"))
    with_chunk = df.where(t > 0).withColumn("_chunk", F.explode(chunks))
    size = F.least(F.lit(REPEAT_CHUNK).cast("bigint"), t - F.col("_chunk") * F.lit(REPEAT_CHUNK))
    return (with_chunk.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
            .drop("_chunk", "_copy"))


def log_quarantine(rows: DataFrame, key: str, columns: list[str], text_col: str = "keyword") -> DataFrame:
    """Rows of a log whose ``key`` repeats (equal key means equal row) or whose
    text is missing.

    Every copy of a row without text is set aside as 'null_keyword'; of other
    rows, every copy beyond the first as 'repeat'.  Returns ``columns`` and
    ``reason``, one row per offending stored row.
    """
    grouped = (rows.groupBy(key)
               .agg(*[F.first(c).alias(c) for c in columns if c != key],
                    F.count(F.lit(1)).alias("_copies"),
                    F.max(F.col(text_col).isNull().cast("int")).alias("_null")))
    flagged = grouped.select(
        *columns,
        F.when(F.col("_null") == 1, F.lit("null_keyword")).otherwise(F.lit("repeat")).alias("reason"),
        F.when(F.col("_null") == 1, F.col("_copies")).otherwise(F.col("_copies") - 1).alias("_times"))
    return repeat_rows(flagged, "_times").drop("_times")


def valid_log_rows(rows: DataFrame, key: str, text_col: str = "keyword") -> DataFrame:
    """One row per ``key`` among rows with text (equal key means equal row)."""
    return rows.where(F.col(text_col).isNotNull()).distinct()
