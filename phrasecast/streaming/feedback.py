"""Feedback as a stream: submissions folded into the model as they arrive.

Feedback is additive, so the stream stores only each batch's tallies (one
folder per batch id); the current model is the stored base model with the
re-summed tallies of all committed batches applied.  Tallies never expire, so
late submissions still count, and the result does not depend on where batch
boundaries fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from phrasecast.operators import feedback
from phrasecast.streaming.batches import maybe_compact, read_compacted, write_batch
from phrasecast.streaming.logs import TALLY_SCHEMA, _start


def stream_feedback(submissions: DataFrame, out_root: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Store each batch's submission tallies; a seq counts once across batches."""
    subs = submissions.where(F.col("keyword").isNotNull()).dropDuplicates(["seq"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(feedback.tally_submissions(batch), f"{out_root}/batches", batch_id)
        maybe_compact(batch.sparkSession, out_root, TALLY_SCHEMA, _merge, batch_id)

    return _start(subs.select("seq", "keyword"), checkpoint, trigger, fn=sink)


def _merge(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("match_key")
            .agg(F.min_by("keyword", "first_seq").alias("keyword"),
                 F.min("first_seq").alias("first_seq"), F.sum("n").cast("bigint").alias("n")))


def merged_tallies(spark: SparkSession, out_root: str, upto: int | None = None) -> DataFrame:
    """Tallies of all committed batches (latest compacted snapshot plus later
    batches) combined into one row per match key."""
    return read_compacted(spark, out_root, TALLY_SCHEMA, _merge, upto)


def current_model(spark: SparkSession, base_model: DataFrame, out_root: str,
                  upto: int | None = None) -> DataFrame:
    """The model after every committed batch (or batches <= ``upto``)."""
    return feedback.apply_tallies(base_model, merged_tallies(spark, out_root, upto))
