"""From raw documents to packed training sequences, in stages.

Each stage gets what the one before it kept, read back from Parquet, so a lost
executor or a stopped run costs one stage at most (see :func:`run`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from phrasecast.llm import contamination, jaccard, lines, packing, quality
from phrasecast.llm.tokens import default_tokenizer
from phrasecast.sources.store import TableStore, new_version_name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules and the line labels accept."""
    field = quality.fit(docs, quality.quality_labels(spark, sf_dir))
    return quality.judge(docs, field).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the lines that an earlier one holds."""
    found = lines.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't quote the benchmark."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return contamination.decontaminate(docs, items).where("not contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in training sequences."""
    return packing.pack(docs, default_tokenizer(), keep_encoder=False)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, run_id: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces.

    A run that stopped goes on behind its last finished stage if it is started again with
    its ``run_id``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    store, folder = TableStore(spark), f"pipeline/{run_id or new_version_name()}"
    for k, (_, stage) in enumerate(STAGES):
        done = store.latest(f"{folder}/{k}")
        docs = spark.read.parquet(done) if done else store.publish(stage(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
