"""Readers of the service's stored tables, by name, from one folder.

Each reader selects and casts exactly the columns the jobs use, so scans read
only those columns and later code never depends on the file's own types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

# Column names and Spark types of the stored relations.
TABLES: dict[str, list[tuple[str, str]]] = {
    "corpus_files": [("file_id", "bigint"), ("path", "string"), ("source", "string"),
                     ("encoding", "string"), ("added_at", "timestamp")],
    "corpus_lines": [("file_id", "bigint"), ("line_no", "bigint"), ("line", "string")],
    "count_lines": [("path", "string"), ("value", "string")],
    "ngram_model": [("starting_phrase", "string"), ("following_word", "string"),
                    ("count", "bigint")],
    "keystrokes": [("request_id", "bigint"), ("session_id", "bigint"),
                   ("typed_at", "timestamp"), ("received_at", "timestamp"),
                   ("keyword", "string")],
    "submissions": [("seq", "bigint"), ("session_id", "bigint"),
                    ("submitted_at", "timestamp"), ("keyword", "string")],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def schema_ddl(name: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in TABLES[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``folder`` with its declared columns."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in TABLES[name]])


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_files")


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_lines")


def ngram_model(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ngram_model")


def keystrokes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "keystrokes")


def submissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "submissions")
