"""Corpus jobs: file texts, sentence records, tokens and phrase occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from phrasecast.functions.text import letters_outside_a_to_z
from phrasecast.operators.ngrams import corpus_occurrences, sentence_tokens as tokenize_sentences
from phrasecast.params import MAX_N
from phrasecast.sources import corpus, tables


def corpus_file_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's full text rebuilt from its stored lines, with its manifest path."""
    texts = corpus.file_texts(tables.corpus_lines(spark, tables_dir))
    paths = tables.corpus_files(spark, tables_dir).select("file_id", "path")
    return texts.join(paths, "file_id", "left").select("file_id", "path", "n_lines", "text")


def corpus_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentence records the model build reads, numbered within each file."""
    return corpus.sentences(tables.corpus_lines(spark, tables_dir))


def sentence_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence normalized and tokenized as the model build does it."""
    sents = corpus.sentences(tables.corpus_lines(spark, tables_dir))
    return tokenize_sentences(sents).select("file_id", "sentence_no", "normalized", "tokens")


def ngram_occurrences(spark: SparkSession, tables_dir: str, max_n: int = MAX_N) -> DataFrame:
    """Every phrase occurrence of 2..max_n tokens with its file, sentence and start."""
    return corpus_occurrences(tables.corpus_lines(spark, tables_dir), max_n)


def corpus_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: sentences, tokens and phrase occurrences the build uses, and
    letters lost because only a-z survive normalization.

    Computed from sentence pieces without assembling sentences: a sentence's
    tokens are the a-z runs of its pieces, plus an empty first token when its
    first character above U+0020 is not a-z, and a sentence without any run
    has the single token ''.  Its occurrence count follows from its token
    count L alone.
    """
    lines = tables.corpus_lines(spark, tables_dir)
    lost = (corpus.distinct_lines(lines)
            .groupBy("file_id")
            .agg(F.sum(letters_outside_a_to_z(F.lower("line"))).cast("bigint").alias("letters_lost")))
    pieces = corpus.sentence_pieces(lines).withColumn("lp", F.lower("piece"))
    pieces = (pieces.withColumn("runs", F.size(F.regexp_extract_all("lp", F.lit("[a-z]+"), F.lit(0))))
              .withColumn("first", F.regexp_extract("lp", r"^[\x00-\x20]*([^\x00-\x20])", 1)))
    per_sentence = (pieces.groupBy("file_id", "sentence_no")
                    .agg(F.sum("runs").alias("runs"),
                         F.min_by("first", F.when(F.col("first") != "", F.col("line_no"))).alias("c"),
                         F.count(F.lit(1)).alias("parts"), F.max("final").alias("final"),
                         F.sum(F.length("piece")).alias("chars")))
    # The empty piece after a file's final '.' is not a sentence.
    per_sentence = per_sentence.where(~(F.col("final") & (F.col("parts") == 1) & (F.col("chars") == 0)))
    lead = (F.col("c").isNotNull() & (F.col("c") != "") & ~F.col("c").rlike("^[a-z]$")).cast("int")
    size = F.when(F.col("runs") == 0, F.lit(1)).otherwise(F.col("runs") + lead)
    occ = F.lit(0)
    for n in range(2, MAX_N + 1):
        occ = occ + F.greatest(size - F.lit(n - 1), F.lit(0))
    per_file = (per_sentence.groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("sentences"),
                     F.sum("runs").cast("bigint").alias("tokens"),
                     F.sum(occ).cast("bigint").alias("occurrences")))
    return (lost.join(per_file, "file_id", "left")
            .select("file_id",
                    F.coalesce("sentences", F.lit(0)).cast("bigint").alias("sentences"),
                    F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
                    F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
                    "letters_lost"))
