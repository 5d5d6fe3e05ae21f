"""The corpus as lines of files: file texts and sentence records.

A file's text is its lines in ``line_no`` order joined by newlines; a repeated
``(file_id, line_no)`` row is a copy and counts once.  Sentences are the pieces
of a file's text between ``.`` characters (only ``.``), never crossing files;
the text after the last ``.`` is a sentence unless it is empty.

Sentences are cut without assembling whole files: each line is split at its
dots, every piece gets the number of its sentence from a running count of
dots (see :mod:`phrasecast.operators.ordering`), pieces strictly between two
dots of one line are whole sentences already, and only the pieces at line
boundaries are grouped by sentence and joined by newlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from phrasecast.operators.ordering import block_of, running_total


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no); equal keys always carry equal lines, so
    a hash-based distinct of the three columns removes exactly the copies."""
    return lines.select("file_id", "line_no", "line").distinct()


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def file_texts(lines: DataFrame) -> DataFrame:
    """One row per file: ``n_lines`` and the full ``text`` of its lines."""
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (distinct_lines(lines).groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("text")))


def _count_char(c: str, ch: str):
    return F.length(F.col(c)) - F.length(F.replace(F.col(c), F.lit(ch), F.lit("")))


def dot_count(line: str = "line"):
    return _count_char(line, ".")


def sentence_pieces(lines: DataFrame) -> DataFrame:
    """Each distinct line cut at its dots into pieces with their sentence number.

    Columns: file_id, line_no, dots, j (piece index in the line), piece,
    sentence_no, and ``final`` (the last piece of the file's last line).
    """
    # One shuffle, by file and block, serves both the removal of copies and the numbering.
    # Lines without a number have no place; said here, all parts of the plan share the shuffle.
    ls = (lines.select("file_id", "line_no", "line", block_of("line_no").alias("block"))
          .where("file_id is not null and block is not null")
          .repartition("file_id", "block").distinct().withColumn("dots", dot_count()))
    return cut_pieces(running_total(ls, "file_id", "line_no", "dots", "first_sentence", block="block",
                                    last="last_line_no"))


def cut_pieces(numbered: DataFrame, first: str = "first_sentence") -> DataFrame:
    """Lines with ``dots``, ``last_line_no`` and their first sentence number
    (column ``first``) cut into numbered pieces."""
    return (numbered
            .select("file_id", "line_no", "dots", "last_line_no", F.col(first).alias("_first"),
                    *[c for c in numbered.columns if c == "is_new"],
                    F.posexplode(F.split("line", r"\.", -1)).alias("j", "piece"))
            .withColumn("sentence_no", F.col("_first") + F.col("j"))
            .withColumn("final", (F.col("line_no") == F.col("last_line_no")) & (F.col("j") == F.col("dots")))
            .drop("_first", "last_line_no"))


def inner_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces strictly between two dots of one line: whole sentences already."""
    return (pieces.where((F.col("j") > 0) & (F.col("j") < F.col("dots")))
            .select("file_id", "sentence_no", F.col("piece").alias("sentence")))


def edge_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces at line boundaries, which may join pieces of other lines."""
    return pieces.where((F.col("j") == 0) | (F.col("j") == F.col("dots")))


def assemble(edges: DataFrame) -> DataFrame:
    """Group boundary pieces into sentences joined by newlines, in line order.

    The exchange before grouping gets an explicit partition count: phrase
    expansion multiplies rows after it, so sizing partitions by shuffle bytes
    (as adaptive coalescing does) would leave too few tasks.
    """
    return (edges.repartition(shuffle_partitions(edges), "file_id", "sentence_no")
            .groupBy("file_id", "sentence_no")
            .agg(F.array_sort(F.collect_list(F.struct("line_no", "piece"))).alias("parts"),
                 F.max("final").alias("final"))
            .select("file_id", "sentence_no",
                    F.array_join(F.transform("parts", lambda x: x["piece"]), "\n").alias("sentence"),
                    "final")
            .where(~(F.col("final") & (F.col("sentence") == "")))
            .drop("final"))


def sentences(lines: DataFrame) -> DataFrame:
    """Sentence records ``(file_id, sentence_no, sentence)`` of a corpus of lines.

    ``sentence_no`` counts from 0 in text order within each file.
    """
    pieces = sentence_pieces(lines)
    return inner_pieces(pieces).unionByName(assemble(edge_pieces(pieces)))


def split_sentences(docs: DataFrame, text_col: str = "text", delimiter: str = ".") -> DataFrame:
    """Cut a text column into sentence rows, keeping the other columns.

    Adds ``sentence_no`` and ``sentence``; an empty piece after a final
    delimiter is not a sentence, and NULL texts give no rows.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    others = [c for c in docs.columns if c != text_col]
    parts = F.split(F.col(text_col), pattern, -1)
    exploded = (docs.where(F.col(text_col).isNotNull())
                .select(*others, F.size(parts).alias("_n"),
                        F.posexplode(parts).alias("sentence_no", "sentence")))
    keep = ~((F.col("sentence_no") == F.col("_n") - 1) & (F.col("sentence") == "")
             & (F.col("_n") > 0))
    return (exploded.where(keep).drop("_n")
            .withColumn("sentence_no", F.col("sentence_no").cast("bigint")))


def read_sentences(spark: SparkSession, path: str, delimiter: str = ".") -> DataFrame:
    """Scan text files into one row per ``delimiter``-ended record (``sentence``).

    Records span newlines and never cross files.
    """
    return spark.read.text(path, lineSep=delimiter).withColumnRenamed("value", "sentence")
