"""Sentences to tokens, phrase occurrences and phrase counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from phrasecast.functions.text import normalize, normalize_textbook, tokens
from phrasecast.params import MAX_N


def normalize_text(df: DataFrame, text_col: str = "sentence", out: str = "normalized",
                   drop_leading_blank: bool = False) -> DataFrame:
    """Add the normalized sentence: lower case, stripped, a-z and spaces only."""
    fn = normalize_textbook if drop_leading_blank else normalize
    return df.withColumn(out, fn(text_col))


def tokenize(df: DataFrame, normalized_col: str = "normalized", out: str = "tokens") -> DataFrame:
    """Add the token array of a normalized sentence (a leading space gives '')."""
    return df.withColumn(out, tokens(normalized_col))


def sentence_tokens(sentences: DataFrame, text_col: str = "sentence",
                    drop_leading_blank: bool = False) -> DataFrame:
    """Normalize and tokenize sentence rows, keeping their other columns."""
    return tokenize(normalize_text(sentences, text_col, drop_leading_blank=drop_leading_blank))


def token_windows(df: DataFrame, max_n: int = MAX_N, tokens_col: str = "tokens",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token that another one follows: ``start`` and ``words``, the token
    with those behind it, ``max_n`` at most."""
    t = F.col("_tokens")
    base = df.select(*keep, F.col(tokens_col).alias("_tokens"))
    if max_n < 2:
        return base.where(F.lit(False)).select(*keep, F.lit(0).cast("bigint").alias("start"), t.alias("words"))
    return (base.select(*keep, "_tokens", F.posexplode_outer(t).alias("start", "_tok"))
            .where(F.col("start") + 2 <= F.size(t))
            .select(*keep, F.col("start").cast("bigint").alias("start"),
                    F.slice(t, F.col("start") + 1, F.lit(max_n)).alias("words")))


def window_phrases(windows: DataFrame) -> DataFrame:
    """The phrases of each of :func:`token_windows`, of two words and more: ``n`` and ``phrase``."""
    others = [c for c in windows.columns if c != "words"]
    return (windows.select(*others, "words", F.explode(F.sequence(F.lit(2), F.size("words"))).alias("n"))
            .select(*others, F.col("n").cast("bigint").alias("n"),
                    F.trim(F.array_join(F.slice("words", 1, F.col("n")), " ")).alias("phrase")))


def expand_ngrams(df: DataFrame, max_n: int = MAX_N, tokens_col: str = "tokens",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per phrase occurrence: ``start``, ``n`` and ``phrase``.

    From token ``start`` every run of n = 2..min(max_n, L - start) tokens is a
    phrase, joined by single spaces and trimmed (so an empty first token gives
    a shorter phrase, possibly a lone word).  Overlaps and repeats all count.
    """
    return window_phrases(token_windows(df, max_n, tokens_col, keep))


# Characters of text whose phrases one task counts: a few hundred thousand words give over a
# million phrases, which still fit a task's memory.
COUNTED_CHARS = 1 << 21


def count_windows(windows: DataFrame, by: tuple[str, ...] = (), totals: DataFrame | None = None,
                  chars: int = 0, also: str | None = None) -> DataFrame:
    """Total occurrences per phrase of :func:`token_windows` (and per ``by`` columns).

    All phrases of a window begin with its first words.  So only the longest one is
    shuffled, by its first two words, and is cut into the others where it arrives; equal
    phrases meet there without another shuffle.  A lone word, which only an empty first
    token gives, goes by itself.

    A column ``weight`` of the windows says what each occurrence counts for; without it,
    that is 1.  ``totals``, earlier counts per phrase, are added on the way: they share the
    shuffle of the windows.

    ``chars``, the length of all text, sets the number of tasks where the session's number of
    shuffle partitions is too small to count in memory.

    ``also`` names a true-or-false column of the windows.  Occurrences where it is true are
    also counted by themselves, in a column of that name.
    """
    from phrasecast.sources.corpus import shuffle_partitions
    longest, second = F.trim(F.array_join("words", " ")), F.element_at("words", 2)
    runs = (F.when(F.element_at("words", 1) != "", F.array(longest))
            .when(F.size("words") == 2, F.array(second)).otherwise(F.array(second, longest)))
    # A small number is enough to spread the first words, and takes little room.
    place = F.pmod(F.hash(F.substring_index("run", " ", 2)), F.lit(1 << 16)).cast("int")
    phrases = F.expr("transform(sequence(least(2, size(split(run, ' '))), size(split(run, ' '))), "
                     "n -> substring_index(run, ' ', n))")
    weight = [F.col("weight")] if "weight" in windows.columns else [] if totals is None else [F.lit(1).alias("weight")]
    flag = [also] if also else []
    rows = windows.select(*by, *weight, *flag, F.explode(runs).alias("run"))
    if totals is not None:
        rows = rows.withColumn("whole", F.lit(False)).unionByName(totals.select(
            *by, F.col("count").alias("weight"), F.col("phrase").alias("run"), F.lit(True).alias("whole")))
        phrases = F.when(F.col("whole"), F.array("run")).otherwise(phrases)
    total = F.sum("weight").cast("bigint") if weight else F.count(F.lit(1))
    tasks = max(shuffle_partitions(windows), -(-chars // COUNTED_CHARS))
    return (rows.withColumn("_place", place).repartition(tasks, "_place")
            .select(*by, *(["weight"] if weight else []), *flag, "_place", F.explode(phrases).alias("phrase"))
            .groupBy(*by, "_place", "phrase")
            .agg(total.alias("count"), *(F.count_if(c).alias(c) for c in flag)).drop("_place"))


def count_ngrams(phrases: DataFrame) -> DataFrame:
    """Total occurrences per phrase (partial aggregation before the shuffle)."""
    return phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("count"))


def corpus_phrase_counts(sentences: DataFrame, max_n: int = MAX_N,
                         drop_leading_blank: bool = False, chars: int = 0) -> DataFrame:
    """Sentence rows to ``(phrase, count)`` over the whole corpus of ``chars`` characters."""
    toks = sentence_tokens(sentences.select("sentence"), drop_leading_blank=drop_leading_blank)
    return count_windows(token_windows(toks, max_n), chars=chars)


# Characters of a multi-line sentence above which its phrases are formed from
# numbered tokens instead of one assembled string (one row, one task).
GIANT_SENTENCE_CHARS = 1 << 20


def corpus_occurrences(lines: DataFrame, max_n: int = MAX_N, drop_leading_blank: bool = False,
                       giant_chars: int = GIANT_SENTENCE_CHARS, files: DataFrame | None = None) -> DataFrame:
    """Phrase occurrences ``(file_id, sentence_no, start, n, phrase)`` of a
    corpus of lines."""
    return window_phrases(corpus_windows(lines, max_n, drop_leading_blank, giant_chars, files))


def file_chars(lines: DataFrame) -> tuple[int, int]:
    """Characters of the longest file and of all files, copies of lines included."""
    sizes = lines.groupBy("file_id").agg((F.sum(F.length("line")) + F.count(F.lit(1))).alias("chars"))
    longest, total = sizes.agg(F.max("chars"), F.sum("chars")).first()
    return longest or 0, total or 0


def corpus_windows(lines: DataFrame, max_n: int = MAX_N, drop_leading_blank: bool = False,
                   giant_chars: int = GIANT_SENTENCE_CHARS, files: DataFrame | None = None,
                   longest: int | None = None) -> DataFrame:
    """Token windows ``(file_id, sentence_no, start, words)`` of a corpus of
    lines (see :func:`windows_of_pieces`), whose ``longest`` file is measured if not given."""
    from phrasecast.sources.corpus import sentence_pieces
    # No sentence is longer than its file's text, so when no file (copies
    # included, an upper bound) exceeds the limit, no sentence is giant.
    maybe_giant = (file_chars(lines)[0] if longest is None else longest) > giant_chars
    return windows_of_pieces(sentence_pieces(lines), max_n, drop_leading_blank, giant_chars, maybe_giant, files)


def windows_of_pieces(pieces: DataFrame, max_n: int = MAX_N, drop_leading_blank: bool = False,
                      giant_chars: int = GIANT_SENTENCE_CHARS, maybe_giant: bool = True,
                      files: DataFrame | None = None) -> DataFrame:
    """Token windows of numbered sentence pieces, with the columns that
    ``files`` has by ``file_id``: they join the sentences, which are far fewer.

    Sentences up to ``giant_chars`` characters are assembled and expanded in
    place.  Longer multi-line sentences never become one row: see
    :func:`_giant_sentence_windows`.  Their set has at most total
    characters / giant_chars entries; it is counted first, broadcast when
    present, and left out of the plan when empty.
    """
    from phrasecast.sources.corpus import assemble, edge_pieces, inner_pieces
    keys = ["file_id", "sentence_no"]
    edges = edge_pieces(pieces)
    giant = (edges.groupBy(*keys).agg(F.sum(F.length("piece")).alias("_chars"))
             .where(F.col("_chars") > F.lit(giant_chars)).select(*keys))
    has_giant = max_n >= 2 and maybe_giant and not giant.isEmpty()
    if has_giant:
        giant = F.broadcast(giant)
        edges_small = edges.join(giant, keys, "left_anti")
    else:
        edges_small = edges
    assembled = inner_pieces(pieces).unionByName(assemble(edges_small))
    attach = lambda df: df if files is None else df.join(files, "file_id", "left")
    more = [] if files is None else [c for c in files.columns if c != "file_id"]
    normal = token_windows(sentence_tokens(attach(assembled), drop_leading_blank=drop_leading_blank), max_n,
                           keep=(*keys, *more))
    if not has_giant:
        return normal
    huge = _giant_sentence_windows(edges.join(giant, keys, "left_semi"), max_n, drop_leading_blank)
    return normal.unionByName(attach(huge))


def corpus_counts_of_lines(lines: DataFrame, max_n: int = MAX_N, drop_leading_blank: bool = False,
                           totals: DataFrame | None = None) -> DataFrame:
    """Corpus lines to ``(phrase, count)`` over the whole corpus, added to ``totals`` if given."""
    longest, chars = file_chars(lines)
    return count_windows(corpus_windows(lines, max_n, drop_leading_blank, longest=longest), totals=totals, chars=chars)


def _giant_sentence_windows(edges: DataFrame, max_n: int, drop_leading_blank: bool) -> DataFrame:
    """Token windows of sentences given as pieces, without assembling them.

    A sentence's tokens are the a-z runs of its lower-cased pieces in line
    order (newlines between pieces are token boundaries), preceded by an empty
    token when its first character above U+0020 is not a-z.  Tokens are
    numbered by a blocked running count per sentence; each token is sent to the
    (at most max_n) phrase starts it belongs to, so every group holds at most
    max_n tokens however long the sentence is.
    """
    from phrasecast.operators.ordering import running_total
    keys = ["file_id", "sentence_no"]
    low = edges.select(*keys, "line_no", F.lower("piece").alias("lp"))
    low = (low.withColumn("toks", F.regexp_extract_all(F.col("lp"), F.lit("[a-z]+"), F.lit(0)))
           .withColumn("k", F.size("toks").cast("bigint"))
           .withColumn("first", F.regexp_extract("lp", r"^[\x00-\x20]*([^\x00-\x20])", 1)))
    if drop_leading_blank:
        lead = low.select(*keys).distinct().withColumn("lead", F.lit(0))
    else:
        first = (low.groupBy(*keys)
                 .agg(F.min_by("first", F.when(F.col("first") != "", F.col("line_no"))).alias("c")))
        lead = first.withColumn("lead", F.when(F.col("c").isNotNull() & (F.col("c") != "")
                                               & ~F.col("c").rlike("^[a-z]$"), 1).otherwise(0)).drop("c")
    numbered = running_total(low, keys, "line_no", "k", "off").join(F.broadcast(lead), keys)
    toks = numbered.select(*keys, F.posexplode("toks").alias("i", "tok"),
                           (F.col("lead") + F.col("off")).alias("base"))
    toks = toks.select(*keys, (F.col("base") + F.col("i")).alias("pos"), "tok")
    blank = lead.where(F.col("lead") == 1).select(*keys, F.lit(0).cast("bigint").alias("pos"),
                                                  F.lit("").alias("tok"))
    toks = toks.unionByName(blank)
    anchored = (toks.select(*keys, "pos", "tok", F.explode(F.sequence(F.lit(0), F.lit(max_n - 1))).alias("d"))
                .withColumn("start", F.col("pos") - F.col("d")).where(F.col("start") >= 0))
    return (anchored.groupBy(*keys, "start")
            .agg(F.array_sort(F.collect_list(F.struct("d", "tok"))).alias("w"))
            .where(F.size("w") >= 2)
            .select(*keys, F.col("start").cast("bigint").alias("start"),
                    F.transform("w", lambda x: x["tok"]).alias("words")))
