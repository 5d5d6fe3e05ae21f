"""Model build jobs: corpus -> phrase counts -> next-word model, and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from phrasecast.functions.text import word_count
from phrasecast.functions.time import utc_timestamp
from phrasecast.operators.model import (
    MODEL_COLUMNS, count_histogram, filter_min_count, model_from_counts, rank_candidates,
    rank_candidates_exact, split_context, top_k_per_context)
from phrasecast.operators.ngrams import (
    corpus_counts_of_lines, corpus_occurrences, corpus_phrase_counts, corpus_windows, count_windows,
    file_chars)
from phrasecast.params import MAX_N, MIN_COUNT, TOP_K, ModelParams
from phrasecast.sources import corpus, counts as count_files, tables
from phrasecast.sources.store import TableStore, new_version_name


def build_model(sentences: DataFrame, params: ModelParams = ModelParams(), chars: int = 0) -> DataFrame:
    """Sentence rows (column ``sentence``) to model rows, as one lazy plan.  ``chars``, the
    length of all text, lets a large corpus be counted in memory."""
    counts = corpus_phrase_counts(sentences, params.max_n, params.drop_leading_blank, chars)
    return model_from_counts(counts, params.min_count, params.top_k)


def corpus_counts(spark: SparkSession, tables_dir: str, drop_leading_blank: bool = False,
                  max_n: int = MAX_N) -> DataFrame:
    """Phrase counts of the stored corpus lines."""
    return corpus_counts_of_lines(tables.corpus_lines(spark, tables_dir), max_n, drop_leading_blank)


def count_corpus_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First build job: total count of every 2..5-word phrase, stored as
    ``phrase<TAB>count`` text in a new folder and read back from it."""
    store = TableStore(spark)
    target = f"{store.path('ngram_counts')}/{new_version_name()}"
    count_files.write_counts(corpus_counts(spark, tables_dir), target)
    return count_files.read_counts(spark, target)


def build_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole build: corpus lines to the published model table."""
    model = model_from_counts(corpus_counts(spark, tables_dir))
    return TableStore(spark).publish(model, "ngram_model", sort_within=["starting_phrase"])


def build_model_textbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build without the empty leading token: every opening phrase counts once."""
    return model_from_counts(corpus_counts(spark, tables_dir, drop_leading_blank=True))


def corpus_candidates(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Next-word candidates of the corpus: phrases with count >= min_count, split."""
    return split_context(filter_min_count(corpus_counts(spark, tables_dir), min_count))


def ranked_next_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate with its rank in its context and whether the top-10 cut keeps it."""
    ranked = rank_candidates_exact(corpus_candidates(spark, tables_dir))
    return (ranked.withColumn("kept", F.col("rank") <= F.lit(TOP_K))
            .select("starting_phrase", "following_word", "count", "rank", "kept"))


def context_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per context: next words above the threshold and the share the cut keeps."""
    cands = corpus_candidates(spark, tables_dir)
    totals = (cands.groupBy("starting_phrase")
              .agg(F.count(F.lit(1)).alias("candidates"), F.sum("count").cast("bigint").alias("total")))
    kept = (top_k_per_context(cands, TOP_K).groupBy("starting_phrase")
            .agg(F.sum("count").cast("bigint").alias("kept_total")))
    return (totals.join(kept, "starting_phrase")
            .select("starting_phrase", "candidates",
                    F.least(F.col("candidates"), F.lit(TOP_K)).cast("bigint").alias("kept"),
                    "total", "kept_total"))


def tie_at_cut_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contexts whose 10th and 11th candidates have equal counts.

    Only the top 11 per context are ranked; how many candidates share the cut
    count, and how many rank above it, come from the per-count histogram."""
    cands = corpus_candidates(spark, tables_dir)
    top = rank_candidates(top_k_per_context(cands, TOP_K + 1))
    cut = (top.where(F.col("rank").isin(TOP_K, TOP_K + 1))
           .groupBy("starting_phrase")
           .agg(F.max(F.when(F.col("rank") == TOP_K, F.col("count"))).alias("c10"),
                F.max(F.when(F.col("rank") == TOP_K + 1, F.col("count"))).alias("c11"))
           .where(F.col("c10") == F.col("c11"))
           .select("starting_phrase", F.col("c10").alias("count")))
    hist = count_histogram(cands)
    return (cut.join(hist, ["starting_phrase", "count"])
            .select("starting_phrase", F.col("count").cast("bigint").alias("cut_count"),
                    F.col("same").cast("bigint").alias("tied"),
                    (F.lit(TOP_K) - F.col("higher")).cast("bigint").alias("tied_kept")))


def ngram_counts_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct phrases, occurrences and frequent phrases per phrase length."""
    c = corpus_counts(spark, tables_dir)
    return (c.groupBy(word_count("phrase").cast("bigint").alias("words"))
            .agg(F.count(F.lit(1)).alias("distinct_phrases"),
                 F.sum("count").cast("bigint").alias("occurrences"),
                 F.sum(F.when(F.col("count") >= MIN_COUNT, 1).otherwise(0)).cast("bigint")
                 .alias("frequent_phrases")))


def model_size_by_threshold(spark: SparkSession, tables_dir: str,
                            thresholds: range = range(2, 11)) -> DataFrame:
    """Model rows, contexts and mass for each minimum count, from one ranking.

    Raising the threshold only removes candidates, and removing candidates
    below count m never reorders the rest, so the model at threshold m is the
    candidates with count >= m ranked among themselves.  Each candidate is
    paired with the thresholds it passes, then ranked within (m, context).
    """
    lo = min(thresholds)
    cands = split_context(filter_min_count(corpus_counts(spark, tables_dir), lo))
    ms = F.array(*[F.lit(m) for m in thresholds])
    per_m = cands.withColumn("min_count", F.explode(F.filter(ms, lambda m: F.col("count") >= m)))
    model = top_k_per_context(per_m, TOP_K, partition=["min_count", "starting_phrase"])
    sizes = (model.groupBy("min_count")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.countDistinct("starting_phrase").alias("contexts"),
                  F.sum("count").cast("bigint").alias("total")))
    grid = cands.sparkSession.createDataFrame([(m,) for m in thresholds], "min_count int")
    return (grid.join(sizes, "min_count", "left")
            .select(F.col("min_count").cast("bigint"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("contexts", F.lit(0)).cast("bigint").alias("contexts"),
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total")))


def leading_blank_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose count differs between the default and the textbook build."""
    return blank_token_impact(tables.corpus_lines(spark, tables_dir))


def blank_token_impact(lines: DataFrame) -> DataFrame:
    """Pairs of the model (a) that differ in the one without empty first tokens (b).

    The phrases of b are those of a that do not begin at an empty token, so one count
    of the corpus serves both."""
    longest, chars = file_chars(lines)
    windows = corpus_windows(lines, longest=longest).withColumn("at_blank", F.element_at("words", 1) == "")
    counts = filter_min_count(count_windows(windows, chars=chars, also="at_blank"))
    builds = F.array(F.struct(F.lit("a").alias("build"), F.col("count")),
                     F.struct(F.lit("b").alias("build"), (F.col("count") - F.col("at_blank")).alias("count")))
    cands = split_context(filter_min_count(counts.select("phrase", F.inline(builds))))
    count_in = lambda build: F.max(F.when(F.col("build") == build, F.col("count"))).alias(f"count_{build}")
    both = (top_k_per_context(cands, TOP_K, partition=["build", "starting_phrase"])
            .groupBy("starting_phrase", "following_word").agg(count_in("a"), count_in("b")))
    status = (F.when(F.col("count_b").isNull(), F.lit("only_a"))
              .when(F.col("count_a").isNull(), F.lit("only_b"))
              .otherwise(F.lit("changed")))
    return (both.where(~F.col("count_a").eqNullSafe(F.col("count_b")))
            .select("starting_phrase", "following_word", "count_a", "count_b", status.alias("status")))


def build_model_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model per corpus source ('unknown' for files without one)."""
    lines = tables.corpus_lines(spark, tables_dir)
    files = tables.corpus_files(spark, tables_dir).select("file_id", "source")
    src = F.coalesce(F.col("source"), F.lit("unknown"))
    longest, chars = file_chars(lines)
    windows = corpus_windows(lines, MAX_N, files=files, longest=longest).withColumn("source", src)
    counts = count_windows(windows, by=("source",), chars=chars)
    cands = split_context(filter_min_count(counts, MIN_COUNT))
    model = top_k_per_context(cands, TOP_K, partition=["source", "starting_phrase"])
    return model.select("source", *MODEL_COLUMNS)


def model_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored model table against a fresh build, pair by pair."""
    built = model_from_counts(corpus_counts(spark, tables_dir)).withColumnRenamed("count", "built_count")
    stored = (tables.ngram_model(spark, tables_dir)
              .groupBy("starting_phrase", "following_word")
              .agg(F.count(F.lit(1)).alias("stored_rows"), F.max("count").alias("stored_count")))
    both = stored.join(built, ["starting_phrase", "following_word"], "full")
    status = (F.when(F.col("stored_count").isNull(), F.lit("only_built"))
              .when(F.col("built_count").isNull(), F.lit("only_stored"))
              .when(F.col("stored_count") == F.col("built_count"), F.lit("same"))
              .otherwise(F.lit("changed")))
    return both.select("starting_phrase", "following_word",
                       F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
                       "stored_count", "built_count", status.alias("status"))


# Held-out split of the hit-rate evaluation: files whose id leaves this
# remainder modulo HOLDOUT_MODULUS are test files, all others train.
HOLDOUT_MODULUS = 10
HOLDOUT_REMAINDER = 0


def next_word_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality: how often a test phrase's last word is among the
    kept next words of its context in a model built from training files."""
    from phrasecast.operators.ngrams import count_ngrams
    lines = tables.corpus_lines(spark, tables_dir)
    is_test = (F.col("file_id") % HOLDOUT_MODULUS) == HOLDOUT_REMAINDER
    model = model_from_counts(corpus_counts_of_lines(lines.where(~is_test)))
    test = count_ngrams(corpus_occurrences(lines.where(is_test)).select("phrase"))
    test = test.withColumn("words", word_count("phrase")).where(F.col("words") >= 2)
    pairs = split_context(test.select("words", "phrase", "count"))
    hits = pairs.join(model.select("starting_phrase", "following_word", F.lit(1).alias("hit")),
                      ["starting_phrase", "following_word"], "left")
    found = (hits.groupBy(F.col("words").cast("bigint").alias("words"))
             .agg(F.sum("count").cast("bigint").alias("occurrences"),
                  F.sum(F.when(F.col("hit") == 1, F.col("count")).otherwise(0)).cast("bigint").alias("hits")))
    # Every length has a row, also without test phrases.
    return (spark.range(2, 6).withColumnRenamed("id", "words").join(found, "words", "left")
            .fillna(0, ["occurrences", "hits"])
            .withColumn("hit_rate", F.when(F.col("occurrences") > 0,
                                           F.col("hits") / F.col("occurrences"))))


# Fraction of sentences the sampled preview build keeps, and its random seed.
SAMPLE_FRACTION = 0.25
SAMPLE_SEED = 17


def sampled_model(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION,
                  seed: int = SAMPLE_SEED) -> DataFrame:
    """Preview model from a random sample of sentences: the threshold and the
    top-k cut apply to sampled counts, which are then scaled up by 1/fraction."""
    sents = corpus.sentences(tables.corpus_lines(spark, tables_dir))
    # A sentence is kept by a hash of its key and the seed, so the sample does
    # not depend on row order and a recomputed task keeps the same sentences.
    bucket = F.pmod(F.xxhash64("file_id", "sentence_no", F.lit(seed)), F.lit(1 << 30))
    sample = sents.where(bucket < F.lit(int(fraction * (1 << 30))))
    counts = corpus_phrase_counts(sample)
    return model_from_counts(counts).withColumn(
        "count", F.round(F.col("count") / F.lit(fraction)).cast("bigint"))


# Upload time that splits the manifest into the stored base and one refresh.
REFRESH_CUTOFF = "2026-03-16 00:00:00"


def incremental_count_refresh(spark: SparkSession, tables_dir: str,
                              cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Running phrase totals: count the files added before ``cutoff``, store
    the totals, then add the counts of files not yet counted.

    The totals and the list of counted files are stored together in one
    version, so a rerun finds those files counted and adds nothing twice.
    Lines of files missing from the manifest belong to the refresh.
    """
    import hashlib
    key = hashlib.sha1(tables_dir.encode()).hexdigest()[:16]
    store = TableStore(spark)
    lines = tables.corpus_lines(spark, tables_dir)
    files = tables.corpus_files(spark, tables_dir)
    base_ids = files.where(F.col("added_at") < utc_timestamp(cutoff)).select("file_id")
    all_ids = lines.select("file_id").distinct()
    for batch in (base_ids, all_ids):
        _add_files(spark, store, f"running_counts_{key}", lines, batch)
    return store.read(f"running_counts_{key}").where(F.col("phrase").isNotNull()).select("phrase", "count")


def _add_files(spark: SparkSession, store: TableStore, name: str, lines: DataFrame,
               file_ids: DataFrame) -> None:
    """Count the lines of files in ``file_ids`` not yet counted and publish
    new totals; counted file ids are rows with a NULL phrase."""
    previous = store.latest(name)
    if previous is None:
        totals = spark.createDataFrame([], "phrase string, count bigint, file_id bigint")
    else:
        totals = spark.read.parquet(previous)
    counted = totals.where(F.col("phrase").isNull()).select("file_id")
    # Stored, the list has a known size: where it is small, the lines are not shuffled to meet it.
    todo = store.publish(file_ids.distinct().join(counted, "file_id", "left_anti"), f"{name}_files")
    new_lines = lines.join(todo, "file_id", "left_semi")
    if previous is not None and new_lines.isEmpty():
        return
    summed = corpus_counts_of_lines(new_lines, totals=None if previous is None else totals.where("phrase is not null"))
    marks = (counted.unionByName(todo)
             .select(F.lit(None).cast("string").alias("phrase"), F.lit(None).cast("bigint").alias("count"),
                     "file_id"))
    # Sorted phrases take less room, here and when they are shuffled for the next files.
    store.write(summed.withColumn("file_id", F.lit(None).cast("bigint")).unionByName(marks), name,
                sort_within=["phrase"])


def model_size_by_top_k(spark: SparkSession, tables_dir: str, top_ks: range = range(1, 21)) -> DataFrame:
    """Model rows, contexts and count mass for each top_k, at the default
    threshold, to choose top_k.  The model at top_k = k is the candidates of
    rank <= k, so one ranking of the best max(top_ks) per context serves all."""
    cands = corpus_candidates(spark, tables_dir)
    top = rank_candidates(top_k_per_context(cands, max(top_ks)))
    ks = F.array(*[F.lit(k) for k in top_ks])
    per_k = top.withColumn("top_k", F.explode(F.filter(ks, lambda k: F.col("rank") <= k)))
    sizes = (per_k.groupBy("top_k")
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("starting_phrase").alias("contexts"),
                  F.sum("count").cast("bigint").alias("total")))
    grid = spark.createDataFrame([(k,) for k in top_ks], "top_k int")
    return (grid.join(sizes, "top_k", "left")
            .select(F.col("top_k").cast("bigint"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("contexts", F.lit(0)).cast("bigint").alias("contexts"),
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total")))


def build_model_from_text(spark: SparkSession, path: str, params: ModelParams = ModelParams(),
                          delimiter: str = ".") -> DataFrame:
    """Model from plain text files under ``path``: records end at
    ``delimiter`` and may span lines, never files."""
    return build_model(corpus.read_sentences(spark, path, delimiter), params)


def build_model_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model from a table of documents: each text is cut like one corpus file."""
    docs = spark.read.parquet(tables.table_path(tables_dir, "documents")).select("text")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return TableStore(spark).publish(build_model(corpus.split_sentences(docs), chars=chars), "ngram_model",
                                     sort_within=["starting_phrase"])


def replaced_files(files: DataFrame) -> DataFrame:
    """Ids of files whose path was uploaded again later (at equal times, under
    a greater id)."""
    newest = Window.partitionBy("path").orderBy(F.col("added_at").desc(), F.col("file_id").desc())
    return files.withColumn("place", F.row_number().over(newest)).where("place > 1").select("file_id")


def take_out_files(spark: SparkSession, store: TableStore, name: str, lines: DataFrame,
                   file_ids: DataFrame) -> DataFrame:
    """Subtract what the lines of ``file_ids`` contributed from the stored totals
    ``name``; returns the new totals.

    The files taken out are stored with the totals, as rows without a phrase, in
    one version: a rerun finds them there and subtracts nothing twice."""
    stored = store.read(name)
    gone = stored.where(F.col("phrase").isNull()).select("file_id")
    todo = file_ids.distinct().join(gone, "file_id", "left_anti")
    less = (corpus_counts_of_lines(lines.join(todo, "file_id", "left_semi"))
            .select("phrase", (-F.col("count")).alias("count")))
    totals = (stored.where(F.col("phrase").isNotNull()).select("phrase", "count").unionByName(less)
              .groupBy("phrase").agg(F.sum("count").cast("bigint").alias("count")).where("count <> 0"))
    marks = gone.unionByName(todo).withColumn("phrase", F.lit(None).cast("string"))
    after = store.publish(totals.unionByName(marks, allowMissingColumns=True), name)
    return after.where(F.col("phrase").isNotNull()).select("phrase", "count")


def reupload_count_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase totals without the replaced versions of files uploaded again; only
    those versions are counted anew."""
    store, name = TableStore(spark), f"phrase_totals/{new_version_name()}"
    store.write(corpus_counts(spark, tables_dir).withColumn("file_id", F.lit(None).cast("bigint")), name)
    return take_out_files(spark, store, name, tables.corpus_lines(spark, tables_dir),
                          replaced_files(tables.corpus_files(spark, tables_dir)))
