"""URL filter: rules by host and path first, then templates learned from them.

Each host's paths form a tree.  A segment that takes many values at one place (an
article number, say) becomes a wildcard.  Each template has the share of its
pages that are labelled bad.  A branch whose share doesn't differ from that of its
siblings together, by a two-sided test, is merged with them.  A template is
rejected if its share, smoothed towards that of all pages, reaches a limit.

Shares are those of labelled pages only.  Without a table of labels, pages that a
rule blocks count as bad and all others as good.  A null URL, or one without ``://``, has an empty
host and path.  Repeated rows are judged one by one.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from phrasecast.llm.frames import column

#: Longest rule that fits wins; a rule holds for all subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Segments that are told apart; what is deeper is one last segment.
DEPTH = 4
#: A place with so many values, and one for so many pages, is a wildcard.
MANY_VALUES = 8
PAGES_PER_VALUE = 20
#: Standard errors by which a branch must differ from its siblings.
DIFFERENT = 3.0
#: Pages that the prior share counts as, and the share that rejects.
PRIOR_PAGES = 20
BAD_SHARE = 0.8


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def templates(urls: DataFrame) -> DataFrame:
    """``urls`` (host, path, ...) with ``parent`` and ``template``: the path with
    wildcards, without and with its last segment."""
    parts = F.filter(F.split("path", "/"), lambda x: x != "")
    urls = urls.withColumn("parts", F.when(F.size(parts) > DEPTH, F.concat(
        F.slice(parts, 1, DEPTH - 1), F.array(F.array_join(F.slice(parts, DEPTH, F.size(parts)), "/")))).otherwise(parts))
    urls = urls.withColumn("parent", F.lit("")).withColumn("template", F.lit(""))
    for k in range(DEPTH):
        part = F.get("parts", F.lit(k))
        values = (urls.where(part.isNotNull()).groupBy("host", "template", part.alias("part")).agg(F.count("*").alias("n"))
                  .groupBy("host", "template").agg(F.count("*").alias("values"), F.sum("n").alias("n")))
        wild = values.where((F.col("values") >= MANY_VALUES) & (F.col("values") * PAGES_PER_VALUE >= F.col("n"))) \
            .select("host", "template", F.lit(True).alias("wild"))
        urls = urls.join(wild, ["host", "template"], "left")
        step = F.concat("template", F.lit("/"), F.when(F.col("wild"), "*").otherwise(part))
        urls = urls.withColumns({"parent": F.when(part.isNull(), F.col("parent")).otherwise(F.col("template")),
                                 "template": F.when(part.isNull(), F.col("template")).otherwise(step)}).drop("wild")
    return urls.drop("parts")


def rejected(labelled: DataFrame) -> DataFrame:
    """Templates to reject, from ``host``, ``parent``, ``template`` and ``bad``."""
    nodes = labelled.groupBy("host", "parent", "template").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    siblings = nodes.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    every = siblings.agg(F.sum("all_bad") / F.sum("all_n")).withColumnRenamed("(sum(all_bad) / sum(all_n))", "prior")
    share, together = F.col("bad") / F.col("n"), F.col("all_bad") / F.col("all_n")
    error = F.sqrt(F.greatest(together * (1 - together), F.lit(1e-4)) / F.col("n"))
    merged = F.abs(share - together) < DIFFERENT * error
    bad, n = F.when(merged, F.col("all_bad")).otherwise(F.col("bad")), F.when(merged, F.col("all_n")).otherwise(F.col("n"))
    smoothed = (bad + PRIOR_PAGES * F.col("prior")) / (n + PRIOR_PAGES)
    # One row of totals, so the join adds a column.
    return (nodes.join(siblings, ["host", "parent"]).join(F.broadcast(every.toDF("prior")))
            .where(smoothed >= BAD_SHARE).select("host", "template", F.lit(True).alias("rejected")))


def judge(pages: DataFrame, url: str = "url", rules: dict[str, str] = RULES, labels: DataFrame | None = None,
          key: str = "page_id") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``template``.

    ``labels`` has the ``key`` of labelled pages and whether they are ``bad``; a
    page with several labels is bad if one of them says so."""
    added = ["host", "path", "rule", "verdict", "template"]
    find = lambda k: F.coalesce(F.regexp_extract(column(url), r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    rows = pages.select(F.struct(*map(column, pages.columns)).alias("row"),
                        F.translate(find(1), ascii_uppercase, ascii_lowercase).alias("host"), find(2).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    rows = templates(rows.withColumn("says", verdict))
    place = ["host", "parent", "template"]
    if labels is None:
        labelled = rows.select(*place, F.coalesce(F.col("says") == "block", F.lit(False)).alias("bad"))
    else:
        known = labels.where("bad is not null").groupBy(F.col(key).alias("labelled")).agg(F.max("bad").alias("bad"))
        labelled = rows.select(*place, F.col("row").getField(key).alias("labelled")).join(known, "labelled").drop("labelled")
    bad = rejected(labelled)
    out = rows.join(bad, ["host", "template"], "left").withColumn(
        "verdict", F.coalesce("says", F.when(F.col("rejected"), "block").otherwise("allow")))
    return out.select(*[F.col("row").getField(c).alias(c) for c in pages.columns if c not in added], *added)


def page_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the folder's pages: those of the document whose id is the number
    in the URL's path.  Poor or toxic ones are bad."""
    pages, labels = (spark.read.parquet(f"{folder.rstrip('/')}/{x}.parquet") for x in ("pages", "labels"))
    number = F.regexp_extract("url", r"://[^/?#]*/(?:[^?#]*/)?([0-9]{1,18})(?:[.][a-z]+)?/?(?:[?#]|$)", 1)
    return (pages.where(number != "").select("page_id", number.cast("long").alias("doc_id"))
            .join(labels, "doc_id").select("page_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page of the folder's table."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url")
    return judge(pages, labels=page_labels(spark, folder)).drop("url")
