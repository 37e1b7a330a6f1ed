"""URL filtering: explicit host and path rules first, then a tree of path templates per host.

URLs that a rule decides serve as labelled examples for the rest. Within each host, path segments that
vary (numbers, and names too rare at their depth) become wildcards, which turns paths into templates.
Sibling branches whose blocked shares do not differ statistically are merged. A template is rejected
when its smoothed share of blocked examples, backed off to its parents, reaches a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprice.llm.corpus import read_corpus

#: (host and path, verdict); a rule holds for its host and every subdomain.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
MIN_SHARE = 0.02  # a segment with a smaller share of its host's URLs at that depth is a wildcard
MAX_DEPTH = 6  # deeper segments are joined to the last one
PRIOR_WEIGHT = 5.0  # examples that the parent's share counts for
UNJUDGED_WEIGHT = 0.1  # a URL that no rule decides counts as this much of an allowed example
REJECT_AT = 0.5
SAME_BELOW = 1.96  # siblings merge while the difference of their shares has a smaller z value


def split_url(url: str | Column) -> Column:
    """``struct<host, path>``: both empty for NULL and for text without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return F.struct(
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def match_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """Path segments with runs of digits replaced by ``#``; those beyond the depth limit are joined."""
    parts = F.filter(F.split(F.regexp_replace(path, r"[0-9]+", "#"), "/"), lambda s: s != "")
    deep = F.concat(F.slice(parts, 1, MAX_DEPTH - 1), F.array(F.array_join(F.slice(parts, MAX_DEPTH, 1 << 30), "/")))
    return F.when(F.size(parts) > MAX_DEPTH, deep).otherwise(parts)


def template_shares(urls: DataFrame) -> DataFrame:
    """Blocked share of every distinct shape of path.

    ``urls`` has ``host, shape`` (from ``_segments``), ``labelled`` and ``blocked`` (0 or 1). Returns
    ``host, shape, template, share``. Rows are counted by host and shape before anything else, so a
    host with many pages is a few rows, and each host keeps at most ``1 / MIN_SHARE`` names per depth.
    """
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("n"),
        (F.sum("labelled") + UNJUDGED_WEIGHT * F.sum(1 - F.col("labelled"))).alias("labelled"),
        F.sum("blocked").alias("blocked"),
    )
    segments = shapes.select("host", "n", F.posexplode("shape").alias("depth", "segment"))
    by_name = segments.groupBy("host", "depth", "segment").agg(F.sum("n").alias("n"))
    by_depth = segments.groupBy("host", "depth").agg(F.sum("n").alias("all"))
    kept = (
        by_name.join(by_depth, ["host", "depth"])
        .where(F.col("n") >= MIN_SHARE * F.col("all"))
        .groupBy("host")
        .agg(F.collect_set(F.concat_ws(":", "depth", "segment")).alias("names"))
    )
    wild = F.transform(
        "shape",
        lambda s, i: F.when(F.array_contains("names", F.concat_ws(":", i, s)), s).otherwise(F.lit("*")),
    )
    shaped = shapes.join(kept, "host", "left").select(
        "host", "shape", "labelled", "blocked", F.when(F.size("shape") > 0, wild).otherwise(F.col("shape")).alias("template")
    )
    templates = shaped.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    nodes = (
        templates.withColumn("level", F.explode(F.sequence(F.lit(0), F.size("template"))))
        .withColumn("node", F.slice("template", F.lit(1), F.col("level")))
        .groupBy("host", "level", "node")
        .agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    )
    # Siblings in order of their blocked share; a new group starts where the share really changes.
    siblings = Window.partitionBy("host", "level", F.slice("node", F.lit(1), F.greatest(F.col("level") - 1, F.lit(0))))
    ordered = siblings.orderBy(F.col("share").asc_nulls_first(), "node")
    examples, last_examples = F.col("labelled"), F.col("last_labelled")
    pooled = F.try_divide(F.col("blocked") + F.col("last_blocked"), examples + last_examples)
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), examples) + F.try_divide(F.lit(1.0), last_examples)))
    differs = F.col("share") - F.try_divide(F.col("last_blocked"), last_examples) > SAME_BELOW * error
    changes = (examples > 0) & ((F.coalesce(last_examples, F.lit(0)) == 0) | ((error > 0) & differs))
    merged = (
        nodes.withColumn("share", F.try_divide("blocked", "labelled"))
        .withColumn("last_labelled", F.lag("labelled").over(ordered))
        .withColumn("last_blocked", F.lag("blocked").over(ordered))
        .withColumn("branch", F.sum(F.coalesce(changes, F.lit(False)).cast("int")).over(ordered))
    )
    branch = Window.partitionBy("host", "level", F.slice("node", F.lit(1), F.greatest(F.col("level") - 1, F.lit(0))), "branch")
    counted = merged.select(
        "host", "level", "node", F.sum("labelled").over(branch).alias("labelled"), F.sum("blocked").over(branch).alias("blocked")
    )
    paths = templates.select("host", "template", F.explode(F.sequence(F.lit(0), F.size("template"))).alias("level"))
    line = (
        paths.withColumn("node", F.slice("template", F.lit(1), F.col("level")))
        .join(counted, ["host", "level", "node"])
        .groupBy("host", "template")
        .agg(F.array_sort(F.collect_list(F.struct("level", "labelled", "blocked"))).alias("line"))
    )
    smoothed = F.aggregate(
        "line",
        F.lit(0.0),
        lambda share, node: (node["blocked"] + PRIOR_WEIGHT * share) / (node["labelled"] + PRIOR_WEIGHT),
    )
    return shaped.select("host", "shape", "template").join(
        line.select("host", "template", smoothed.alias("share")), ["host", "template"]
    )


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Judge ``page_id, url`` rows; one result row for each.

    Returns ``page_id, host, path, rule, verdict, template, blocked_share``. NULL and unusable URLs have
    an empty host and path and form a host of their own. Hosts without any example are allowed.
    """
    parts = pages.select("page_id", split_url("url").alias("u")).select("page_id", "u.host", "u.path")
    found = match_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumn("found", found).withColumn("shape", _segments(F.col("path")))
    shares = template_shares(
        judged.select(
            "host",
            "shape",
            F.col("found").isNotNull().cast("long").alias("labelled"),
            F.coalesce((F.col("found.verdict") == "block").cast("long"), F.lit(0)).alias("blocked"),
        )
    )
    learned = F.when(F.col("share") >= REJECT_AT, "block").otherwise("allow")
    return judged.join(shares, ["host", "shape"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), learned).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        F.col("share").alias("blocked_share"),
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    return filter_urls(read_corpus(spark, data_dir, "pages"))
