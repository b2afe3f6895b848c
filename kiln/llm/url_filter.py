"""URL verdicts from host rules and learned path templates.

Listed rules decide first: the longest rule whose host covers the URL's host
and whose path starts the URL's path.  For the rest, URLs whose pages have
labels serve as examples, and so do those that rules decide.  For each host a tree of path templates is
grown: segments with digits, and segments among too many siblings, become
wildcards; sibling branches with enough examples and similar shares of blocked
ones are merged into one wildcard branch.  A template is rejected if the
smoothed share of blocked examples in it is high; the labelled pages of the
whole host set the share that a template with few examples starts from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import materialize, scratch_path

#: Depth to which paths are generalized; deeper segments share their ancestor's template.
DEPTH = 3
#: A host's level with more distinct branches than this is one wildcard.
MOST_BRANCHES = 64
#: Examples that a branch needs before it can be merged or rejected.
LEAST_EXAMPLES = 8
#: Standard errors by which the blocked shares of merged neighbours may differ.
SIMILAR = 2.0
#: Weight of the prior, and the prior share of blocked URLs.
PRIOR_WEIGHT, PRIOR = 4.0, 0.2
#: Smoothed share of blocked examples from which a template is rejected.
REJECT = 0.8


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(
        F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Name of the longest rule that fits, or null."""
    named = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.when(fits, rule.name).otherwise(named)
    return named


def _branches(paths: DataFrame, level: int) -> DataFrame:
    """Map each (host, node, segment) at a level to its branch of the template tree."""
    segment = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
    siblings = paths.groupBy("host", "node", segment.alias("segment")).agg(
        F.sum("examples").alias("n"), F.sum("blocked").alias("bad")
    )
    crowded = siblings.groupBy("host", "node").agg((F.count("*") > MOST_BRANCHES).alias("crowded"))
    siblings = siblings.join(crowded, ["host", "node"])
    few = siblings.where(~F.col("crowded"))
    known = few.where(F.col("n") >= LEAST_EXAMPLES).withColumn("share", F.col("bad") / F.col("n"))
    by_share = Window.partitionBy("host", "node").orderBy("share", "segment")
    pooled = (F.col("bad") + F.lag("bad").over(by_share)) / (F.col("n") + F.lag("n").over(by_share))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / F.lag("n").over(by_share)))
    apart = F.coalesce(F.col("share") - F.lag("share").over(by_share) > SIMILAR * error, F.lit(True))
    merged = known.withColumn("apart", apart.cast("int")).select(
        "host", "node", "segment", F.format_string("*%d", F.sum("apart").over(by_share)).alias("branch")
    )
    rest = few.where(F.col("n") < LEAST_EXAMPLES).select("host", "node", "segment", F.col("segment").alias("branch"))
    wild = siblings.where("crowded").select("host", "node", "segment", F.lit("*").alias("branch"))
    return merged.union(rest).union(wild)


def template_verdicts(paths: DataFrame) -> DataFrame:
    """Grow the template tree and judge its leaves.

    ``paths`` has one row per ``host`` and ``segments`` with the number of
    ``examples`` and of ``blocked`` ones, and how many of both come from page
    labels (``labelled``, ``unwanted``).  Returns ``host``, ``segments``,
    ``template`` and ``rejected``.
    """
    paths = paths.withColumn("node", F.lit(""))
    for level in range(DEPTH):
        segment = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
        below = F.when(F.col("segment") == "", F.col("node")).otherwise(F.concat("node", F.lit("/"), "branch"))
        grown = paths.withColumn("segment", segment).join(_branches(paths, level), ["host", "node", "segment"])
        grown = grown.withColumn("node", below).drop("segment", "branch")
        paths = materialize(grown, scratch_path(paths.sparkSession, "url-tree"))
    # Rules hold for their own paths only, so they say nothing about the host as a whole.
    hosts = paths.groupBy("host").agg(
        ((F.sum("unwanted") + PRIOR_WEIGHT * PRIOR) / (F.sum("labelled") + PRIOR_WEIGHT)).alias("prior")
    )
    purity = paths.groupBy("host", "node").agg(F.sum("blocked").alias("bad"), F.sum("examples").alias("n"))
    share = (F.col("bad") + PRIOR_WEIGHT * F.col("prior")) / (F.col("n") + PRIOR_WEIGHT)
    purity = purity.join(hosts, "host").select("host", "node", (share >= REJECT).alias("rejected"))
    return paths.join(purity, ["host", "node"]).select("host", "segments", F.col("node").alias("template"), "rejected")


def _segments(path: Column) -> Column:
    """The first segments of a path, with a wildcard for those that have digits."""
    pieces = F.filter(F.split(path, "/"), lambda x: x != "")
    return F.transform(F.slice(pieces, 1, DEPTH), lambda x: F.when(x.rlike("[0-9]"), "*").otherwise(x))


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (``page_id``, ``url``).

    ``labelled`` has the number of labelled pages (``examples``) of a ``url``
    and of ``unwanted`` ones among them.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits,
    else null), ``verdict`` (``block`` or ``allow``) and the learned
    ``template``.  A null URL or one without ``://`` has an empty host and path
    and is allowed; repeated rows are judged alike.
    """
    host, path = url_parts(F.col("url"))
    blocks = [rule.name for rule in rules if rule.verdict == "block"]
    urls = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
        .withColumn("blocked", F.coalesce(F.col("rule").isin(blocks), F.lit(False)))
        .withColumn("segments", _segments(F.col("path")))
    )
    paths = urls.groupBy("host", "segments").agg(
        F.count("rule").alias("examples"), F.sum(F.col("blocked").cast("long")).alias("blocked")
    )
    none = F.lit(0).cast("long")
    paths = paths.select("*", none.alias("labelled"), none.alias("unwanted"))
    if labelled is not None:
        more = labelled.select(
            host.alias("host"), _segments(path).alias("segments"), "examples", F.col("unwanted").alias("blocked")
        )
        paths = paths.union(more.select("*", F.col("examples").alias("labelled"), F.col("blocked").alias("unwanted")))
        sums = [F.sum(name).alias(name) for name in ("examples", "blocked", "labelled", "unwanted")]
        paths = paths.groupBy("host", "segments").agg(*sums)
    judged = template_verdicts(materialize(paths, scratch_path(pages.sparkSession, "url-paths")))
    bad = F.when(F.col("rule").isNotNull(), F.col("blocked")).otherwise(F.col("rejected"))
    return urls.join(judged, ["host", "segments"], "left").select(
        "page_id", "host", "path", "rule", F.when(bad, "block").otherwise("allow").alias("verdict"), "template"
    )
