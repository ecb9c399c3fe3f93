"""Page addresses judged by rules and by a tree of path templates.

Hand-written rules decide the addresses they fit and at the same time label them.  For the
rest, the paths of each host form a tree: segments that vary from page to page become
wildcards, branches whose labelled pages look alike are merged, and a template is rejected
when the smoothed share of blocked pages among its labelled ones is high.

Everything here is Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knitgraph.llm.common import cut

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Segments that vary by page, labelled segments that were merged and rare ones without labels.
# A path holds no question mark, so no segment has one of these names itself.
_VARIES, _MERGED, _RARE = "?page", "?merged", "?rare"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host, its subdomains and a beginning of the path."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """Host in lower case; empty for NULL or an address without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty for NULL or an address without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _segments(path: Column) -> Column:
    """All segments of a path; those that hold a digit or are very long vary by page."""
    def named(part: Column) -> Column:
        return F.when(part.rlike("[0-9]") | (F.length(part) > 40), _VARIES).otherwise(part)

    return F.transform(F.split(F.ltrim(path, F.lit("/")), "/"), named)


def template_purity(urls: DataFrame, min_pages: int = 20, similar_z: float = 2.0, prior_blocked: float = 0.2,
                    prior_pages: float = 5.0) -> DataFrame:
    """``host, segments, template, blocked_share`` of every path in ``urls``.

    ``urls`` holds ``host, segments`` and ``blocked`` (true, false, or NULL where unlabelled).
    Each host's tree grows level by level, down to the last segment.  A branch is divided while it
    holds both blocked pages and pages without a label: in any other, all pages are decided alike.
    Below each branch, labelled segments share a wildcard (``?merged``) if they are seen on fewer
    than ``min_pages`` pages or if their blocked share is within ``similar_z`` standard errors of
    the branch's; rare segments without labels share another (``?rare``), so that nothing is held
    against them.  Segments that vary by page (``?page``) are one segment, apart from both.  Shares
    are smoothed as if ``prior_pages`` more pages had been seen with a share of ``prior_blocked``.
    """
    def pooled(df: DataFrame, *by: str) -> DataFrame:
        return df.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "bad")],
                                   F.max(F.size("segments")).alias("depth"))

    tree = cut(urls.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("pages"), F.count("blocked").alias("labelled"),
        F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("bad")).withColumn("template", F.col("host")))
    level = 0
    while True:
        mixed = (F.col("bad") > 0) & (F.col("labelled") < F.col("pages")) & (F.col("depth") > level)
        branches = cut(pooled(tree, "template").where(mixed).select("template", (F.col("bad") / F.col("labelled")).alias("share")))
        if branches.isEmpty():
            break
        segment = F.coalesce(F.get("segments", F.lit(level)), F.lit("")).alias("segment")
        child = pooled(tree.select("*", segment), "template", "segment").join(branches, "template")
        error = F.sqrt(F.col("labelled") * F.col("share") * (1 - F.col("share")) + 0.25)
        alike = F.abs(F.col("bad") - F.col("labelled") * F.col("share")) <= similar_z * error
        rare, labelled = F.col("pages") < min_pages, F.col("labelled") > 0
        kept = F.when(labelled & (alike | rare), _MERGED).when(rare, _RARE).otherwise(F.col("segment"))
        longer = child.select("template", "segment", F.concat_ws("/", "template", kept).alias("longer"))
        tree = cut(tree.select("*", segment).join(longer, ["template", "segment"], "left")
                   .withColumn("template", F.coalesce("longer", "template")).drop("segment", "longer"))
        level += 1
    share = (F.col("bad") + prior_pages * prior_blocked) / (F.col("labelled") + prior_pages)
    templates = pooled(tree, "template").select("template", share.alias("blocked_share"))
    return tree.select("host", "segments", "template").join(templates, "template")


def judge_urls(pages: DataFrame, rules: list[UrlRule], reject_at: float = 0.8, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict, template, blocked_share`` for every page.

    The longest rule that fits decides; without one the page's template does, and a
    template without labelled pages is allowed.  Empty addresses have empty parts.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    rows = rows.select("*", rule.alias("rule"), verdict.alias("ruled"))
    keyed = rows.withColumn("segments", _segments(F.col("path")))
    purity = template_purity(keyed.select("host", "segments", (F.col("ruled") == "block").alias("blocked")))
    own = F.when(F.col("blocked_share") >= reject_at, "block").otherwise("allow")
    return keyed.join(purity, ["host", "segments"]).select(
        id_col, "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), "template", "blocked_share")
