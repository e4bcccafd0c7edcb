"""URL filter by rules and by the record of a site's path templates.

The paths of every host form a tree. Segments below one branch are merged into
a wildcard, except those whose labelled pages stand out from their siblings'. A
template is rejected when the share of bad pages among its labelled ones,
smoothed by the branches above it, is high. Explicit rules come first. All steps
are DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.common import read_corpus
from tracelens.session import materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains, and paths that start with `path`."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the
    end, with A-Z lower-cased; empty for a null url or one without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        inside = (host == rule.host) | host.endswith("." + rule.host)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(inside & path.startswith(rule.path), value).otherwise(found)
    return found


def path_templates(paths: DataFrame, apart: float) -> DataFrame:
    """`paths` (host, segments, labelled, bad) with the column `template`: the
    segments that stand out below their branch, and wildcards for the others.

    A segment stands out if it has five labelled paths and its bad ones differ
    by more than `apart` standard errors from the share in the whole branch.
    The tree grows by a level at a time, and only where labels are mixed: no
    segment can stand out elsewhere, so the rest of such a path is `*`, or `**`
    for several segments, however long it is.
    """
    current, level, done = materialize(paths.withColumn("template", F.lit("")), "url-level"), 0, []
    while True:
        branches = current.groupBy("host", "template").agg(F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
        mixed = materialize(branches.filter("all_labelled >= 5 AND all_bad > 0 AND all_bad < all_labelled"), "url-mixed")
        left = F.size("segments") - level
        rest = F.when(left > 1, "/**").when(left == 1, "/*").otherwise("")
        ended = current.join(mixed, ["host", "template"], "left").filter((left <= 0) | F.col("all_bad").isNull())
        done.append(ended.withColumn("template", F.concat("template", rest)).select(current.columns))
        growing = current.filter(left > 0).join(mixed, ["host", "template"])
        if growing.isEmpty():
            break
        level += 1
        growing = growing.withColumn("segment", F.element_at("segments", F.lit(level)))
        sums = [F.sum(c).alias(c) for c in ("labelled", "bad")]
        children = growing.groupBy("host", "template", "segment", "all_labelled", "all_bad").agg(*sums)
        share = F.col("all_bad") / F.col("all_labelled")
        error = F.sqrt(F.col("labelled") * share * (1 - share))
        stands_out = (F.col("labelled") >= 5) & (F.abs(F.col("bad") - F.col("labelled") * share) > apart * error)
        own = materialize(children.filter(stands_out).select("host", "template", "segment", F.col("segment").alias("name")), "url-branches")
        grown = F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))
        joined = growing.join(own, ["host", "template", "segment"], "left").withColumn("template", grown)
        current = materialize(joined.select(*current.columns), "url-level")
    return reduce(DataFrame.unionByName, done)


def template_purity(paths: DataFrame, prior_rows: float) -> DataFrame:
    """(host, template, bad_share) from the labelled pages of each template.

    From the host down to the template, the share of bad pages below each
    branch is smoothed towards that of the branch above it by `prior_rows`
    made-up pages, and the host's towards the share over all hosts.
    """
    own = paths.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    own = materialize(own, "url-templates")
    total = own.agg(F.sum("labelled"), F.sum("bad")).first()
    prior = (total[1] or 0) / total[0] if total[0] else 0.0
    names = F.split("template", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(names)), lambda n: F.struct(n.alias("level"), F.array_join(F.slice(names, 1, n), "/").alias("branch")))
    lines = materialize(own.select("*", F.inline(above)), "url-lines-above")
    sums = lines.groupBy("host", "branch").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("k"))
    steps = F.array_sort(F.collect_list(F.struct("level", "n", "k")))
    share = F.aggregate(steps, F.lit(float(prior)), lambda s, x: (x["k"] + prior_rows * s) / (x["n"] + prior_rows))
    return lines.join(materialize(sums, "url-sums"), ["host", "branch"]).groupBy("host", "template").agg(share.alias("bad_share"))


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url_col: str = "url",
    apart: float = 2.0, prior_rows: float = 5.0, limit: float = 0.5,
) -> DataFrame:
    """One row per row of `pages`: `id_col`, `host`, `path`, `rule` (the longest
    rule that fits, or null), `verdict` (`allow` or `block`), `template` and
    `bad_share`.

    `labels` has columns `url` and `bad` (boolean) for some pages. Each path
    counts once, however many pages or labels it has, so repeated rows change no
    template; its labels are averaged. The verdict
    is the rule's, else `block` if the template's smoothed share of bad pages
    is at least `limit`. A null url, or one without `://`, has an empty host
    and path and is judged like any other. Repeated rows stay; labels with a
    null column count for nothing; other columns are ignored.
    """

    def parsed(rows: DataFrame, *kept: Column) -> DataFrame:
        split = F.filter(F.split("path", "/"), lambda s: s != "")
        return rows.select(*kept, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")).withColumn("segments", split)

    seen = materialize(parsed(pages, F.col(id_col).alias("id")), "url-pages")
    known = parsed(labels.dropna(subset=["url", "bad"]).withColumnRenamed("url", url_col), F.col("bad").cast("long").alias("bad"))
    marked = known.groupBy("host", "segments").agg(F.lit(1).alias("labelled"), F.avg("bad").alias("bad"))
    paths = seen.select("host", "segments").distinct().join(marked, ["host", "segments"], "full").fillna(0, ["labelled", "bad"])
    templates = materialize(path_templates(paths, apart), "url-paths")
    purity = materialize(template_purity(templates, prior_rows), "url-purity")
    judged = materialize(templates.select("host", "segments", "template").join(purity, ["host", "template"]), "url-judged")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(F.col("fits.verdict"), F.when(F.col("bad_share") >= limit, F.lit("block")).otherwise(F.lit("allow")))
    return seen.join(judged, ["host", "segments"], "left").withColumn("fits", rule).select(
        F.col("id").alias(id_col), "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"), "template", "bad_share"
    )


def labels_from_documents(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, bad) for pages whose longest paragraph is the longest line of a
    labelled document; bad documents have quality 0 or are toxic."""

    def longest(parts: Column) -> Column:
        top = F.array_max(F.transform(parts, lambda p: F.struct(F.length(p).alias("n"), p.alias("text"))))
        return F.when(top["n"] >= 40, F.xxhash64(top["text"]))

    plain = F.regexp_replace(F.col("html"), "<(?!/?p>)[^>]*>", "")
    for entity, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        plain = F.replace(plain, F.lit(entity), F.lit(sign))
    paragraphs = pages.select("url", longest(F.regexp_extract_all(plain, F.lit(r"(?s)<p>(.*?)</p>"), F.lit(1))).alias("line"))
    bad = F.max((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("bad")
    lines = docs.select("doc_id", longest(F.split("text", "\n")).alias("line")).dropna()
    known = lines.join(labels.select("doc_id", "quality", "toxic"), "doc_id").groupBy("line").agg(bad)
    return paragraphs.dropna().join(materialize(known, "url-lines"), "line").select("url", "bad")


def run_judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for the urls of all pages, with labels from the documents that
    the pages show."""
    pages = read_corpus(spark, root, "pages")
    labels = labels_from_documents(pages, read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels"))
    return judge_urls(pages, labels)
