"""Web addresses judged by the templates that they follow.

The paths of each host form a tree.  Segments that few pages share, such as ids
and titles, are variable and become wildcards; the others are branches.  Labelled
pages tell how much of each branch is bad.  A branch that does not differ from
its siblings by more than chance is merged with them, so it is judged by all that
they know together.  Templates whose smoothed share of bad pages is high are
rejected.  Only built-in expressions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import with_small, written

#: A segment that at least so many pages of a host share at its depth is a branch, not a variable.
SHARED_BY = 20
#: Levels of a tree; what follows in longer paths counts as one last segment.
DEPTH = 12
#: Standard errors by which the bad share of a branch has to differ from that of its siblings.
APART = 2.6
#: Pages of the average bad share that are added to each template's own.
PRIOR_PAGES = 5
REJECT_FROM = 0.5
#: Copies of each branch in a join too large to broadcast, so that pages of one branch meet in several tasks.
SPREAD = 16

_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the path, query or fragment, A to Z in lower case; empty without `://`."""
    return F.coalesce(F.translate(F.regexp_extract(url, _AFTER_SCHEME, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of a short list of rules such as `example.com/en/` that fits, else null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=len):
        name, start = re.fullmatch(r"([^/]*)(.*)", rule, re.S).groups()
        found = F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start), F.lit(rule)).otherwise(found)
    return found


def _with_templates(rows: DataFrame) -> DataFrame:
    """Adds the template of each row (row, host, path, ...): its segments, with `*` for variable ones."""
    segments = F.filter(F.split("path", "/", DEPTH + 1), lambda s: s != "")
    parts = rows.select("row", "host", F.posexplode(segments).alias("depth", "segment"))
    shared = parts.groupBy("host", "depth", "segment").count().where(F.col("count") >= SHARED_BY).drop("count")
    shared = written(shared.select(F.col("host").alias("_host"), F.col("depth").alias("_depth"), F.col("segment").alias("_segment"),
                                   F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_salt")), "url-branches")
    same = (F.col("host") == F.col("_host")) & (F.col("depth") == F.col("_depth")) & (F.col("segment") == F.col("_segment"))
    named = with_small(parts, shared, same & (F.pmod("row", F.lit(SPREAD)) == F.col("_salt")), "left")
    steps = F.array_sort(F.collect_list(F.struct("depth", F.coalesce("_segment", F.lit("*")).alias("name"))))
    templates = named.groupBy("row").agg(F.concat(F.lit("/"), F.array_join(F.transform(steps, lambda s: s["name"]), "/")).alias("template"))
    return rows.join(templates, "row", "left").withColumn("template", F.coalesce("template", F.lit("/")))


def _bad_shares(templates: DataFrame) -> DataFrame:
    """(host, template, bad_share) from counts (host, template, labelled, bad) of templates."""
    steps = F.filter(F.split("template", "/"), lambda s: s != "")
    # a node is a host and the first steps of a template; above the hosts stands one node for all
    depths = F.sequence(F.lit(-1), F.size(steps))
    nodes = templates.select("*", F.explode(depths).alias("depth")).withColumns({
        "at": F.when(F.col("depth") >= 0, F.concat("host", F.lit("/"), F.array_join(F.slice(steps, 1, F.greatest("depth", F.lit(0))), "/"))),
        "above": F.when(F.col("depth") > 0, F.concat("host", F.lit("/"), F.array_join(F.slice(steps, 1, F.greatest(F.col("depth") - 1, F.lit(0))), "/")))})
    nodes = written(nodes, "url-nodes")
    sums = written(nodes.groupBy("depth", "at", "above").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("k")), "url-sums")
    parents = sums.select((F.col("depth") + 1).alias("_depth"), F.col("at").alias("_at"), F.col("n").alias("_n"), F.col("k").alias("_k"))
    own = with_small(sums, parents, (F.col("depth") == F.col("_depth")) & F.col("above").eqNullSafe(F.col("_at")), "left")
    siblings, bad_siblings = F.col("_n") - F.col("n"), F.col("_k") - F.col("k")
    pooled = F.col("_k") / F.col("_n")
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / siblings))
    differs = (F.col("n") > 0) & (siblings > 0) & (F.abs(F.col("k") / F.col("n") - bad_siblings / siblings) > APART * error)
    all_ = sums.where("depth = -1").first()
    prior = all_["k"] / all_["n"] if all_ and all_["n"] else 0.0
    share = (F.col("k") + PRIOR_PAGES * prior) / (F.col("n") + PRIOR_PAGES)
    # nodes that are merged with their siblings have no share of their own
    judged = written(own.where((F.col("depth") == -1) | differs).select(F.col("depth").alias("_depth"), F.col("at").alias("_at"), share.alias("share")), "url-shares")
    found = with_small(nodes, judged, (F.col("depth") == F.col("_depth")) & F.col("at").eqNullSafe(F.col("_at")))
    return found.groupBy("host", "template").agg(F.max_by("share", "depth").alias("bad_share"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """One row for each row of pages: (key, host, path, rule, verdict, template, bad_share).

    labels: rows (key, bad) for some pages, 1 for a bad page and 0 for a good one;
    of repeated keys the worst counts.  rules: a short list of rules with the
    verdict `allow` or `block`; the longest that fits decides, else the template.
    A null address, or one without `://`, has an empty host and path and is judged
    like any other template.
    """
    known = labels.groupBy(F.col(key).alias("key")).agg(F.max("bad").alias("bad"))
    rows = pages.select(pages[key].alias("key"), url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path")).withColumn("row", F.monotonically_increasing_id())
    rows = written(written(rows, "url-rows").join(known, "key", "left"), "url-labels")
    rows = written(_with_templates(rows), "url-templates")
    templates = rows.groupBy("host", "template").agg(F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    shares = written(_bad_shares(templates).select(F.col("host").alias("_host"), F.col("template").alias("_template"), "bad_share"), "url-verdicts")
    judged = with_small(rows, shares, (F.col("host") == F.col("_host")) & (F.col("template") == F.col("_template")), "left")
    verdict = F.when(F.col("bad_share") >= REJECT_FROM, "block").otherwise("allow")
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    for name, says in rules.items():
        verdict = F.when(F.col("rule") == name, says).otherwise(verdict)
    return judged.withColumn("rule", rule).select(F.col("key").alias(key), "host", "path", "rule", verdict.alias("verdict"), "template", "bad_share")
