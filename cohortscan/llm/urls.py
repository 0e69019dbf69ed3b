"""URL filter: rules first, then a tree of path templates learned from them.

Below each host the tree keeps path segments that many URLs of a branch share and turns
the others into a wildcard. From the deepest segments up to the host, branches whose share
of blocked URLs doesn't differ from their parent's beyond chance are merged with it and
judged by their common URLs. A template is blocked if its smoothed share of blocked URLs
reaches a half; what is known of the same path under all hosts is
the prior. URLs that a rule covers are the labelled ones.

A URL that is null or has no ``://`` has an empty host and path; it is allowed unless a
rule or its template says otherwise."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.graph import small_side

#: A segment stays literal if one in so many URLs of its branch has it, and so many URLs.
LITERAL_ONE_IN, LITERAL_URLS = 20, 5
#: Labelled URLs that the prior weighs as much as.
PRIOR_URLS = 10.0
CHANCE = 1.96
#: Paths of a branch that one task follows to their ends.
BRANCH_ROUTES = 20_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    scheme = F.coalesce(F.instr("url", "://"), F.lit(0))
    rest = F.when(scheme > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return pages.select("page_id", F.translate(host, UPPER, LOWER).alias("host"), path.alias("path"))


def longest_rule(rules: Mapping[str, str]) -> Column:
    """(length, rule, verdict) of the longest rule that fits, or null. A rule fits its host
    and all subdomains if the path starts as the rule's does. Rules are few: each is one
    test in the expression."""
    fits = []
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))
        fits.append(F.when(own & F.startswith(F.col("path"), F.lit(slash + path)), F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array_compact(F.array(*fits)))


def lower_levels(level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Completes the templates of one branch, whose paths it follows from ``level`` on."""

    def run(branch: pd.DataFrame) -> pd.DataFrame:
        segments = [route.split("/")[level:] for route in branch["route"]]
        urls, names = branch["n"].tolist(), [[t] for t in branch["template"]]
        todo = [(list(range(len(segments))), 0)]
        while todo:
            rows, k = todo.pop()
            total = sum(urls[r] for r in rows)
            if total < LITERAL_URLS:  # too few for any further literal segment
                for r in rows:
                    names[r].append("/*" * len(segments[r][k:]))
                continue
            below: dict[str, list[int]] = {}
            for r in rows:
                if k < len(segments[r]):
                    below.setdefault(segments[r][k], []).append(r)
            branches: dict[str, list[int]] = {}
            for segment, members in below.items():
                count = sum(urls[r] for r in members)
                literal = count >= LITERAL_URLS and count * LITERAL_ONE_IN >= total
                branches.setdefault(segment if literal else "*", []).extend(members)
            for segment, members in branches.items():
                for r in members:
                    names[r].append(f"/{segment}")
                todo.append((members, k + 1))
        return branch.assign(template=["".join(t) for t in names])

    return run


def templates(urls: DataFrame, most: int = BRANCH_ROUTES) -> DataFrame:
    """Counted paths (host, route, n, known, blocked) with their template. One task takes
    a branch of up to ``most`` paths down all its levels; a larger branch is first
    divided, one level at a time, by all tasks."""
    branch, columns = ["host", "template"], ["host", "route", "n", "known", "blocked", "template"]
    tree, done, level = urls.withColumn("template", F.lit("")).select(columns), [], 1
    while True:
        sizes = tree.groupBy(branch).agg(F.count("*").alias("routes"), F.sum("n").alias("all_urls"))
        large = sizes.where(F.col("routes") > most).drop("routes").checkpoint()
        some = small_side(large)
        done.append(tree.join(some, branch, "left_anti").groupBy(branch).applyInPandas(lower_levels(level), tree.schema))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done)
        rest = tree.join(some, branch).withColumn("segment", F.get(F.split("route", "/"), F.lit(level)))
        done.append(rest.where("segment IS NULL").select(columns))
        rest = rest.where("segment IS NOT NULL")
        shared = rest.groupBy(*branch, "segment", "all_urls").agg(F.sum("n").alias("urls"))
        shared = shared.where(f"urls >= {LITERAL_URLS} AND urls * {LITERAL_ONE_IN} >= all_urls").select(*branch, "segment", F.lit(True).alias("literal"))
        step = F.when(F.col("literal"), F.col("segment")).otherwise("*")
        tree = rest.join(small_side(shared), [*branch, "segment"], "left").withColumn("template", F.concat("template", F.lit("/"), step)).select(columns).checkpoint()
        level += 1


def alike(known: int, blocked: int, known_above: int, blocked_above: int) -> bool:
    """Whether a branch's share of blocked URLs is its parent's but for chance."""
    rate = (blocked_above + 1) / (known_above + 2)
    return not known or abs(blocked / known - rate) <= CHANCE * math.sqrt(rate * (1 - rate) / known)


def merge_branches(host: pd.DataFrame) -> pd.DataFrame:
    """The templates of one host with the labelled URLs of the branches they merge with."""
    pools = {t: (int(k), int(b)) for t, k, b in zip(host["template"], host["known"], host["blocked"])}
    merged: dict[str, str] = {}
    levels: dict[int, set[str]] = {}
    for template in pools:
        while template and template not in levels.setdefault(template.count("/"), set()):
            levels[template.count("/")].add(template)
            template = template.rpartition("/")[0]
    for level in sorted(levels, reverse=True):
        families: dict[str, list[str]] = {}
        for branch in levels[level]:
            families.setdefault(branch.rpartition("/")[0], []).append(branch)
        for parent, branches in families.items():
            own = [pools.get(b, (0, 0)) for b in branches]
            known, blocked = (sum(c) for c in zip(pools.get(parent, (0, 0)), *own))
            for branch, counts in zip(branches, own):
                if alike(*counts, known, blocked):
                    merged[branch] = parent
                    pools[parent] = tuple(sum(c) for c in zip(pools.get(parent, (0, 0)), counts))
    rows = []
    for template in host["template"]:
        top = template
        while top in merged:
            top = merged[top]
        rows.append((host["host"].iloc[0], template, *pools[top]))
    return pd.DataFrame(rows, columns=["host", "template", "known", "blocked"])


def blocked_share(tree: DataFrame) -> DataFrame:
    """(host, template, purity) for all templates. A host has few of them, however many
    URLs it has."""
    sums = [F.sum("known").alias("known"), F.sum("blocked").alias("blocked")]
    each = tree.groupBy("host", "template").agg(*sums).checkpoint()
    everywhere = each.groupBy("template").agg(*sums).select("template", ((F.col("blocked") + 0.5) / (F.col("known") + 2)).alias("prior"))
    pooled = each.groupBy("host").applyInPandas(merge_branches, "host string, template string, known bigint, blocked bigint")
    return pooled.join(everywhere, "template").select("host", "template", ((F.col("blocked") + PRIOR_URLS * F.col("prior")) / (F.col("known") + PRIOR_URLS)).alias("purity"))


def judge(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Per page: host, path, the rule that fits, the verdict, and the template with its
    smoothed share of blocked URLs."""
    fit = longest_rule(rules) if rules else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    route = F.regexp_replace(F.regexp_replace("path", "/+", "/"), "/$", "")
    rows = with_host_and_path(pages).withColumn("fit", fit).withColumn("route", route)
    counted = rows.groupBy("host", "route").agg(F.count("*").alias("n"), F.count("fit").alias("known"), F.count(F.when(F.col("fit.verdict") == "block", 1)).alias("blocked"))
    tree = templates(counted.checkpoint()).checkpoint()
    learned = tree.select("host", "route", "template").join(blocked_share(tree), ["host", "template"])
    verdict = F.coalesce("fit.verdict", F.when(F.col("purity") >= 0.5, "block").otherwise("allow"))
    return rows.join(learned, ["host", "route"], "left").select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "template", "purity")
