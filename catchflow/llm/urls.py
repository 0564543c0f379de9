"""Blocking web addresses by listed rules and by rules mined from labels.

Listed rules name a host and a path. Where none fits, association rules
decide: frequent combinations of address parts are mined from labelled
addresses, and those that nearly always mean a bad page block. Each mined rule
is indexed under its rarest part only, so an address meets few rules that
don't fit.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
#: A mined rule is backed by at least this share of the labelled addresses, and
#: by so many of them, and so surely means a bad page.
LEAST_SUPPORT, LEAST_PAGES, LEAST_CONFIDENCE = 0.0005, 20, 0.8
_BAD = "is bad"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#`` with A-Z in
    lower case, and what then follows up to ``?`` or ``#``. Both are empty for
    null and for text without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, n), F.lit("")) for n in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, as a struct of rule and verdict, or
    null. A rule is a host, which covers its subdomains, and the beginning of
    a path, written as one text like ``example.org/en/``."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        under = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(under & path.startswith(slash + rest), F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def address_parts(url: Column) -> Column:
    """The distinct parts of an address that rules may combine: host labels,
    the words in them, path segments and names of query values. Numbers alone
    are left out."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    kinds = {
        "host": F.array_union(F.split(host, r"\."), F.split(host, r"[.\-_0-9]+")), "path": F.split(F.lower(path), r"[/.]+"),
        "query": F.transform(F.split(query, "&"), lambda q: F.substring_index(q, "=", 1)),
    }

    def named(kind: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda v: ~v.rlike(r"\A[0-9]*\z")), lambda v: F.concat(F.lit(f"{kind}:"), v))

    parts = [named(kind, values) for kind, values in kinds.items()]
    return F.coalesce(F.array_distinct(F.concat(*parts)), F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """(parts, confidence) of the combinations in ``labelled`` (url, bad) that
    mean a bad page. Rows without a label are passed over. Rules that only add
    parts to another rule are left out."""
    items = address_parts(F.col("url"))
    baskets = labelled.where("bad is not null").select(F.when(F.col("bad"), F.array_append(items, F.lit(_BAD))).otherwise(items).alias("items"))
    labels = baskets.count()
    if not labels:
        return labelled.sparkSession.createDataFrame([], "parts array<string>, confidence double")
    rules = FPGrowth(itemsCol="items", minSupport=min(1.0, max(support, LEAST_PAGES / labels)), minConfidence=confidence).fit(baskets).associationRules
    rules = rules.where(F.col("consequent")[0] == _BAD).select(F.array_sort("antecedent").alias("parts"), "confidence").checkpoint()
    # A rule is superfluous if leaving out one part gives another rule.
    shorter = rules.select("parts", F.explode("parts").alias("part")).select("parts", F.array_remove("parts", F.col("part")).alias("less"))
    known = rules.select(F.col("parts").alias("less"))
    return rules.join(shorter.join(known, "less", "left_semi").select("parts").distinct(), "parts", "left_anti")


def matched_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct addresses of ``urls`` (url) that some mined rule fits."""
    parts = urls.where("url is not null").select("url").distinct().select("url", address_parts(F.col("url")).alias("all_parts"))
    entries = rules.select("parts", F.explode("parts").alias("part"))
    common = parts.select(F.explode("all_parts").alias("part")).join(entries.select("part").distinct(), "part", "left_semi").groupBy("part").count()
    index = entries.join(common, "part").groupBy("parts").agg(F.min_by("part", F.struct("count", "part")).alias("part"))
    met = parts.select("url", "all_parts", F.explode("all_parts").alias("part")).join(index, "part")
    return met.where(F.size(F.array_except("parts", "all_parts")) == 0).select("url").distinct()


def judge_urls(pages: DataFrame, rules: dict[str, str], mined: DataFrame) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule and verdict. A listed rule
    decides before the mined ones; what no rule fits is allowed."""
    host, path = host_and_path(F.col("url"))
    found = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    found = found.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    bad = matched_urls(found.where("listed is null"), mined).withColumn("bad", F.lit(True))
    verdict = F.coalesce("listed.verdict", F.when(F.col("bad"), BLOCK), F.lit(ALLOW))
    return found.join(bad, "url", "left").select("page_id", "host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict"))
