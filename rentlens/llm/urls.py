"""Judge URLs by fixed rules and by the reputation of their host.

A host's reputation is the share of bad pages on it, estimated from labelled
pages. Most hosts have few labels, so the estimate is shrunk: a host's prior is
what is known of its registered domain, whose prior is its suffix, whose prior is
the whole web. Each prior is a beta distribution whose strength is fitted to how
much the rates of that level really differ (empirical Bayes). A host is blocked
only when even the lower end of its posterior is above a threshold.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.lineage import cut_lineage
from rentlens.sources.tables import read_table


class Rule(NamedTuple):
    """Judge all URLs on ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


#: Hosts under a suffix of two labels, such as example.co.uk or example.com.au.
SHARED_SUFFIX = r"(^|\.)(ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}$"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The ``rule`` (host and path) and its ``verdict`` with the longest text that fits, or NULL.

    Of equally long rules one that blocks comes first.
    """
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block"))
    fits = [((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path) for r in longest]
    results = [F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")) for r in longest]
    nothing = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*[F.when(f, r) for f, r in zip(fits, results, strict=True)], nothing)


def _shrunk(groups: DataFrame, prior: Column, known: Column) -> DataFrame:
    """Add ``mean`` and ``strength``: the beta posterior of each group's bad share around ``prior``.

    The strength of the prior, in pages, comes from the correlation of outcomes
    within groups, by the method of moments. It is never more than ``known``,
    the strength of what the prior itself rests on.
    """
    spread = prior * (1 - prior)
    moments = groups.where("pages > 0").agg(
        F.sum(F.pow(F.col("bad") - F.col("pages") * prior, F.lit(2)) / F.col("pages") / spread).alias("seen"),
        F.count("*").alias("groups"),
        (F.sum("pages") - F.sum(F.pow("pages", F.lit(2))) / F.sum("pages")).alias("room"),
    ).first()
    alike = ((moments.seen or 0) - moments.groups) / max(moments.room or 0, 1)
    # the prior always counts for two pages at least, so one label never decides
    alike = min(max(alike, 0.001), 1 / 3)
    weight = F.least(F.lit((1 - alike) / alike), known)
    strength = F.col("pages") + weight
    return groups.withColumns({"mean": (F.col("bad") + weight * prior) / strength, "strength": strength})


def host_reputation(hosts: DataFrame, certainty: float = 1.645) -> DataFrame:
    """Per host its bad share (``mean``) and the lower end of what it may be (``bound``).

    ``hosts`` has one row per ``host`` with its labelled ``pages`` and how many
    are ``bad``. The suffix is the last label of the host, or the last two under
    countries that register names below a label such as ``co`` (``co.uk``). The
    registered domain is one label more; ports belong to neither. ``certainty`` is
    in standard deviations.
    """
    name = F.regexp_replace("host", ":[0-9]*$", "")
    labels = F.when(name.rlike(SHARED_SUFFIX), 2).otherwise(1)
    last = lambda count: F.array_join(F.slice(F.split(name, r"\."), -F.least(count, F.size(F.split(name, r"\."))), count), ".")
    named = hosts.withColumns({"suffix": last(labels), "domain": last(labels + 1)})
    domains = named.groupBy("domain", "suffix").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    whole = suffixes.agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad")).first()
    overall = F.lit(((whole.bad or 0) + 0.5) / ((whole.pages or 0) + 1))
    above = [F.col("mean").alias("above"), F.col("strength").alias("known")]
    suffixes = _shrunk(suffixes, overall, F.lit(1.0 + (whole.pages or 0))).select("suffix", *above)
    domains = _shrunk(domains.join(suffixes, "suffix"), F.col("above"), F.col("known")).select("domain", *above)
    judged = _shrunk(named.join(domains, "domain"), F.col("above"), F.col("known"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    return judged.select("host", "pages", "bad", "mean", (F.col("mean") - certainty * deviation).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): host, path, fitting rule, verdict, and the host's ``bad_share`` and ``bad_bound``.

    ``outcomes`` (``page_id``, ``bad`` boolean) labels some pages; a page with
    several labels is bad if one says so. The longest fitting rule decides.
    Without one, a URL is blocked when its host's lower bound is above
    ``threshold``. URLs that are NULL or have no ``://`` share the empty host.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = outcomes.where("bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    labelled = parts.join(labels, "page_id", "left").groupBy("host")
    hosts = labelled.agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad"))
    known = host_reputation(cut_lineage(hosts)).select("host", F.col("mean").alias("bad_share"), F.col("bound").alias("bad_bound"))
    # stored, so that the join can split a host with very many pages
    judged = parts.join(cut_lineage(known), "host").withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("bad_bound") > threshold, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_host).alias("verdict"), "bad_share", "bad_bound"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URLs of all ``pages``; a page is bad when ``labels`` marks its id as toxic or of low quality."""
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    outcomes = read_table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return judge_urls(read_table(spark, folder, "pages"), outcomes)
