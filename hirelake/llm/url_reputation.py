"""URL filtering by rules and, where no rule fits, by the reputation of the host.

Hosts are judged by the outcomes of their labelled pages. Few hosts have many, so each
host's rate of bad pages is shrunk towards that of its registered domain, the domain's
towards its suffix's and the suffix's towards the overall rate. Each step is a beta-binomial
posterior whose prior has the parent's rate as mean and a strength fitted to how much the
rates differ below one parent. A page is blocked when even the lower bound of its host's
rate lies above the limit. Built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the paths that start with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; NULL where none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.name).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def suffix_of(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain_of(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def _prior_strength(groups: DataFrame) -> float:
    """Pages that a prior counts for: by the method of moments from the groups' counts
    ``n`` and ``bad``, between 1 and 1,000. One row reaches the driver."""
    row = groups.where("n > 0").agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("q"),
        F.sum((F.col("n") * F.col("n")).cast("double")).alias("nn")).first()
    if not row["k"] or row["k"] < 2:
        return 10.0
    mean = row["bad"] / row["n"]
    inner = mean * (1 - mean)
    spread = row["q"] - row["n"] * mean * mean
    between = (spread - (row["k"] - 1) * inner) / max(row["n"] - row["nn"] / row["n"], 1e-9)
    if between <= 0 or inner <= 0:
        return 1000.0
    return min(max(inner / between - 1, 1.0), 1000.0)


def host_reputations(pages: DataFrame, z: float = 1.645) -> DataFrame:
    """A row per host with the posterior mean and lower bound of its rate of bad pages.

    ``pages`` has ``host`` and ``bad``, 1 or 0 where the page is labelled, else NULL. ``z``
    standard deviations lie between mean and bound."""
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    hosts = (pages.groupBy("host")
             .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
             .withColumn("domain", registered_domain_of(F.col("host")))
             .withColumn("suffix", suffix_of(F.col("host"))).persist())
    domains = hosts.groupBy("domain", "suffix").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    total = suffixes.agg(*counts).first()
    mean = ((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2)
    for_suffix, for_domain, for_host = map(_prior_strength, (suffixes, domains, hosts))

    def shrunk(parent: Column, strength: float) -> Column:
        return (F.col("bad") + strength * parent) / (F.col("n") + strength)

    suffixes = suffixes.select("suffix", shrunk(F.lit(mean), for_suffix).alias("suffix_rate"))
    domains = (domains.join(suffixes, "suffix")
               .select("domain", shrunk(F.col("suffix_rate"), for_domain).alias("domain_rate")))
    rate = shrunk(F.col("domain_rate"), for_host)
    deviation = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("n") + for_host + 1))
    return (hosts.join(domains, "domain").withColumn("bad_rate", rate)
            .select("host", "bad_rate", F.greatest(F.col("bad_rate") - z * deviation, F.lit(0.0)).alias("bad_rate_bound")))


def judge(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], limit: float = 0.25) -> DataFrame:
    """Verdict on every page's url: that of the longest fitting rule, else of the host.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` has ``page_id`` and ``bad`` (1 or 0)
    for labelled pages. Repeated pages are judged as often as they occur; repeated outcomes of
    a page count once, as bad if one is. A url that is NULL or has no ``://`` has an empty
    host, whose reputation is judged as any other's."""
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = outcomes.groupBy("page_id").agg(F.max("bad").cast("long").alias("bad"))
    known = host_reputations(urls.join(labels, "page_id", "left"))
    name, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_rate_bound") > limit, "block").otherwise("allow")
    return (urls.join(known, "host", "left")
            .select("page_id", "host", "path", name.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"),
                    "bad_rate", "bad_rate_bound"))
