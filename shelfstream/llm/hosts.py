"""URL filtering by fixed rules and by the reputation of hosts.

A URL that a rule fits gets the verdict of that rule.  Every other one is judged by its host.
Pages with a known outcome are counted by host, and the share of good ones is shrunk towards
that of the registered domain, which is shrunk towards that of the suffix, and that towards the
share of all pages (beta-binomial distributions, whose strengths are estimated from the
data).  A host is allowed if the lower bound of its posterior share is high enough, so a few
good pages of an unknown host do not outweigh a poor neighbourhood.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.session import new_workspace

ALLOW, BLOCK = "allow", "block"
LEAST_SHARE = 0.5  # of good pages that an allowed host surely has
DEVIATIONS = 1.64  # below the posterior mean lies the bound (95 % one-sided)
HOT_PART = 1000  # hosts with more than one in so many rows are broadcast: at most so many
#: Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self) -> Column:
        host, path = F.col("host"), F.col("path")
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both are empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _domain(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host; an IP address is its own domain."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    labels = F.split(name, r"\.")
    last = F.substring_index(name, ".", -2)
    long = last.isin(*LONG_SUFFIXES) & (F.size(labels) > 2)
    domain = F.when(name.rlike(r"^[0-9.]+$"), name).when(long, F.substring_index(name, ".", -3)).otherwise(last)
    return domain, F.when(long, last).otherwise(F.substring_index(name, ".", -1))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Groups (``good`` of ``known`` pages, ``prior`` share) with their posterior mean ``share`` and its ``weight`` in pages.

    The correlation of outcomes within a group is estimated by the method of moments; it
    says how many pages the prior counts for.
    """
    k, n, m = F.col("good"), F.col("known"), F.col("prior")
    excess, pairs = groups.agg(F.sum((k - n * m) ** 2 - n * m * (1 - m)), F.sum(n * (n - 1) * m * (1 - m))).first()
    correlation = min(max(excess / pairs, 0.001), 0.5) if pairs else 0.1
    strength = 1 / correlation - 1
    return groups.withColumn("weight", n + strength).withColumn("share", (k + strength * m) / F.col("weight"))


def host_reputations(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per host of ``pages`` (``page_id``, ``host``) with its number of ``pages`` and the lower bound ``surely_good``.

    ``outcomes`` has ``page_id`` and the boolean ``good``; a page with several outcomes is good if all are,
    and null outcomes don't count.  The table is written once and read again.
    """
    spark = pages.sparkSession
    known = outcomes.where("page_id is not null and good is not null").groupBy("page_id").agg(F.min("good").alias("good"))
    judged = pages.join(known, "page_id", "left").groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count("good").alias("known"), F.count_if("good").alias("good")
    )
    domain, suffix = _domain(F.col("host"))
    path = new_workspace(spark, "hosts")
    judged.withColumns({"domain": domain, "suffix": suffix}).write.parquet(path)
    hosts = spark.read.parquet(path)
    good, seen = hosts.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()

    def level(*names: str) -> DataFrame:
        return hosts.groupBy(*names).agg(F.sum("good").alias("good"), F.sum("known").alias("known"))

    suffixes = _shrunk(level("suffix").withColumn("prior", F.lit((good + 1) / (seen + 2))))
    domains = _shrunk(level("domain", "suffix").join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    found = _shrunk(hosts.join(domains.select("domain", "suffix", F.col("share").alias("prior")), ["domain", "suffix"]))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return found.select("host", "pages", (F.col("share") - DEVIATIONS * deviation).alias("surely_good"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = ()) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``): host, path, the longest fitting ``rule``, ``verdict`` and ``surely_good``.

    ``rules`` is a short list; ``rule`` is null where none fits.  Rows with a null or odd URL
    share the empty host.  Repeated rows are judged each.  Without any known outcome, only rules allow
    a page.  Hosts with very many pages are looked up in a broadcast table of at most
    ``HOT_PART`` rows, all others by a join on the host.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    spark, work = pages.sparkSession, new_workspace(pages.sparkSession, "reputations")
    host_reputations(parts, outcomes).write.parquet(work)
    known = spark.read.parquet(work)
    total = known.agg(F.sum("pages")).first()[0] or 0
    hot = known.where(F.col("pages") * HOT_PART > total).select("host", "surely_good")
    marked = parts.join(F.broadcast(hot), "host", "left")
    cold = marked.where("surely_good is null").drop("surely_good").join(known.select("host", "surely_good"), "host")
    judged = marked.where("surely_good is not null").unionByName(cold)

    by_length = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)))
    none = F.lit(None).cast("string")
    rule = reduce(lambda rest, r: F.when(r.fits(), F.lit(r.host + r.path)).otherwise(rest), by_length, none)
    own = F.when(F.col("surely_good") >= LEAST_SHARE, F.lit(ALLOW)).otherwise(F.lit(BLOCK))
    verdict = reduce(lambda rest, r: F.when(r.fits(), F.lit(r.verdict)).otherwise(rest), by_length, own)
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "surely_good")
