"""URL filtering by curated rules and, where none applies, by the host's reputation.

Reputation is an empirical-Bayes estimate of a host's share of bad pages: the
labelled outcomes of its pages, shrunk towards its registered domain, which is
shrunk towards its suffix, which is shrunk towards all pages. How strongly each
level pulls is estimated from how much its members differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Domains are registered under these labels before a country's two letters, as in co.uk or com.ar.
SHARED_LABELS = ("ac", "co", "com", "edu", "gob", "gouv", "gov", "mil", "net", "org")
PAIRED_SUFFIX = rf"(?:^|\.)(?:{'|'.join(SHARED_LABELS)})\.[a-z]{{2}}\z"


def url_host(url: Column) -> Column:
    """The host in lower case (A-Z); empty for null and for a string without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, AFTER_SCHEME, 1), upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty as for ``url_host``."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def match_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule of ``{"example.com/en/": "allow" or "block"}`` and its verdict, else nulls.

    A rule fits its host with all subdomains, and paths that start with its path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), len(r.partition("/")[0]))):
        name, slash, rest = text.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def _suffix(host: Column) -> Column:
    return F.when(host.rlike(PAIRED_SUFFIX), F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The suffix with one label before it, or the whole host if it is shorter."""
    return F.when(_suffix(host).contains("."), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _strength(members: DataFrame, parent: str) -> float:
    """Prior weight, in pages, of a parent's rate: large when its members differ no more than chance allows.

    It weighs at least one page, so a single outcome never decides alone."""
    groups = members.where("n > 0").groupBy(parent).agg(
        F.count("*").alias("c"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("bb"))
    rate = F.col("bad") / F.col("n")
    chance = rate * (1 - rate)
    between = F.col("bb") - F.col("bad") * rate - chance * (F.col("c") - 1)
    room = chance * (F.col("n") - F.col("nn") / F.col("n") - (F.col("c") - 1))
    row = groups.agg(F.sum(between).alias("b"), F.sum(room).alias("r")).first()
    alike = min(max((row["b"] or 0) / row["r"], 0.001), 0.5) if row["r"] and row["r"] > 0 else 0.1
    return 1 / alike - 1


def host_reputation(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """``(host, n, bad, rate, low)`` for each host of ``outcomes (host, bad)``, where bad is 1, 0 or null (unlabelled).

    ``rate`` is the posterior mean of the host's share of bad pages and ``low``
    its lower bound, ``z`` posterior deviations below. Without any label the
    prior is an even one of two pages.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).select(
        "host", registered_domain(F.col("host")).alias("domain"), _suffix(F.col("host")).alias("suffix"), F.lit(0).alias("all"), "n", "bad")
    domains = hosts.groupBy("domain", "suffix", "all").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix", "all").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2)

    def shrunk(members: DataFrame, prior: Column, weight: float) -> DataFrame:
        return members.withColumn("rate", (F.col("bad") + prior * weight) / (F.col("n") + weight))

    top = shrunk(suffixes, F.lit(overall), _strength(suffixes, "all")).select("suffix", F.col("rate").alias("prior"))
    middle = shrunk(domains.join(top, "suffix"), F.col("prior"), _strength(domains, "suffix")).select(
        "domain", F.col("rate").alias("prior"))
    weight = _strength(hosts, "domain")
    known = shrunk(hosts.join(middle, "domain"), F.col("prior"), weight)
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + weight + 1))
    return known.select("host", "n", "bad", "rate", F.greatest(F.col("rate") - z * deviation, F.lit(0.0)).alias("low"))


def judge_urls(pages: DataFrame, rules: dict[str, str], max_bad: float = 0.5, url: str = "url", bad: str = "bad") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bad_rate`` and ``bad_rate_low``.

    A fitting rule decides. Otherwise a page is blocked when even the lower
    bound of its host's share of bad pages exceeds ``max_bad``. ``bad`` holds
    the labelled outcome of a page (1, 0 or null). Columns of the added names
    are replaced. Pages without a host share the empty one.
    """
    added = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_low")
    placed = pages.drop(*(c for c in added if c not in (url, bad))).withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    known = host_reputation(placed.select("host", F.col(bad).cast("long").alias("bad"))).select(
        "host", F.col("rate").alias("bad_rate"), F.col("low").alias("bad_rate_low"))
    return placed.join(known, "host").withColumns({"rule": rule, "verdict": F.coalesce(
        verdict, F.when(F.col("bad_rate_low") > max_bad, F.lit("block")).otherwise(F.lit("allow")))})
