"""URL filter: explicit rules first, then the reputation of the host.

Labelled pages tell how often a host's pages are bad.  Hosts with few labels
borrow from their registered domain, domains from their suffix, and suffixes
from all pages: every level is a beta-binomial prior for the next, as strong as
the level's rates are alike.  A host is blocked when even a cautious bound of its
bad share is high.  A host without labels is judged by the nearest level that has
some, with a wider bound.  Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import checkpoint_root

MAX_BAD_SHARE = 0.3
DEVIATIONS = 1.64  # the bound: so many posterior standard deviations below the mean
LEAST_PRIOR = 2.0  # pages; keeps a host with one label from looking certain
LEVELS = ["suffix", "domain", "host"]

# Labels under which countries register domains, as in co.uk and com.br.
REGISTRY_LABELS = ["ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "govt", "mil", "ne", "net", "or", "org"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substr(url, start + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of a few rules (``host/path``) that covers the host or a parent of it and begins the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_suffix(host: Column) -> Column:
    """The part under which domains are registered: a host's last label, or two as in ``co.uk``."""
    return F.regexp_extract(host, rf"(?:^|\.)((?:(?:{'|'.join(REGISTRY_LABELS)})\.)?[a-z]{{2}}|[^.]*)$", 1)


def url_domain(host: Column) -> Column:
    """The registered domain: the suffix and the label before it, if there is one."""
    suffix = url_suffix(host)
    before = F.substr(host, F.lit(1), F.length(host) - F.length(suffix) - 1)
    return F.when(before == "", suffix).otherwise(F.concat_ws(".", F.substring_index(before, ".", -1), suffix))


def _prior_weight(counts: DataFrame) -> float:
    """How many pages a level's prior is worth: from how much the shares of its groups
    differ beyond chance (method of moments)."""
    total = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("groups"),
                       F.sum(F.col("n") * F.col("n")).alias("squares"),
                       F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("within")).first()
    share = total["bad"] / total["n"] if total["n"] else 0.0
    if total["groups"] < 2:  # nothing tells how alike they are
        return 0.0
    if not 0 < share < 1:
        return 1e6
    spread = (total["within"] - total["n"] * share**2) / (share * (1 - share)) - (total["groups"] - 1)
    alike = spread / max(total["n"] - total["squares"] / total["n"] - (total["groups"] - 1), 1.0)
    return 1 / min(max(alike, 1e-6), 0.999) - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host, n, bad, bad_share, bad_bound`` from pages (host, bad), where ``bad`` is null without a label.

    Hosts under a suffix without any labelled page are left out.
    """
    checkpoint_root(outcomes.sparkSession)
    hosts = outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad"))
    hosts = hosts.select("*", url_domain(F.col("host")).alias("domain"), url_suffix(F.col("host")).alias("suffix")).checkpoint()
    overall = hosts.where("n > 0").agg(F.sum("bad") / F.sum("n")).first()[0] or 0.0
    above = None
    for i, level in enumerate(LEVELS):
        keys = LEVELS[:i + 1]
        counts = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if above is None:
            counts = counts.where("n > 0").select("*", F.lit(overall).alias("prior"), F.lit(1.0).alias("all_sure"))
        else:  # what the level above knows from its other members
            others = (F.col("all_bad") - F.col("bad") + weight * F.col("all_prior")) / (F.col("all_n") - F.col("n") + weight)
            counts = counts.join(above, keys[:-1]).withColumn("prior", others)
        weight = F.lit(max(_prior_weight(counts.where("n > 0")), LEAST_PRIOR))
        # the part of share * (1 - share) that is not variance; without labels, the doubt of the level above adds up
        sure = (1 - 1 / (F.col("n") + weight + 1)) * F.when(F.col("n") > 0, 1.0).otherwise(F.col("all_sure"))
        counts = counts.withColumn("sure", sure)
        above = counts.select(*keys, *[F.col(c).alias(f"all_{c}") for c in ("n", "bad", "prior", "sure")])
    counts = counts.withColumn("bad_share", (F.col("bad") + weight * F.col("prior")) / (F.col("n") + weight))
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) * (1 - F.col("sure")))
    return counts.select("host", "n", "bad", "bad_share", (F.col("bad_share") - DEVIATIONS * deviation).alias("bad_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_share`` for every row of ``pages`` (page_id, url).

    ``outcomes`` (host, bad) are labelled pages, ``rules`` maps ``host/path`` to
    ``allow`` or ``block``.  Without a rule, a page is blocked if its host's bad
    share surely exceeds 30 %; a host under a suffix without labels is allowed.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    unlabelled = parsed.select("host", F.lit(None).cast("boolean").alias("bad"))
    known = host_reputation(outcomes.select("host", "bad").union(unlabelled)).select("host", "bad_share", "bad_bound")
    verdict = F.when(F.col("bad_bound") > MAX_BAD_SHARE, "block").otherwise("allow")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return parsed.join(known, "host", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "bad_share")
