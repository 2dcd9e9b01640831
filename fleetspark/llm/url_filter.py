"""URL filter: listed rules first, then the reputation of the host.

Pages whose content was judged lend their outcome to their host.  A host with
few judged pages says little by itself, so its share of good pages is shrunk
towards that of the other hosts of its registered domain, that one's towards the
other domains of its suffix, and that towards the whole web's.  How strongly is
learned from the data: the less the hosts of a domain differ, the more pages a
host needs to stand out (empirical Bayes with beta-binomial priors).  A URL is
blocked only when its host's share of good pages lies below the bar with high
probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.columns import free_names
from fleetspark.session import checkpoint_root

# Endings under which anyone can register a domain, beside all endings without a dot.
SHARED_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
                   "com.mx", "com.tr", "gov.uk", "ne.jp", "or.jp", "org.au", "org.uk")
# A host is blocked when its share of good pages is below this...
GOOD_SHARE = 0.5
# ...by this many standard deviations of what is still unknown about it (95 %, one-sided).
SURE = 1.645
# Prior weights in pages: hosts are never taken for equal, nor for unrelated.
_WEIGHTS = (2.0, 10_000.0)
# Copies of a lookup table's rows, over which a frequent key's rows are spread.
_SPREAD = 16


class Rule(NamedTuple):
    """All URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; '' without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or the fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*SHARED_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The part of a host that its owner registered: one name and the suffix."""
    return F.when(F.substring_index(host, ".", -2).isin(*SHARED_SUFFIXES), F.substring_index(host, ".", -3)) \
        .otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of name and verdict; NULL without one."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join with a table that has one row for each key, which many rows may share.

    Rows of a key are spread over several tasks, each of which gets a copy of its entry.
    """
    spread, = free_names(rows, "spread")
    dealt = rows.withColumn(spread, F.pmod(F.monotonically_increasing_id(), F.lit(_SPREAD)).cast("int"))
    copies = table.withColumn(spread, F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    return dealt.join(copies, [key, spread], "left").drop(spread)


def _prior_weight(level: DataFrame) -> float:
    """The pages that ``prior`` is worth, from how far the rows' shares lie from it beyond chance."""
    n, k, m = F.col("judged"), F.col("good"), F.col("prior")
    chance = m * (1 - m)
    excess, room = level.agg(F.sum((k - n * m) ** 2 - n * chance), F.sum(n * (n - 1) * chance)).first()
    alike = (excess or 0) / room if room else 0
    return min(max(1 / alike - 1, _WEIGHTS[0]), _WEIGHTS[1]) if alike > 0 else _WEIGHTS[1]


def _with_prior(level: DataFrame, above: DataFrame, key: str) -> DataFrame:
    """Add ``prior``: the share of good pages on the other rows with this ``key``, shrunk towards their own prior."""
    weight = _prior_weight(above)
    totals = above.select(key, F.col("prior").alias("above"), F.col("judged").alias("all"), F.col("good").alias("all_good"))
    prior = (weight * F.col("above") + F.col("all_good") - F.col("good")) / (weight + F.col("all") - F.col("judged"))
    return look_up(level, totals, key).withColumn("prior", prior).drop("above", "all", "all_good").checkpoint()


def host_reputations(hosts: DataFrame) -> DataFrame:
    """The share of good pages to expect on each host: (host, ``reputation``, ``at_most``).

    ``hosts`` has one row for each host with ``judged`` and ``good``, which may
    both be 0.  ``at_most`` is the bound that the share exceeds with a
    probability of 5 %.  Without a judged page every share is one half.
    """
    checkpoint_root(hosts.sparkSession)
    own = hosts.select("host", registered_domain(F.col("host")).alias("domain"), "judged", "good").checkpoint()
    counts = F.sum("judged").alias("judged"), F.sum("good").alias("good")
    domains = own.groupBy("domain").agg(*counts).withColumn("suffix", _suffix(F.col("domain")))
    suffixes = domains.groupBy("suffix").agg(*counts).checkpoint()
    judged, good = suffixes.agg(F.sum("judged"), F.sum("good")).first()
    everywhere = F.lit(((good or 0) + 1) / ((judged or 0) + 2))
    domains = _with_prior(domains, suffixes.withColumn("prior", everywhere), "suffix")
    own = _with_prior(own, domains, "domain")
    weight = _prior_weight(own)
    alpha = weight * F.col("prior") + F.col("good")
    total = weight + F.col("judged")
    mean = alpha / total
    deviation = F.sqrt(mean * (1 - mean) / (total + 1))
    return own.select("host", mean.alias("reputation"), F.least(F.lit(1.0), mean + SURE * deviation).alias("at_most"))


def filter_urls(df: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], url: str = "url",
                good_share: float = GOOD_SHARE) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``reputation`` and ``at_most``.

    The longest rule that fits decides; it is named as host and path in
    ``rule``.  Without one the host's reputation does, learned from
    ``outcomes``: pages by ``url``, each ``good`` or not (NULL: not judged).
    NULL URLs and those without ``://`` have an empty host and path, and share
    one reputation.  Every row is kept, repeated ones too; columns that already
    have these names are replaced.
    """
    new = ("host", "path", "rule", "verdict", "reputation", "at_most")
    found, = free_names(df, "found")
    pages = (df.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
             .withColumn(found, matching_rule(F.col("host"), F.col("path"), rules)))
    pages = pages.select(*(c for c in df.columns if c not in new), "host", "path", found)
    judged = (outcomes.filter("good is not null")
              .select(url_host(F.col("url")).alias("host"), F.lit(1).alias("judged"), F.col("good").cast("int").alias("good")))
    unjudged = pages.select("host", F.lit(0).alias("judged"), F.lit(0).alias("good"))
    hosts = judged.union(unjudged).groupBy("host").agg(F.sum("judged").alias("judged"), F.sum("good").alias("good"))
    verdict = F.when(F.col("at_most") < good_share, "block").otherwise("allow")
    return (look_up(pages, host_reputations(hosts), "host")
            .withColumns({"rule": F.col(found)["name"], "verdict": F.coalesce(F.col(found)["verdict"], verdict)})
            .select(*(c for c in df.columns if c not in new), *new))
