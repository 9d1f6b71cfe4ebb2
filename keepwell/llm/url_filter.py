"""Filter pages by rules for hosts and by the reputation of their host.

Labelled pages give each host a number of good and bad outcomes.  Few hosts have
many, so a host's share of good pages is shrunk towards that of its registered
domain, the domain's towards that of its suffix and the suffix's towards all
pages, each by a beta prior whose strength comes from how much groups of that level
differ.  A host is blocked when even the upper bound of its share is too low.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.sources.store import stage

#: Rules of host and path; the longest that fits a page decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BLOCK_BELOW = 0.5
BOUND_DEVIATIONS = 1.645  # one-sided 95 %
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a url; both empty for null and where ``://`` is missing."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*", 0)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, CAPITALS, SMALL), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the page's or a parent of it and whose path starts the page's path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _strength(groups: DataFrame, mean: Column) -> float:
    """Strength of the beta prior (in pages) under groups with ``good`` of ``n`` pages, by moments.

    Compares how far the groups' shares lie from their prior means with what chance
    alone would give; 1 when groups differ as much as they can, 10^6 when they do not differ.
    """
    spread = mean * (1 - mean)
    got = groups.filter("n > 0").agg(
        F.sum((F.col("good") - F.col("n") * mean) ** 2 - F.col("n") * spread).alias("extra"),
        F.sum(F.col("n") * (F.col("n") - 1) * spread).alias("possible")).first()
    share = (got["extra"] or 0.0) / got["possible"] if got["possible"] else 0.0
    return 1 / min(max(share, 1e-6), 0.5) - 1


def host_reputation(spark: SparkSession, outcomes: DataFrame) -> DataFrame:
    """Share of good pages of every host, from ``outcomes`` (``host``; ``good``: 1, 0 or null when unlabelled).

    Returns ``host``, ``labelled`` pages, posterior ``reputation`` and its ``upper`` bound.
    """
    part = F.split("host", r"\.")
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    hosts = stage(spark, hosts.withColumn("domain", F.concat_ws(".", F.slice(part, F.greatest(F.size(part) - 1, F.lit(1)), 2)))
                  .withColumn("suffix", F.element_at(part, -1)), "hosts")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = F.lit(((total["good"] or 0) + 1) / ((total["n"] or 0) + 2))

    def shrunk(groups: DataFrame, mean: Column, name: str) -> tuple[DataFrame, float]:
        strength = _strength(groups, mean)
        return groups.withColumn(name, (F.col("good") + strength * mean) / (F.col("n") + strength)), strength

    suffixes, _ = shrunk(suffixes, overall, "of_suffix")
    domains, _ = shrunk(domains.join(suffixes.select("suffix", "of_suffix"), "suffix"), F.col("of_suffix"), "of_domain")
    hosts = hosts.join(domains.select("suffix", "domain", "of_domain"), ["suffix", "domain"])
    hosts, strength = shrunk(hosts, F.col("of_domain"), "reputation")
    deviation = F.sqrt(F.col("reputation") * (1 - F.col("reputation")) / (F.col("n") + strength + 1))
    return hosts.select("host", F.col("n").alias("labelled"), "reputation",
                        F.least(F.col("reputation") + BOUND_DEVIATIONS * deviation, F.lit(1.0)).alias("upper"))


def judge_pages(spark: SparkSession, pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] | None = None,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits, the ``verdict`` (allow or block) and the host's ``reputation``.

    ``outcomes`` has ``url`` and ``good`` (1 or 0).  Pages without a host share the empty one.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    known = outcomes.select(host_and_path(F.col("url"))[0].alias("host"), "good")
    known = known.unionByName(judged.select("host", F.lit(None).cast("int").alias("good")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = reduce(lambda other, r: F.when(F.col("rule") == r, rules[r]).otherwise(other), rules, F.lit(None).cast("string"))
    by_host = F.when(F.col("upper") < BLOCK_BELOW, "block").otherwise("allow")
    return (judged.withColumn("rule", rule).join(host_reputation(spark, known), "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "reputation"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict for every row of ``pages``.

    A page shows the document whose number follows the language in its path, so the
    document's quality label is the page's outcome.
    """
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter("quality in (0, 1)")
    shown = F.regexp_extract(host_and_path(F.col("url"))[1], r"^/[^/]*/(\d{1,18})", 1)
    outcomes = (pages.withColumn("doc_id", F.when(shown != "", shown).cast("long"))
                .join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id").select("url", "good"))
    return judge_pages(spark, pages, outcomes)
