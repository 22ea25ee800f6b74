"""Allow and block URLs by rules that also reach a page's other addresses.

A rule names a host and the start of a path, and fits that host and all
its subdomains; the longest fitting rule decides.  A URL that no rule fits
takes over the decision of its aliases.  Aliases are URLs of one normal
address (scheme, fragment, tracking parameters and a final slash aside),
and addresses linked by redirects or canonical links, directly or over
others.  Among aliases an allowed one comes before any blocked one; with
neither, the URL is allowed.

NULL and URLs without ``://`` have an empty host and path, fit no rule,
have no aliases and are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.operators.components import smallest_reachable

ALLOW, BLOCK = "allow", "block"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1)
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def address(url: Column) -> Column:
    """The address that a URL stands for; NULL without a host."""
    query = F.regexp_replace(F.regexp_extract(url, PARTS, 3), r"(?<=[?&])utm_[^&]*&?", "")
    full = F.concat(host(url), F.regexp_replace(path(url), "/$", ""), F.regexp_replace(query, "[?&]$", ""))
    return F.when(host(url) != "", full)


def resolve(page: Column, to: Column) -> Column:
    """The URL that ``to`` means on ``page``; one with a scheme stays as it is."""
    target, rest = (F.regexp_extract(to, r"(?s)^([^?#]*)(.*)$", i) for i in (1, 2))
    folder = F.regexp_replace(path(page), "[^/]*$", "")
    full = F.when(target == "", path(page)).when(target.startswith("/"), target).otherwise(
        F.concat(F.when(folder == "", "/").otherwise(folder), target))
    # Steps of "." stay in the folder, and those of ".." leave it, but never the host.
    steps = F.aggregate(F.split(full, "/"), F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done).when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.array_append(done, step)))
    return (F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), to).when(to.startswith("//"), F.concat(F.lit("http:"), to))
            .when(host(page) != "", F.concat(F.lit("http://"), host(page), F.array_join(steps, "/"), rest)))


def declared_links(pages: DataFrame) -> DataFrame:
    """``(a, b)``: addresses that pages redirect to or name as canonical."""
    targets = F.concat(*[F.regexp_extract_all("html", F.lit(pattern), F.lit(1)) for pattern in (CANONICAL, REDIRECT)])
    found = pages.select("url", F.explode(targets).alias("to")).where(F.col("to") != "")
    return found.select(address(F.col("url")).alias("a"), address(resolve(F.col("url"), F.col("to"))).alias("b")).dropna()


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, action`` for the distinct ``urls`` that some rule fits.

    ``rules`` has ``host``, ``path``, ``action``.  The join is on the
    host's parent domains, so its cost does not depend on how many rules
    there are.
    """
    named = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"),
                         F.concat("host", "path").alias("rule"), "action")
    labels = F.split(host(F.col("url")), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    best = F.max(F.struct(F.length("rule").alias("length"), (F.col("action") == ALLOW).alias("allows"), "rule", "action"))
    return (urls.select("url", path(F.col("url")).alias("path"), F.explode(parents).alias("domain"))
            .join(named, "domain").where(F.col("path").startswith(F.col("start")))
            .groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.action"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    ``links`` (``a``, ``b``: addresses) defaults to what the pages declare.
    """
    urls = pages.select("url").where(F.col("url").isNotNull()).distinct()
    ruled = urls.join(fitting_rules(urls, rules), "url", "left").withColumn("address", address(F.col("url")))
    groups = smallest_reachable(declared_links(pages) if links is None else links)
    grouped = (ruled.join(groups.withColumnRenamed("node", "address"), "address", "left")
               .withColumn("group", F.coalesce("component", "address")))
    decided = (grouped.where(F.col("action").isNotNull()).groupBy("group")
               .agg(F.min("action").alias("inherited")))  # "allow" sorts first
    verdicts = (grouped.join(decided, "group", "left")
                .select("url", "rule", F.coalesce("action", "inherited", F.lit(ALLOW)).alias("verdict")))
    return (pages.select("page_id", "url").join(verdicts, "url", "left")
            .select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule",
                    F.coalesce("verdict", F.lit(ALLOW)).alias("verdict")))


def rule_table(spark, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as ``(action, host, path)``."""
    return spark.createDataFrame(list(rules), "action string, host string, path string")
