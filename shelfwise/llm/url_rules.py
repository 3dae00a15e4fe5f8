"""Allow and block pages by their address.

Two kinds of rules decide.  Site rules name a host and a path prefix; the longest
that fits wins.  Where none fits, pattern rules decide: regular expressions over
the whole address, each stored under its rarest literal token, so that an address
runs only the expressions whose token it contains.  Both are tables and are looked up
by joins, so lists may hold as many rules as published block lists do.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class SiteRule(NamedTuple):
    host: str
    path: str
    verdict: str


class PatternRule(NamedTuple):
    pattern: str
    tokens: tuple[str, ...]  # literal tokens that every match contains
    verdict: str


SITE_RULES = (
    SiteRule("net", "/", "block"),
    SiteRule("example.net", "/en/", "allow"),
    SiteRule("example.com", "/de/", "block"),
    SiteRule("org", "/fr/", "allow"),
)

# Addresses that rarely hold prose worth training on: gambling, adult pages, pharmacy
# spam, link farms, advertising and tracking.  An allow rule outweighs block rules.
PATTERN_RULES = (
    PatternRule(r"[./-]casino([./?#-]|$)", ("casino",), "block"),
    PatternRule(r"[./-]free-bets([./?#-]|$)", ("free", "bets"), "block"),
    PatternRule(r"[./-]poker([./?#-]|$)", ("poker",), "block"),
    PatternRule(r"[./-]adult(-[a-z0-9]+)?\.", ("adult",), "block"),
    PatternRule(r"[./-]porn([./?#-]|$)", ("porn",), "block"),
    PatternRule(r"[./-]xxx([./?#-]|$)", ("xxx",), "block"),
    PatternRule(r"[./-]cheap-pills([./?#-]|$)", ("cheap", "pills"), "block"),
    PatternRule(r"[./-]viagra([./?#-]|$)", ("viagra",), "block"),
    PatternRule(r"[./-]spam-farm([./?#-]|$)", ("spam", "farm"), "block"),
    PatternRule(r"[./-]payday-loans([./?#-]|$)", ("payday", "loans"), "block"),
    PatternRule(r"[./-]ads-track([./?#-]|$)", ("ads", "track"), "block"),
    PatternRule(r"[./-]doubleclick([./?#-]|$)", ("doubleclick",), "block"),
    PatternRule(r"/wp-login\.php", ("wp", "login", "php"), "block"),
    PatternRule(r"://[^/]*\.gov[./]", ("gov",), "allow"),
)


def host_of(url: Column) -> Column:
    """Lower-case text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text from the host's end up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: tuple[SiteRule, ...] | tuple[PatternRule, ...], schema: str) -> DataFrame:
    """A short list of rules as a table held in the plan."""
    rows = [F.struct(*[F.array(*map(F.lit, v)) if isinstance(v, tuple) else F.lit(v) for v in rule]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows).cast(f"array<struct<{schema}>>")))


def _with_site_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``site``, the longest site rule that fits host and path, as struct(length, rule, verdict); null if none does.

    There is one join for each number of labels that rules' hosts have, with the
    host's last labels; a host's rules lie together in one row, so rows of
    ``urls`` never multiply.
    """
    labels = F.size(F.split("host", r"\."))
    by_host = rules.groupBy(F.col("host").alias("_host"), labels.alias("_labels")).agg(
        F.collect_set(F.struct("path", F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict").alias("site"))).alias("_rules"))
    fitting = []
    for n in sorted(r[0] for r in rules.select(labels).distinct().collect()):  # host names have at most 127 labels
        own = by_host.where(F.col("_labels") == n).select(F.col("_host").alias(f"_host{n}"), F.col("_rules").alias(f"_rules{n}"))
        urls = urls.join(own, F.substring_index("host", ".", -n) == F.col(f"_host{n}"), "left")
        fits = F.filter(f"_rules{n}", lambda r: F.startswith(F.col("path"), r["path"]))
        fitting.append(F.array_max(F.transform(fits, lambda r: r["site"])))
    site = F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return urls.select("page", "url", "host", "path", site.alias("site"))


def _pattern_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Columns url, verdict for the addresses that some pattern matches."""
    words = F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))
    literals = rules.select(F.explode("tokens").alias("token")).distinct()
    # Only tokens that some rule has can fetch one.
    seen = urls.select("url", F.explode(words).alias("token")).join(literals, "token", "left_semi")
    counts = seen.groupBy("token").agg(F.count("*").alias("n"))
    rarest = (rules.select("*", F.explode("tokens").alias("token")).join(counts, "token", "left")
              .groupBy("pattern", "verdict", "tokens")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("rarest"))
              .select(F.col("rarest.token").alias("token"), "pattern", F.col("verdict").alias("said")))
    candidates = seen.join(rarest, "token").where(F.expr("rlike(lower(url), pattern)"))
    return candidates.groupBy("url").agg(F.min("said").alias("said"))  # allow sorts before block


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               site_rules: DataFrame | tuple[SiteRule, ...] = SITE_RULES, pattern_rules: DataFrame | tuple[PatternRule, ...] = PATTERN_RULES,
               default: str = "allow") -> DataFrame:
    """Judge every page's address.

    Returns ``id_col``, host, path, rule (the site rule that decided, or null)
    and verdict (``allow`` or ``block``), one row per input row.  Null addresses
    and those without ``://`` have an empty host and path and get ``default``
    unless a pattern matches.  Other columns are ignored.

    Rules are short tuples or tables with the columns of ``SiteRule`` and
    ``PatternRule``.  Spark broadcasts a table of rules only while it is small.
    Repeated addresses are judged once by the patterns.
    """
    spark = pages.sparkSession
    if not isinstance(site_rules, DataFrame):
        site_rules = rule_table(spark, site_rules, "host:string,path:string,verdict:string")
    if not isinstance(pattern_rules, DataFrame):
        pattern_rules = rule_table(spark, pattern_rules, "pattern:string,tokens:array<string>,verdict:string")
    own = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"))
    own = own.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    own = _with_site_rule(own, site_rules)
    rest = own.where("site is null and url is not null").select("url").distinct()
    own = own.join(_pattern_verdicts(rest, pattern_rules), "url", "left")
    return own.select(F.col("page").alias(id_col), "host", "path", F.col("site.rule").alias("rule"),
                      F.coalesce("site.verdict", "said", F.lit(default)).alias("verdict"))
