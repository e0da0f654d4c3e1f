"""Allow and block verdicts for URLs: given rules first, mined ones for the rest.

The URLs that a given rule decides are the labelled examples.  FP-growth
mines combinations of URL tokens (host labels, path parts) that go with
one verdict; rules of enough support and confidence stay.  Each mined rule
is indexed under its rarest token, so a URL meets only rules that it has
that token for, and the most confident rule that fits decides.

Tokens that occur in exactly the same examples are one token to the miner.
Rules that differ only in which of them they name have the same support and
confidence, and their number would double with every such token.  Any token
of a group therefore stands for the group.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctguard.llm.tables import stored


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


GIVEN = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    address = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(address, "^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(address, "^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def _given_verdict(rules: list[Rule]) -> Column:
    """The longest fitting rule as (rule, verdict), or null."""
    found = []
    for r in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        found.append(F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    return F.coalesce(*found)


def _tokens() -> Column:
    """Host labels and path parts, told apart by a prefix."""
    labels = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split("path", r"[/.]"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, parts), lambda x: ~x.endswith(":")))


LEAST_SUPPORT = 0.002


def token_groups(examples: DataFrame, least_support: float = LEAST_SUPPORT) -> DataFrame:
    """(token, group): the tokens in at least that share of ``examples``, those of the same examples in one group.

    There are at most as many as an example has tokens, over ``least_support``.
    """
    # tokens of the same examples have equal sums of the examples' hashes
    mark = F.xxhash64("tokens").cast("decimal(20,0)")
    seen = examples.select(F.explode("tokens").alias("token"), mark.alias("mark"))
    seen = seen.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("mark").alias("marks"))
    groups = seen.where(F.col("n") >= examples.count() * least_support).groupBy("n", "marks")
    return groups.agg(F.min("token").alias("group"), F.collect_list("token").alias("token")).select(F.explode("token").alias("token"), "group")


def with_groups(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """(keys, tokens) for each row that ``keys`` name, its tokens replaced by their groups; rare tokens go."""
    tokens = rows.withColumn("token", F.explode_outer("tokens")).join(groups, "token", "left")
    return tokens.groupBy(*keys).agg(F.collect_set("group").alias("tokens"))


def mine_rules(examples: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = 0.8) -> DataFrame:
    """(tokens, verdict, confidence, support) mined from ``examples`` (tokens, verdict)."""
    labelled = examples.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(labelled)
    target = F.element_at("consequent", 1)
    return model.associationRules.where(target.startswith("verdict:")).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring_index(target, ":", -1).alias("verdict"), "confidence", "support",
    )


def judge_urls(pages: DataFrame, rules: list[Rule] = GIVEN, default: str = "allow", key: str = "page_id") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rule`` is the given rule that decided, else null.  URLs that no
    given and no mined rule fits get ``default``, so do all without a
    given rule if no URL has one.
    """
    seen = with_host_and_path(pages.select(F.col(key).alias("page_id"), "url")).select("page_id", "host", "path")
    seen = stored(seen.withColumn("given", _given_verdict(rules)).withColumn("tokens", _tokens()), "urls")
    examples = seen.where("given IS NOT NULL").select("tokens", "given.verdict")
    if examples.isEmpty():
        learned = seen.select("host", "path", F.lit(None).cast("string").alias("mined")).limit(0)
    else:
        groups = stored(token_groups(examples), "url_token_groups")
        numbered = examples.withColumn("_row", F.monotonically_increasing_id())
        mined = stored(mine_rules(with_groups(numbered, groups, "_row", "verdict")), "url_rules")
        rest = stored(with_groups(seen.where("given IS NULL").select("host", "path", "tokens").distinct(), groups, "host", "path"), "urls_without_rule")
        common = rest.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
        index = stored(
            mined.withColumn("token", F.explode("tokens")).join(common, "token")
            .groupBy("tokens", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("n", "token")).alias("token")),
            "url_rule_index",
        )
        learned = (
            rest.withColumn("token", F.explode("tokens"))
            .join(index.withColumnRenamed("tokens", "needed"), "token")
            .where(F.size(F.array_except("needed", "tokens")) == 0)
            .groupBy("host", "path")
            .agg(F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("mined"))
        )
    return seen.join(stored(learned, "url_verdicts"), ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "mined", F.lit(default)).alias("verdict"),
    )
