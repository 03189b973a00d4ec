"""URL filter: a kept list of rules, and association rules mined from the URLs that it decides.

Each URL becomes a set of tokens. Spark's FP-growth finds token combinations
that blocked URLs have in common; those with enough support and confidence
are rules for URLs that no kept rule fits. A mined rule fires when a URL has
all its tokens, which an inverted index from token to rules decides once for
each distinct set of tokens, so the URLs themselves are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.joins import lookup
from basketry.sources.tables import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Item that marks a blocked URL among its tokens. Tokens never hold a space.
BLOCKED = "is blocked"


@dataclass(frozen=True)
class Rule:
    """A kept rule: it fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    host, path = (F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or nulls. Of equally long ones the first in order counts."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name, verdict = F.when(fits, F.lit(rule.name)).otherwise(name), F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: domain labels and their words, and words of the path, each kind with its own mark."""
    words = lambda text, sign: F.transform(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit(sign), w))
    return F.filter(F.array_distinct(F.concat(words(host, "host:"), words(F.lower(path), "path:"))), lambda t: ~t.endswith(":"))


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.9) -> DataFrame:
    """Token combinations that mark blocked URLs: ``rule_id, tokens, confidence, support``.

    ``labelled`` has ``tokens array<string>`` and ``blocked boolean``; a row with a null in
    either is left out. ``min_support`` is the least share of all labelled URLs
    that hold the combination and are blocked, ``min_confidence`` the least share
    of blocked ones among those that hold it. A combination that contains a shorter rule adds
    nothing and is dropped. No labelled URL gives no rule.
    """
    rows = labelled.where("tokens is not null and blocked is not null").select(
        F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    if rows.isEmpty():
        return labelled.sparkSession.createDataFrame([], "rule_id long, tokens array<string>, confidence double, support double")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(rows)
    found = written(model.associationRules.where(F.col("consequent")[0] == BLOCKED).select(
        F.xxhash64(F.array_sort("antecedent")).alias("rule_id"), F.col("antecedent").alias("tokens"), "confidence", "support"), "url_rules")
    longer = _matches(found.select(F.col("rule_id").alias("set_id"), "tokens"), found) \
        .where("set_id != rule_id").select(F.col("set_id").alias("rule_id")).distinct()
    return written(found.join(longer, "rule_id", "left_anti"), "url_rules")


def _matches(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs ``set_id, rule_id`` where the set holds all tokens of the rule, by an inverted index of the rules."""
    index = rules.select("rule_id", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    return (sets.select("set_id", F.explode("tokens").alias("token")).join(lookup(index), "token")
            .groupBy("set_id", "rule_id", "needed").agg(F.count("*").alias("held")).where("held = needed").select("set_id", "rule_id"))


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", min_support: float = 0.001,
               min_confidence: float = 0.9) -> DataFrame:
    """Allow or block every URL: by the longest kept rule that fits, else by the mined rules.

    Adds ``host``, ``path``, ``rule`` (the kept rule, like ``net/``, or null) and ``verdict``; input
    columns of these names are replaced. The URLs that the kept rules decide are the labels from which combinations of
    tokens are mined; what neither kept nor mined rules block is allowed.
    Every row is judged by itself, repeated ones too, and a null URL has an
    empty host and path.
    """
    host, path = host_and_path(F.col(url_col))
    made = ["host", "path", "rule", "verdict", "_tokens"]
    base = pages.select(*[c for c in pages.columns if c.lower() not in made], host.alias("host"), path.alias("path"))
    name, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    base = base.select("*", name.alias("rule"), verdict.alias("verdict"), url_tokens(F.col("host"), F.col("path")).alias("_tokens"))
    mined = mine_rules(base.where("verdict is not null").select(F.col("_tokens").alias("tokens"), (F.col("verdict") == "block").alias("blocked")),
                       min_support, min_confidence)
    # Frequent tokens only: there are fewer than a URL's mean number of tokens divided by the least support.
    known = [r[0] for r in mined.select(F.explode("tokens")).distinct().collect()]
    marks = F.array_join(F.array_sort(F.filter("_tokens", lambda t: t.isin(known))), " ") if known else F.lit("")
    base = base.withColumn("_marks", F.when(F.col("verdict").isNull(), marks))
    sets = written(base.where("_marks != ''").select("_marks").distinct(), "url_marks").select(
        F.col("_marks").alias("set_id"), F.split("_marks", " ").alias("tokens"))
    blocked = written(_matches(sets, mined).select(F.col("set_id").alias("_marks"), F.lit("block").alias("_mined")).distinct(), "url_blocks")
    return base.join(lookup(blocked), "_marks", "left").withColumn("verdict", F.coalesce("verdict", "_mined", F.lit("allow"))) \
        .drop("_marks", "_mined", "_tokens")
