"""URL filtering by listed rules and by association rules mined from judged URLs.

A listed rule names a host and the beginning of a path; it covers the host's subdomains,
and the longest fitting rule decides. Frequent-pattern growth then learns which
combinations of URL tokens (host labels, path parts) come with blocked URLs, among those
that a listed rule decides. Deep URLs are cut into overlapping windows of neighbouring tokens for that; support and
confidence of what is found are then counted over whole URLs. Rules with little support or confidence are dropped, and so are
those that would block more open URLs than the blocked ones they were learned from, such as a
bare host ending, and those that a shorter rule already implies. What is left is looked up through an inverted index: each mined rule is filed under its
rarest token, so a URL is compared only with rules that can match it.
"""

from __future__ import annotations

from collections import Counter

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKED = "label=block"
#: Neighbouring tokens that may form a rule. It bounds how many combinations one URL has, however deep it is.
WINDOW = 6


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is NULL or has no ``://``."""
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", i) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule such as ``example.com/en/`` that fits, and its verdict; NULL if none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rest}")
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, rules[rule]).otherwise(verdict)
    return name, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: each label of the host, the last one first and marked, and the parts of the path without digits."""
    labels = F.array_remove(F.split(host, r"\."), "")
    parts = F.filter(F.split(path, "/"), lambda p: p.rlike(r"^[^0-9]+$"))
    top = F.when(F.size(labels) > 0, F.array(F.concat(F.lit("top:"), F.element_at(labels, -1)))).otherwise(F.array().cast("array<string>"))
    names = F.transform(F.slice(labels, 1, F.greatest(F.size(labels) - 1, F.lit(0))), lambda x: F.concat(F.lit("host:"), x))
    return F.array_distinct(F.concat(top, F.reverse(names), F.transform(parts, lambda x: F.concat(F.lit("path:"), x))))


def _windows(tokens: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(tokens) - WINDOW + 1, F.lit(1))), lambda at: F.slice(tokens, at, WINDOW))


def mine_rules(urls: DataFrame, min_support: float, min_confidence: float) -> list[list[str]]:
    """Token combinations of ``urls(tokens, blocked)`` that come with blocked URLs, none implied by a shorter one.

    URLs whose ``blocked`` is NULL are open: they teach nothing, but no rule may match more of
    them than of the blocked ones. Support bounds the number of rules: windows have few tokens, so few
    combinations can be in a given share of them.
    """
    decided = urls.where("blocked is not null").select("blocked", _windows(F.col("tokens")).alias("windows"))
    n, windows = decided.agg(F.count("*"), F.sum(F.size("windows"))).first()
    if not n:
        return []
    label = F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))
    items = decided.select(F.explode("windows").alias("window"), "blocked").select(F.concat("window", label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support * n / windows, minConfidence=min_confidence).fit(items)
    found = model.associationRules.where(F.element_at("consequent", 1) == BLOCKED)
    rules = sorted((sorted(r.antecedent) for r in found.select("antecedent").collect()), key=lambda r: (len(r), r))
    matches = urls.select(F.explode(matched_rules(F.col("tokens"), rules)).alias("rule"), "blocked").groupBy("rule").agg(
        F.count_if(F.col("blocked").isNull()).alias("open"), F.count_if("blocked").alias("known"), F.count("blocked").alias("decided"))
    good = (F.col("open") <= F.col("known")) & (F.col("known") >= min_support * n) & (F.col("known") >= min_confidence * F.col("decided"))
    narrow = {tuple(r.rule) for r in matches.where(good).select("rule").collect()}
    kept: list[list[str]] = []
    for rule in (r for r in rules if tuple(r) in narrow):
        if not any(set(shorter) <= set(rule) for shorter in kept):
            kept.append(rule)
    return kept


def matched_rules(tokens: Column, rules: list[list[str]]) -> Column:
    """The mined rules whose tokens a URL contains in full.

    The index maps each rule's rarest token to the rules filed under it.
    """
    common = Counter(t for rule in rules for t in rule)
    index: dict[str, list[list[str]]] = {}
    for rule in rules:
        index.setdefault(min(rule, key=lambda t: (common[t], t)), []).append(rule)
    if not index:
        return F.array().cast("array<array<string>>")
    filed = F.create_map(*(x for token, own in sorted(index.items()) for x in (
        F.lit(token), F.array(*[F.array(*map(F.lit, rule)) for rule in own]))))
    near = F.flatten(F.transform(F.filter(tokens, lambda t: F.map_contains_key(filed, t)), lambda t: F.element_at(filed, t)))
    return F.filter(near, lambda rule: F.size(F.array_except(rule, tokens)) == 0)


def matched_rule(tokens: Column, rules: list[list[str]]) -> Column:
    """The tokens of a mined rule that a URL contains in full, or NULL."""
    return F.get(matched_rules(tokens, rules), 0)


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url", min_support: float = 0.002,
               min_confidence: float = 0.9) -> DataFrame:
    """``(key, host, path, rule, verdict, mined)`` for every row.

    ``rule`` is the listed rule that decides, else NULL. The verdicts of listed rules
    are the labels to learn from. Where no listed rule fits, a
    URL is blocked if it contains a mined combination (``mined``) and allowed if not. NULL URLs
    and those without ``://`` have no tokens and are allowed. Repeated rows repeat their results.
    """
    host, path = url_parts(F.col(url))
    parted = pages.select(key, host.alias("host"), path.alias("path"))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    judged = parted.select("*", rule.alias("rule"), verdict.alias("listed"), url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    learn = judged.select("tokens", (F.col("listed") == "block").alias("blocked"))
    mined = matched_rule(F.col("tokens"), mine_rules(learn, min_support, min_confidence))
    return judged.select(key, "host", "path", "rule", "listed", mined.alias("mined")).select(
        key, "host", "path", "rule", F.coalesce("listed", F.when(F.col("mined").isNotNull(), "block").otherwise("allow")).alias("verdict"), "mined")
