"""Allows or blocks URLs using any number of nested host and path rules."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.llm.frames import AliasedFrame
from quaymart.llm.pages.prefix_sweep import find_matching_prefixes
from quaymart.operators.joins import look_up

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, its best matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path continues up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns host, path and verdict. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by the
    longer host and then in favor of a block. If no rule matches, the verdict is ``default``. A null
    rule path is treated as empty, and rules with a null host or verdict are ignored.

    Duplicate rows are preserved, and existing columns with the output names are overwritten.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group_index)
        for group_index in (1, 2)
    )
    aliased = AliasedFrame(pages, host=_ascii_lower(host), path=path)
    best_matches = _find_best_matching_rules(
        aliased.rows.select("host", "path").distinct(), _deduplicate_rules(rules)
    )
    return aliased.restore(
        look_up(aliased.rows, {("host", "path"): best_matches}),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.rule"),
        verdict=F.coalesce(F.col("winner.verdict"), F.lit(default)),
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows that ``evaluate_url_rules`` allows, unchanged."""
    aliased = AliasedFrame(pages, url=F.col("url"))
    return aliased.restore(
        evaluate_url_rules(aliased.rows, rules, default).filter(
            F.col("verdict") == ALLOW
        )
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host_col: str) -> Column:
    """``www.example.net`` as ``net.example.www.``, which starts with the keys of its parent domains."""
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one rule per reversed ``domain`` and ``path``, with an ``entry`` that sorts by precedence."""
    valid_rules = rules.filter("host IS NOT NULL AND verdict IS NOT NULL")
    grouped = valid_rules.groupBy(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    rule = F.concat("host", "path").alias("rule")
    entry = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule,
        "verdict",
    )
    strictest_verdict = F.max_by("verdict", F.col("verdict") == BLOCK).alias("verdict")
    return grouped.agg(strictest_verdict).select(
        _reverse_host("host").alias("domain"), "path", entry.alias("entry")
    )


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each URL's best rule with two prefix joins: one on domains, then one for the longest path in each."""
    url = F.struct("host", "path").alias("point")
    domains = rules.selectExpr("domain AS key", "domain AS entry").distinct()
    domain_matches = find_matching_prefixes(
        urls.select(_reverse_host("host").alias("key"), url), domains
    )
    candidates = domain_matches.select("point.*", F.explode("stack").alias("domain"))
    join_key = F.concat_ws("#", "domain", "path").alias("key")
    path_matches = find_matching_prefixes(
        candidates.select(join_key, url), rules.select(join_key, "entry")
    )
    return path_matches.groupBy("point.host", "point.path").agg(
        F.max(F.element_at("stack", -1)).alias("winner")
    )
