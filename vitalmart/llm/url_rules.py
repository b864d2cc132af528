"""Longest-match lookup of URL rules, from a short list or a full blocklist.

A list of rules is compiled into one expression. A DataFrame of rules is joined in two steps: first
on domain, to get that domain's path prefix lengths, then on domain and the URL's path truncated to
each length. A URL is therefore joined only to matching rules, however many rules its site has.
"""

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from vitalmart.llm import urls
from vitalmart.llm.expressions import (
    let,
    null_to_empty,
    temp_column_name,
    with_struct_fields,
)
from vitalmart.skew import lookup, materialize_sized
from vitalmart.sources.scratch import materialize, materialize_with_metric


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


UrlRules = Sequence[UrlRule] | DataFrame


def build_rule_matcher(
    rules: UrlRules, known_urls: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds ``host``, ``path``, ``rule`` and ``verdict`` based on ``url``.

    Every input URL must appear in ``known_urls``. The longest matching rule applies. Ties go to
    allow rules, then to alphabetical order. ``rule`` and ``verdict`` are null if no rule matches.

    A rules DataFrame must have the ``UrlRule`` fields as columns; extra columns and duplicates are
    allowed. A null path counts as empty. Rows with a null host or an invalid verdict are ignored.
    """
    url = col("url")
    url_parts = struct(urls.host(url).alias("host"), urls.path(url).alias("path"))
    if not isinstance(rules, DataFrame):
        return lambda df: with_struct_fields(
            df, let(url_parts, lambda parts: _with_best_rule(parts, rules))
        )

    join_key = temp_column_name()
    host_paths = materialize(
        with_struct_fields(known_urls, url_parts).select("host", "path").distinct()
    )
    best_matches = materialize_sized(
        _match_best_rules(host_paths, rules).withColumnRenamed("place", join_key)
    )

    def join_best_matches(df: DataFrame) -> DataFrame:
        keyed = with_struct_fields(df, url_parts).withColumn(
            join_key, concat("host", "path")
        )
        return lookup(
            keyed.drop("rule", "verdict"), best_matches, [join_key], "left"
        ).drop(join_key)

    return join_best_matches


def _with_best_rule(parts: Column, rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple[int, str, str]:
        return -len(rule.host + rule.path), rule.verdict, rule.host + rule.path

    matches = [
        when(
            ((parts.host == rule.host) | parts.host.endswith(f".{rule.host}"))
            & parts.path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=precedence)
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    return let(
        best_match,
        lambda match: parts.withField("rule", match[0]).withField("verdict", match[1]),
    )


def _match_best_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and ``verdict`` for each ``place`` (host + path) with a match."""
    rules, max_labels = materialize_with_metric(
        rules.filter("host IS NOT NULL AND verdict IN ('allow', 'block')")
        .groupBy(col("host").alias("domain"), null_to_empty("path").alias("prefix"))
        .agg(F.min("verdict").alias("verdict")),
        F.max(size(split("domain", r"\."))),
    )
    label_counts = sequence(lit(1), lit(max_labels or 1))
    domains = transform(
        label_counts,
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    by_domain = host_paths.withColumn("domain", explode(array_distinct(domains)))
    by_prefix = (
        lookup(by_domain, prefix_lengths, ["domain"])
        .withColumn("cut", expr("explode(filter(lengths, n -> n <= length(path)))"))
        .selectExpr(
            "concat(host, path) AS place", "domain", "left(path, cut) AS prefix"
        )
    )
    return (
        lookup(by_prefix, rules, ["domain", "prefix"])
        .withColumn("rule", concat("domain", "prefix"))
        .groupBy("place")
        .agg(F.min(struct(-length("rule"), "verdict", "rule")).alias("won"))
        .select("place", "won.rule", "won.verdict")
    )
