"""Allow or block pages by URL, propagating blocks to a page's aliases.

Addresses linked by redirects or a shared canonical link are aliases of one page and form a
connected component. A block on one alias propagates to the aliases that match no rule.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nvl

from vitalmart.llm import urls
from vitalmart.llm.components import connected_components
from vitalmart.llm.expressions import temp_column_name
from vitalmart.llm.url_rules import UrlRules, build_rule_matcher
from vitalmart.skew import lookup
from vitalmart.sources.scratch import materialize


def classify_pages(
    pages: DataFrame, rules: UrlRules, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with ``url`` and ``html``.

    ``rules`` is a short list or a DataFrame of any size (see ``url_rules.build_rule_matcher``).
    The longest matching rule applies, with allow rules winning ties. A page that matches no rule
    is blocked if a rule blocks one of its aliases and no rule allows any of them. Aliases need not
    appear in ``pages``. They are linked by canonical links and meta refresh redirects in the HTML,
    by a crawler's ``redirects`` (``source`` and ``target`` URLs), and by an implicit redirect to
    the result of ``urls.normalize_address``.

    A null or malformed URL has an empty host and path, no rule and no aliases, and is allowed. Null
    HTML yields no links. No rows are added or removed, and duplicates are preserved.
    """
    links = urls.extract_declared_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = materialize(links)
    known_urls = pages.select("url").union(
        links.selectExpr("explode(array(source, target)) AS url")
    )
    match_rules = build_rule_matcher(rules, known_urls)
    blocked = _find_blocked_addresses(match_rules(known_urls), links)

    join_key = temp_column_name()
    inherited_verdict_col = temp_column_name()
    classified = match_rules(pages).withColumn(join_key, urls.address(col("url")))
    blocked = blocked.select(
        col("node").alias(join_key), lit("block").alias(inherited_verdict_col)
    )
    return (
        lookup(classified, blocked, [join_key], "left")
        .withColumn("verdict", coalesce("verdict", inherited_verdict_col, lit("allow")))
        .drop(join_key, inherited_verdict_col)
    )


def _find_blocked_addresses(url_verdicts: DataFrame, links: DataFrame) -> DataFrame:
    """Return each address (``node``) with an unmatched URL that inherits a block from an alias."""
    url, node = col("url"), col("node")
    nodes = materialize(
        url_verdicts.filter("host != ''")
        .groupBy(urls.address(url).alias("node"))
        .agg(
            expr("bool_or(verdict <=> 'allow') AS allowed"),
            expr("bool_or(verdict <=> 'block') AS blocked"),
            expr("bool_or(verdict IS NULL) AS undecided"),
        )
    )
    declared_edges = links.select(
        *(urls.address(col(name)).alias(name) for name in ("source", "target"))
    )
    implicit_edges = nodes.select(node, urls.normalize_address(node))
    roots = connected_components(
        declared_edges.union(implicit_edges).filter("source != target")
    )

    nodes = materialize(
        nodes.join(roots, "node", "left").withColumn("root", nvl("root", node))
    )
    blocked_components = (
        nodes.groupBy("root")
        .agg(expr("any(undecided) AND any(blocked) AND NOT any(allowed) AS condemned"))
        .filter("condemned")
    )
    return lookup(
        nodes.filter("undecided"), blocked_components, ["root"], "semi"
    ).select("node")
