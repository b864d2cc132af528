"""Test URL rules against string matching, and block propagation to aliases, on synthetic pages."""

import random
import re

import pytest
from vitalmart.limits import BROADCAST_BYTES, ROWS_PER_GROUP
from vitalmart.llm import queries, tables, urls
from vitalmart.llm.url_filter import classify_pages
from vitalmart.llm.url_rules import UrlRule

RULES = [
    UrlRule("block", "bad.test"),
    UrlRule("allow", "good.test"),
    UrlRule("allow", "bad.test", "/ok"),
]
RULE_SCHEMA = "verdict string, host string, path string"


@pytest.fixture(params=["list", "table"])
def given_as(request, spark):
    """Return a function that converts rules to a list or a DataFrame, so tests cover both."""
    if request.param == "list":
        return list
    return lambda rules: spark.createDataFrame(rules, RULE_SCHEMA)


@pytest.fixture
def salting(spark):
    """Return a session with lookup broadcasts disabled and keys over 50 rows treated as hot."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.option, 0)
    session.conf.set(ROWS_PER_GROUP.option, 50)
    return session


def make_canonical_html(url):
    return f'<head><link href="{url}" rel="canonical"></head>'


def test_allow_rule_takes_precedence_at_equal_length(spark):
    pages = spark.createDataFrame(
        [("http://a.test/x", None)], "url string, html string"
    )
    rules = [UrlRule("block", "a.test"), UrlRule("allow", "test", "/x")]
    assert classify_pages(pages, rules).select("rule", "verdict").first() == (
        "test/x",
        "allow",
    )


def test_extracts_links_only_from_valid_canonical_and_refresh_tags(spark):
    cases = {
        "<LINK REL=Canonical HREF=../c?x=1&amp;y=2>": "http://a.test/c?x=1&y=2",
        "<meta content=\"5;url='next'\" http-equiv='Refresh'/>": "http://a.test/b/next",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="canonical.css">': None,
        '<link rel="canonical" href="">': None,
        f"<!-- {make_canonical_html('/x')} --><script>'{make_canonical_html('/y')}'</script>": None,
    }
    df = spark.createDataFrame(
        [("http://a.test/b/", html) for html in cases], ["url", "html"]
    )
    targets = [row.target for row in urls.extract_declared_links(df).collect()]
    assert targets == [target for target in cases.values() if target]
