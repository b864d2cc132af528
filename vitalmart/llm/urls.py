"""URL parsing and normalization, and extraction of canonical links and redirects from HTML."""

import html
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

from vitalmart.llm.batches import apply_arrow_udf
from vitalmart.llm.expressions import lower_ascii, null_to_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)=|^$"

# Host prefixes and file names that sites conventionally redirect to or from the normalized address.
_HOST_PREFIX_PATTERN = r"^(?:www|m|amp)\.(?=[^./]+\.)"
_INDEX_FILE_PATTERN = r"^([^?]*?)/(?:index\.(?:html?|php))?(?=\?|$)"

# Comments and scripts also match, with an empty capture group, so that tags in them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link\b.*\srel\s*=\s*(?:["'][^"']*)?\bcanonical\b"""
_META_REFRESH_PATTERN = r"""(?is)^meta\b.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*+(?:["']\s*+)?([^"'\s]+)"""
_REFRESH_URL_PATTERN = (
    r"""(?i)\scontent\s*=\s*+["']?[\s0-9.]*[;,]\s*(?:url\s*=\s*)?+["']?([^"'\s]+)"""
)


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return lower_ascii(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def address(url: Column) -> Column:
    """Strip the scheme, default port, tracking parameters and fragment; null if there is no host."""
    params = split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    query = array_join(
        F.filter(params, lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)), "&"
    )
    host_path = concat(regexp_replace(host(url), ":(80|443)$", ""), path(url))
    return when(host(url) != "", concat_ws("?", host_path, when(query != "", query)))


def normalize_address(url_address: Column) -> Column:
    """Strip ``www.``, ``m.`` or ``amp.`` and a trailing slash or index file from an ``address``."""
    return regexp_replace(
        regexp_replace(url_address, _HOST_PREFIX_PATTERN, ""), _INDEX_FILE_PATTERN, "$1"
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract canonical and meta refresh links from ``html`` as ``source`` and ``target`` URLs."""
    tag = col("tag")
    reference = when(
        tag.rlike(_CANONICAL_LINK_PATTERN), regexp_extract(tag, _HREF_PATTERN, 1)
    ).when(
        tag.rlike(_META_REFRESH_PATTERN), regexp_extract(tag, _REFRESH_URL_PATTERN, 1)
    )
    target = apply_arrow_udf(_resolve_urls, "string", col("url"), reference)
    return (
        pages.filter("url IS NOT NULL")
        .select(
            "url",
            explode(regexp_extract_all("html", lit(_HTML_TAG_PATTERN), 1)).alias("tag"),
        )
        .filter(reference != "")
        .select(col("url").alias("source"), target.alias("target"))
    )


def _resolve_urls(bases: pa.Array, references: pa.Array) -> pa.Array:
    return pa.array(
        map(_resolve_url, bases.to_pylist(), references.to_pylist()), pa.string()
    )


def _resolve_url(base: str, reference: str) -> str | None:
    try:
        return urljoin(base, html.unescape(reference))
    except ValueError:
        return None
