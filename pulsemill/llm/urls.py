"""URL filtering with a small set of host and path rules and a block list of any size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    try_url_decode,
    when,
)

from pulsemill.functions.rows import evaluate_once
from pulsemill.llm.bloom import BlockedBloomFilter
from pulsemill.llm.columns import ascii_lower, bind, nest_row, unnest_row, sanitize_text
from pulsemill.skew.lookup import Lookup
from pulsemill.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Captures the host, path and query.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Parts that do not identify a page: credentials, mirror prefixes, a trailing dot and default ports.
_HOST_STRIP_PATTERN = r"(?s)^(.*@)?((www\d?|m)\.(?=.*\.))?|\.?(:80|:443)?\z"
_INDEX_PAGE_PATTERN = r"/index\.(html?|php)\z"
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|ref|fbclid|gclid|msclkid|sessionid)(=|\z)"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with path prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/docs/``."""
        return self.host + self.path


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, credentials, default port, ``www.`` or ``m.`` prefix, index page, trailing
    slash, tracking parameters and fragment. Resolves percent-encoding and dot segments in the
    path, and sorts the query parameters.
    """
    host, path, query = _split_url(url)
    parameters = F.filter(
        split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = concat(
        regexp_replace(host, _HOST_STRIP_PATTERN, ""),
        lit("/"),
        _canonicalize_path(path),
    )
    return when(
        host != "",
        concat_ws("?", base_url, _build_query_string(sort_array(parameters))),
    )


def classify_urls(
    pages: DataFrame, block_list: DataFrame, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to the block list.

    A blocked Bloom filter of the listed canonical URLs is broadcast, so only candidate matches are
    shuffled. An exact hash join of the distinct candidates with the list removes false positives.

    A null URL, or one without ``://``, has an empty host and path, is never listed and is allowed.
    Block rules take precedence over allow rules of equal length. Every row of ``pages`` is returned
    exactly once, even if the block list has duplicates; either DataFrame may be empty.

    Args:
        pages: DataFrame with a ``url`` column.
        block_list: DataFrame with a ``url`` column; the URLs need not be canonical.
        rules: Rules that override the list. They are inlined in the query plan, so keep them few.

    Returns:
        ``pages`` with ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` (null if none
        matches) and ``verdict``, which overwrite existing columns of the same name.
    """
    host, path, _ = _split_url(sanitize_text("url"))
    canonical = evaluate_once(canonicalize_url(sanitize_text("url"))).alias(
        "canonical_url"
    )
    parsed_pages = nest_row(pages, host.alias("host"), path.alias("path"), canonical)
    rule = _match_longest_rule(rules, col("host"), col("path"))
    fallback_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    classified = _flag_blocklisted(
        parsed_pages, block_list.select(canonical)
    ).withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], fallback_verdict)}
    )
    return unnest_row(
        classified, "host", "path", "canonical_url", "listed", "rule", "verdict"
    )


def _flag_blocklisted(pages: DataFrame, block_list: DataFrame) -> DataFrame:
    join_key = "canonical_url"
    blocked_urls = materialize(block_list.dropna().distinct())
    probed = BlockedBloomFilter.of(blocked_urls, join_key, bits_per_key=16).probe(
        pages, join_key, "listed"
    )
    candidates = probed.filter("listed").drop("listed")
    confirmed = (
        candidates.select(join_key)
        .distinct()
        .join(blocked_urls.hint("shuffle_hash"), join_key, "left_semi")
    )
    flagged = Lookup.of(confirmed.withColumn("listed", lit(True)), [join_key]).attach(
        candidates, "left"
    )
    return probed.filter(~col("listed")).unionByName(flagged.fillna({"listed": False}))


def _split_url(url: Column) -> tuple[Column, Column, Column]:
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return ascii_lower(host), path, query


def _canonicalize_path(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        current_or_child = when(segment.isin("", "."), acc).otherwise(
            concat(acc, array(segment))
        )
        return when(segment == "..", parent).otherwise(current_or_child)

    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    segments = split(regexp_replace(decoded, _INDEX_PAGE_PATTERN, ""), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), resolve_segment), "/"
    )


def _build_query_string(parameters: Column) -> Column:
    return bind(parameters, lambda pairs: when(size(pairs) > 0, array_join(pairs, "&")))


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(is_match, result)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    no_rule = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), no_rule)
