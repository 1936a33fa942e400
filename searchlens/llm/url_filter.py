"""URL filtering with allow and block rules, where blocks propagate to a URL's aliases.

Redirects and canonical links identify two addresses as the same resource, so the connected components of those edges
are alias groups. A URL that matches no rule is blocked if an alias is, unless another alias is explicitly allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.batches import clean_text
from searchlens.llm.html_tokens import START, parse_attributes, tokens
from searchlens.llm.urls import (
    extract_address,
    extract_host,
    extract_normalized_address,
    extract_path,
)
from searchlens.operators.graph import connected_components
from searchlens.operators.joins import broadcast_if_small, lookup_join
from searchlens.sources.scratch import Workspace, materialize

ALLOW, BLOCK = "allow", "block"

_ALIAS_HINT_PATTERN = r"(?i)canonical|refresh"
_REFRESH_TARGET_PATTERN = re.compile(
    r"""[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""", re.IGNORECASE
)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create an (action, rule) DataFrame from pairs such as ``("block", "example.com/de/")``."""
    columns = {
        name: pa.array([rule[i] for rule in rules], pa.string())
        for i, name in enumerate(("action", "rule"))
    }
    return spark.createDataFrame(pa.table(columns))


def _extract_alias_urls(url: str, html: str) -> Iterator[str]:
    for kind, tag, source in tokens(html):
        if kind == START and tag in ("base", "link", "meta"):
            attrs = parse_attributes(source)
            with suppress(ValueError):
                if tag == "base":
                    url = urljoin(url, attrs.get("href", "").strip())
                elif (
                    tag == "link"
                    and "canonical" in attrs.get("rel", "").lower().split()
                    and attrs.get("href")
                ):
                    yield urljoin(url, attrs["href"].strip())
                elif attrs.get("http-equiv", "").lower() == "refresh":
                    if match := _REFRESH_TARGET_PATTERN.match(attrs.get("content", "")):
                        yield urljoin(url, match[1].strip())


def build_alias_edges(pages: DataFrame) -> DataFrame:
    """Return (source_url, target_url) edges for each page's canonical links, refresh redirects and normalized URL.

    Relative targets are resolved. Malformed ones, and those in comments and scripts, are ignored.
    """

    def extract_targets(urls: pa.Array, htmls: pa.Array) -> pa.Array:
        alias_urls = [
            list(_extract_alias_urls(url.as_py(), html.as_py()))
            for url, html in zip(urls, htmls)
        ]
        return pa.array(alias_urls, pa.list_(pa.string()))

    targets = F.arrow_udf(extract_targets, "array<string>").asNondeterministic()(
        clean_text("url"), clean_text("html")
    )
    html_edges = pages.filter(F.col("html").rlike(_ALIAS_HINT_PATTERN)).select(
        "url", F.explode(targets)
    )
    return html_edges.union(
        pages.select("url", extract_normalized_address(F.col("url")))
    ).toDF("source_url", "target_url")


def _parse_rules(rules: DataFrame) -> DataFrame:
    rule_url = F.concat(F.lit("://"), "rule")
    action = F.col("action")
    valid_action = F.when(action.isin(ALLOW, BLOCK), action).otherwise(
        F.raise_error("a rule must allow or block")
    )
    columns = [
        valid_action.alias("action"),
        extract_host(rule_url).alias("domain"),
        extract_path(rule_url).alias("prefix"),
    ]
    return (
        rules.dropna(subset=["action", "rule"])
        .select(*columns)
        .filter(F.col("domain") != "")
        .distinct()
    )


def _match_rules(
    addresses: DataFrame, rules: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``action`` for each distinct address that matches a rule.

    A large host has many pages and many rules, so joining them on domain alone would explode the row count. Instead,
    each path is truncated to the prefix lengths of its domain's rules and joined on (domain, prefix).
    """
    labels = F.split(extract_host(F.col("address")), r"\.")
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    parts = addresses.select(
        "address", labels.alias("labels"), extract_path(F.col("address")).alias("path")
    )
    depths = parts.withColumn(
        "depth",
        F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_depth)))),
    )
    domains = depths.withColumn(
        "domain", F.array_join(F.slice("labels", -F.col("depth"), F.col("depth")), ".")
    )
    prefix_lengths = workspace.materialize(
        rules.select("domain", F.length("prefix").alias("length")).distinct()
    )
    candidates = lookup_join(
        domains.select("address", "domain", "path"),
        broadcast_if_small(prefix_lengths),
        "domain",
        "inner",
    )
    prefixes = candidates.filter(F.col("length") <= F.length("path")).withColumn(
        "prefix", F.left("path", "length")
    )
    matches = lookup_join(
        prefixes, broadcast_if_small(rules), ["domain", "prefix"], "inner"
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action"
    )
    return (
        matches.groupBy("address")
        .agg(F.max(priority).alias("best"))
        .select("address", "best.rule", "best.action")
    )


def _propagate_alias_blocks(
    links: DataFrame, rule_matches: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each address whose alias group has a blocked address and no explicitly allowed one.

    ``alias_rule`` is the group's lexicographically smallest block rule.
    """
    components = connected_components(links, links, ["address"], workspace.materialize)
    components = workspace.materialize(
        components.select("address", "group_id").distinct()
    )
    verdicts = components.join(rule_matches, "address").groupBy("group_id")
    verdicts = verdicts.agg(
        F.bool_and(F.col("action") == BLOCK).alias("blocked"),
        F.min("rule").alias("alias_rule"),
    )
    return lookup_join(
        components, verdicts.filter("blocked"), "group_id", "inner"
    ).select("address", "alias_rule")


def filter_urls(pages: DataFrame, rules: DataFrame, edges: DataFrame) -> DataFrame:
    """Apply the rules to each (page_id, url) row and return ``page_id, host, path, rule, verdict, alias_rule, url``.

    ``rules`` has (action, rule) rows. A rule is a host and a path prefix, and matches URLs with that prefix on the host
    and its subdomains. The longest rule wins, and allow wins a tie. ``edges`` has (source_url, target_url) rows, such
    as the output of ``build_alias_edges`` and a crawler's redirects; the endpoints need not appear in ``pages``.

    A direct match always takes precedence. An unmatched URL is allowed unless it inherits the block in ``alias_rule``.
    A URL that is null or has no host has no rule and no aliases. Rules and edges with nulls are ignored, duplicate
    pages are preserved, and other columns are ignored. URLs are never truncated, and empty input returns no rows.
    """
    url = F.col("url")
    endpoints = edges.select(
        extract_address(F.col("source_url")).alias("one"),
        extract_address(F.col("target_url")).alias("other"),
    )
    with Workspace(pages.sparkSession) as workspace:
        # Model each edge as a node and its addresses as shared keys, so that addresses need no numeric ids.
        links = (
            endpoints.filter("one != other")
            .distinct()
            .withColumn("node", F.monotonically_increasing_id())
        )
        links = workspace.materialize(
            links.select("node", F.explode(F.array("one", "other")).alias("address"))
        )
        urls = pages.select("page_id", "url", extract_address(url).alias("address"))
        addresses = (
            urls.select("address").union(links.select("address")).dropna().distinct()
        )
        rule_matches = workspace.materialize(
            _match_rules(
                addresses, workspace.materialize(_parse_rules(rules)), workspace
            )
        )
        decisions = materialize(
            rule_matches.join(
                _propagate_alias_blocks(links, rule_matches, workspace),
                "address",
                "full",
            )
        )
    inherited_rule = F.when(F.col("rule").isNull(), F.col("alias_rule"))
    verdict = F.coalesce(
        "action", F.when(inherited_rule.isNull(), ALLOW).otherwise(BLOCK)
    )
    url_parts = [extract_host(url).alias("host"), extract_path(url).alias("path")]
    joined = lookup_join(urls, decisions, "address")
    return joined.select(
        "page_id",
        *url_parts,
        "rule",
        verdict.alias("verdict"),
        inherited_rule.alias("alias_rule"),
        "url",
    )
