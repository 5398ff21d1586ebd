"""URL filtering that follows redirects and canonical links, using only DataFrame operations.

URLs that redirect to each other or declare the same canonical page are aliases of one resource.
Blocking one blocks them all, so a blocked page cannot reappear under a different URL. Only an
explicit allow rule overrides an inherited block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import urls
from clickloom.llm.components import connected_components
from clickloom.llm.frames import column, restore_input_columns, nest_input_columns
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.sources.scratch import materialize_as_table

ALLOW, BLOCK = "allow", "block"


def extract_alias_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return a ``(source, target)`` row for each canonical link and meta refresh redirect."""
    tags = pages.select(
        column(url_col).alias("source"), F.explode(urls.head_tags(column(html_col)))
    )
    aliases = tags.select(
        "source", urls.extract_alias_url(F.col("col")).alias("alias")
    ).dropna()
    return aliases.select(
        "source", urls.resolve(F.col("alias"), F.col("source")).alias("target")
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``resource`` and ``blocked_by`` columns.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any
    subdomain by path prefix. The longest match applies, and allow wins ties. A row with no matching
    rule is blocked if any alias is, crawled or not; ``blocked_by`` then holds that alias's rule.
    ``links`` holds URL pairs, such as ``extract_alias_links`` output and crawler redirects.
    ``resource`` is the smallest normalized URL in the row's connected component.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. Rules and links
    with nulls are ignored, and duplicate rows get the same verdict.
    """
    links = materialize_as_table(links.toDF("source", "target"))
    endpoints = [urls.normal_address(F.col(name)) for name in links.columns]
    components = connected_components(links.select(*endpoints)).toDF(
        "address", "component"
    )
    all_urls = pages.select(column(url_col).alias("url")).union(
        links.selectExpr("explode(array(*))")
    )
    lookups = _match_rules(_with_url_parts(all_urls), rules), Lookup.from_stored(
        components, ["address"]
    )

    def classify(rows: DataFrame) -> DataFrame:
        resource = F.coalesce("component", "address")
        return attach_lookups(_with_url_parts(rows), *lookups).withColumn(
            "resource", resource
        )

    blocked = classify(all_urls).filter(f"ruling = '{BLOCK}'").groupBy("resource")
    inherited_blocks = Lookup.build(
        blocked.agg(F.min("rule").alias("inherited")), ["resource"]
    )

    classified = attach_lookups(
        classify(nest_input_columns(pages, column(url_col).alias("url"))),
        inherited_blocks,
    )
    verdict_cols = {
        "verdict": F.expr(
            f"coalesce(ruling, IF(inherited IS NULL, '{ALLOW}', '{BLOCK}'))"
        ),
        "blocked_by": F.expr(
            f"IF(ruling = '{ALLOW}', NULL, coalesce(rule, inherited))"
        ),
    }
    added_cols = ("host", "path", "rule", "verdict", "resource", "blocked_by")
    return restore_input_columns(classified.withColumns(verdict_cols), *added_cols)


def _with_url_parts(rows: DataFrame) -> DataFrame:
    extractors = {
        "host": urls.host_of,
        "path": urls.path_of,
        "address": urls.normal_address,
    }
    return rows.withColumns(
        {name: extract(F.col("url")) for name, extract in extractors.items()}
    )


def _match_rules(parsed_urls: DataFrame, rules: DataFrame) -> Lookup:
    """Build a lookup of the best ``rule`` and its ``ruling`` per matched ``host`` and ``path``.

    Join on host suffixes first, then on path prefixes of the lengths used by that suffix's rules.
    This avoids collecting all of a host's rules into one row, however many it has.
    """
    rules = materialize_as_table(
        rules.selectExpr("lower(host) AS suffix", "path AS prefix", "verdict")
        .dropna()
        .groupBy("suffix", "prefix")
        .agg(F.expr(f"bool_or(verdict = '{ALLOW}') AS allows"))
    )
    prefix_lengths = rules.groupBy("suffix").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    label_counts = rules.select(F.size(F.split("suffix", r"\."))).distinct()
    depths = {depth for (depth,) in label_counts.collect()}
    suffixes = F.array(
        *(F.substring_index("host", ".", -depth) for depth in sorted(depths | {1}))
    )
    host_suffixes = parsed_urls.select(
        "host", "path", F.explode(F.array_distinct(suffixes)).alias("suffix")
    )
    path_prefixes = (
        attach_lookups(host_suffixes, Lookup.build(prefix_lengths, ["suffix"]))
        .select("host", "path", "suffix", F.explode("lengths").alias("length"))
        .filter("length <= length(path)")
        .withColumn("prefix", F.left("path", "length"))
    )
    best_matches = (
        attach_lookups(path_prefixes, Lookup.from_stored(rules, ["suffix", "prefix"]))
        .filter("allows IS NOT NULL")
        .withColumn("rule", F.concat("suffix", "prefix"))
        .groupBy("host", "path")
        .agg(F.expr("max(struct(length(rule), allows, rule)) AS best"))
    )
    ruling_expr = f"IF(best.allows, '{ALLOW}', '{BLOCK}') AS ruling"
    matched_rules = materialize_as_table(
        best_matches.selectExpr("host", "path", "best.rule", ruling_expr)
    )
    return Lookup.from_stored(matched_rules, ["host", "path"])
