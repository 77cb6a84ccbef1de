"""Filter URLs with block and allow rules that propagate to a page's aliases.

Redirects and canonical links indicate that two addresses serve the same page. They form the edges
of a graph, and a block propagates through its connected component, so a blocked page cannot
reappear under another address.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    startswith,
    struct,
    transform,
    translate,
    when,
)

from offblock.llm.components import connected_components
from offblock.llm.tables import store
from offblock.sources.workspace import temporary_dir

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|gclid|fbclid|msclkid)=[^&]*&?"

_ATTRIBUTE_PATTERN = r"""(?is)\s{}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
_CANONICAL_LINK_PATTERN = r"""<link(?=\s)[^<>]*\srel\s*=\s*["']?canonical\b[^<>]*>"""
_META_REFRESH_PATTERN = r"""<meta(?=\s)[^<>]*\shttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""
_COMMENT_OR_SCRIPT_PATTERN = (
    r"<!--.*?(?:-->|\z)|<(?:no)?script\b.*?(?:</(?:no)?script|\z)"
)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z."""
    host = _extract_after_scheme(url, "([^/?#]*)")
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_after_scheme(url, "[^/?#]*([^?#]*)")


def _extract_after_scheme(url: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(url, f"://{pattern}", 1), lit(""))


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each row of ``pages`` (``page_id``, ``url``, ``html``).

    A rule (``host``, ``path``, ``verdict`` of allow or block) matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest match wins, and allow takes precedence
    on a tie. A page with no matching rule is blocked if one of its aliases is blocked and none is
    explicitly allowed; otherwise it is allowed. Aliases come from canonical links, meta refresh
    tags, the crawl's ``redirects`` (``source``, ``target``) and ``_normalise_address``.

    The result has ``page_id``, ``host``, ``path``, the directly matching ``rule`` (host and path
    concatenated, or null), the ``verdict``, the ``alias_rule`` applied when there is no direct
    match, and ``alias_group``, the smallest address in the page's connected component.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed.
    Duplicate rows are preserved. A null rule path is treated as empty. Rules without a host or a
    valid verdict are ignored, as are other columns. Pages are scanned for links in full regardless
    of length, and empty input gives empty output.
    """
    url = col("url")
    with temporary_dir(pages.sparkSession, "urls") as temp_dir:
        parsed_pages = pages.select(
            "page_id",
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            _url_address(url).alias("node"),
            _extract_references(col("html")).alias("references"),
        )
        parsed_pages = store(parsed_pages, temp_dir)
        alias_edges = _extract_aliases(parsed_pages, redirects)
        edge_nodes = alias_edges.select(explode(array("node", "alias")))
        nodes = store(
            parsed_pages.select("node").union(edge_nodes).dropna().distinct(), temp_dir
        )
        normalised_edges = nodes.select("node", _normalise_address(col("node")))
        components = connected_components(alias_edges.union(normalised_edges), temp_dir)
        node_rules = nodes.join(_match_best_rules(nodes, rules), "node", "left").join(
            components, "node", "left"
        )
        node_rules = store(
            node_rules.withColumn("root", coalesce("root", "node")), temp_dir
        )
        winning_rule = F.max(struct("own.allows", "own.rule")).alias("shared")
        component_rules = (
            node_rules.filter("own IS NOT NULL").groupBy("root").agg(winning_rule)
        )
        verdicts = node_rules.join(store(component_rules, temp_dir), "root", "left")
        is_allowed = coalesce("own.allows", "shared.allows", lit(True))
        return store(
            parsed_pages.join(store(verdicts, temp_dir), "node", "left").select(
                "page_id",
                "host",
                "path",
                "own.rule",
                when(is_allowed, "allow").otherwise("block").alias("verdict"),
                when(col("own").isNull(), col("shared.rule")).alias("alias_rule"),
                col("root").alias("alias_group"),
            )
        )


def _url_address(url: Column) -> Column:
    """Return the URL from ``://`` onwards without its fragment, or null if it has no host."""
    path_and_query = _extract_after_scheme(url, "[^/?#]*([^#]*)")
    return concat(lit("://"), nullif(url_host(url), lit("")), path_and_query)


def _normalise_address(address: Column) -> Column:
    """Strip ``www.`` or ``m.``, tracking parameters, ``index.html`` and a trailing slash."""
    for pattern, replacement in (
        (r"\A://(?:www|m)\.(?=[^/?]*\.)", "://"),
        (_TRACKING_PARAM_PATTERN, ""),
        (r"[?&]\z", ""),
        (r"\A(://[^?]+?)/(?:index\.html?)?(?=\?|\z)", "$1"),
    ):
        address = regexp_replace(address, pattern, replacement)
    return address


def _extract_references(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"), r"(?is)url\s*=(.*)", 1
        )
        raw_target = when(
            tag.ilike("<link%"), _extract_attribute(tag, "href")
        ).otherwise(refresh_url)
        return replace(btrim(raw_target, lit("\"' \t\r\n")), lit("&amp;"), lit("&"))

    tags = regexp_extract_all(
        html,
        lit(
            f"(?is)(?=<)(?:{_COMMENT_OR_SCRIPT_PATTERN}|({_CANONICAL_LINK_PATTERN}|{_META_REFRESH_PATTERN}))"
        ),
    )
    return array_remove(transform(array_remove(tags, ""), extract_target), "")


def _extract_attribute(tag: Column, name: str) -> Column:
    return regexp_extract(tag, _ATTRIBUTE_PATTERN.format(name), 1)


def _extract_aliases(parsed_pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    exploded = parsed_pages.withColumn("reference", explode("references"))
    aliases = exploded.select(
        "node", _url_address(_resolve_reference(col("reference"))).alias("alias")
    )
    if redirects is not None:
        aliases = aliases.union(
            redirects.select(*map(_url_address, map(col, ["source", "target"])))
        )
    return aliases.dropna()


def _resolve_reference(reference: Column) -> Column:
    """Resolve a reference to an absolute URL against the page's ``host`` and ``path`` columns."""

    def apply_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(1)))
        dot_segment_cases = when(segment == "..", parent).when(segment == ".", segments)
        return dot_segment_cases.otherwise(array_append(segments, segment))

    origin = concat(lit("://"), "host")
    base_segments = split(regexp_replace("path", r"/[^/]*\z", ""), "/")
    reference_segments = split(regexp_extract(reference, "^[^?#]*", 0), "/")
    path = array_join(aggregate(reference_segments, base_segments, apply_segment), "/")
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:|#)"), None)
        .when(reference.startswith("//"), concat(lit(":"), reference))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), concat(origin, "path", reference))
        .otherwise(concat(origin, path, regexp_extract(reference, "(?s)[?#].*", 0)))
    )


def _match_best_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best rule for each address that has a match, as the struct column ``own``."""
    valid_rules = rules.filter(
        col("verdict").isin("allow", "block") & (col("host") != "")
    ).select(
        url_host(concat(lit("://"), "host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        (col("verdict") == "allow").alias("allows"),
    )
    parsed_nodes = nodes.select(
        "node", url_host(col("node")).alias("host"), url_path(col("node")).alias("path")
    )
    # A host suffix with more labels than the deepest rule domain can never match.
    max_depth = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(max_depth)))
    domains = parsed_nodes.withColumn("depth", explode(depths)).withColumn(
        "domain", expr("substring_index(host, '.', -depth)")
    )
    matches = domains.join(valid_rules, "domain").filter(startswith("path", "prefix"))
    rule = concat("domain", "prefix")
    priority = struct(length(rule).alias("length"), "allows", rule.alias("rule"))
    return matches.groupBy("node").agg(F.max(priority).alias("own"))
