"""Apply URL allow and block rules that redirects and canonical links cannot bypass, using only DataFrame operations.

Rules are first matched directly against URLs. Redirects and canonical links then connect URLs into alias groups, and a
block propagates to every alias without a matching rule. An explicit allow is never overridden, but does not propagate,
so linking to an allowed page does not unblock anything.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    rtrim,
    sequence,
    startswith,
    struct,
    translate,
    when,
)

from almoner.llm.components import connected_components, relabel_nodes
from almoner.llm.page_links import extract_url_aliases
from almoner.llm.steps import job_steps, materialize
from almoner.sources.tables import create_literal_df

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"

# Tracking parameters identify the traffic source and never affect page content.
_TRACKING_PARAMS = r"(?<=[?&])(?:utm_[^&=]*|fbclid|gclid)=[^&]*&?"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a ``(host, path, verdict)`` DataFrame from pairs such as ``("block", "example.com/ads/")``."""
    rows = [
        (rule.partition("/")[0], "".join(rule.partition("/")[1:]), verdict)
        for verdict, rule in rules
    ]
    return create_literal_df(
        spark, rows, dict.fromkeys(("host", "path", "verdict"), "string")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each row of ``pages`` (``page_id, url, html``).

    The output columns are ``page_id, host, path, rule, verdict, alias_group, blocked_by``.

    A URL's host extends from its first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The
    path extends from there to ``?`` or ``#``. ``rules`` (``host, path, verdict``) can be any size. A rule matches its
    host and any subdomain when its path is a prefix of the URL's path. The longest ``rule`` (host plus path) takes
    precedence, and allow wins ties. A page with no matching rule is allowed unless one of its aliases is blocked, in
    which case ``blocked_by`` holds the blocking rule.

    Aliases come from canonical links and refresh tags in ``html``, and from ``redirects`` (``url, target``). Alias
    chains may include URLs that are not in ``pages``. URLs that differ only in scheme, fragment or tracking parameters
    normalize to the same address, and ``alias_group`` is the minimum address in the group.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Null or empty HTML declares
    no aliases, and long HTML is not truncated. Duplicate rows are preserved. Rules with a null host or a verdict other
    than allow or block are ignored; a null path is treated as empty. Other columns are ignored. Empty ``pages`` input
    returns an empty DataFrame.
    """
    with job_steps(pages.sparkSession, "url-filter") as steps:
        parsed = steps.save(
            pages.select(
                "page_id",
                *_parse_url("url"),
                extract_url_aliases("url", "html").alias("targets")
            )
        )
        links = parsed.select(
            "host", "path", "address", explode("targets").alias("target")
        )
        if redirects is not None:
            links = links.union(redirects.select(*_parse_url("url"), "target"))
        links = links.select(
            struct("host", "path", "address"), struct(*_parse_url("target"))
        ).toDF("one", "other")
        groups = connected_components(
            links.select("one.address", "other.address"), steps
        )

        linked_urls = links.select(inline(array("one", "other"))).distinct()
        host_paths = (
            parsed.select("host", "path")
            .union(linked_urls.select("host", "path"))
            .distinct()
        )
        rule_matches = steps.save(_match_rules(host_paths, rules))
        blocked_urls = linked_urls.join(
            rule_matches.where(col("ruled") == BLOCK), ["host", "path"]
        )
        blocked_groups = steps.save(
            relabel_nodes(blocked_urls, "address", groups)
            .groupBy("address")
            .agg(F.min("rule").alias("by"))
        )

        labeled = relabel_nodes(
            parsed.join(rule_matches, ["host", "path"], "left"), "address", groups
        )
        inherited_rule = when(isnull("rule"), col("by"))
        verdict = coalesce(
            "ruled", when(inherited_rule.isNotNull(), BLOCK).otherwise(ALLOW)
        )
        verdict_cols = (
            verdict.alias("verdict"),
            col("address").alias("alias_group"),
            inherited_rule.alias("blocked_by"),
        )
        return materialize(
            labeled.join(blocked_groups, "address", "left").select(
                "page_id", "host", "path", "rule", *verdict_cols
            )
        )


def _parse_url(url: str) -> tuple[Column, Column, Column]:
    """Parse a URL column into ``host``, ``path`` and a normalized ``address``, which is null if the host is empty."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, group)
        for group in (1, 2, 3)
    )
    host = _ascii_lower(host)
    query = rtrim(regexp_replace(query, _TRACKING_PARAMS, ""), lit("?&"))
    address = when(
        host != "", concat(host, when(path == "", "/").otherwise(path), query)
    )
    return host.alias("host"), path.alias("path"), address.alias("address")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _match_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(host, path, rule, ruled)`` with the highest-precedence rule for each matched host and path.

    Each host is expanded into its domain suffixes so that rules can be matched with an equi-join.
    """
    valid_rules = rules.where(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )

    def count_labels(column: str) -> Column:
        return regexp_count(column, lit(r"\.")) + 1

    max_labels = valid_rules.agg(F.max(count_labels("domain"))).first()[0] or 1
    depths = host_paths.withColumn(
        "depth", explode(sequence(lit(1), least(count_labels("host"), lit(max_labels))))
    )
    domains = depths.withColumn("domain", expr("substring_index(host, '.', -depth)"))
    matches = domains.join(valid_rules, "domain").where(startswith("path", "prefix"))
    rule = concat("domain", "prefix")
    precedence = struct(
        -length(rule), col("verdict").alias("ruled"), rule.alias("rule")
    )
    best_matches = matches.groupBy("host", "path").agg(F.min(precedence).alias("best"))
    return best_matches.select("host", "path", "best.rule", "best.ruled")
