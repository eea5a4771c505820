"""The other addresses that a page declares for itself, read from its HTML with SQL functions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    when,
)

# Comments, scripts and styles are matched only to be passed over, since tags inside them mean nothing.
_LINK_AND_META_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|style\b.*?(?:</style|\z)|((?:link|meta)\s[^<>]*+)>)"
_CANONICAL = (
    r"""(?is)^link(?=.*?\srel\s*=\s*(?:["'](?:[^"']*\s)?)?canonical(?![\w-])).*?"""
    r"""\shref\s*=\s*(?:["']\s*)?([^"'\s]*)"""
)
_REFRESH = (
    r"""(?is)^meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?"""
    r"""\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*["']?)?([^"'\s]*)"""
)

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_URL_PARTS = r"(?s)^(.*?://[^/?#]*)([^?#]*)(.*)"


def extract_url_aliases(url: str, html: str) -> Column:
    """The absolute targets of the canonical links and refresh redirects of the page at ``url``."""

    def target(tag: Column) -> Column:
        found = concat(
            regexp_extract(tag, _CANONICAL, 1), regexp_extract(tag, _REFRESH, 1)
        )
        return replace(found, lit("&amp;"), lit("&"))

    tags = array_remove(regexp_extract_all(html, lit(_LINK_AND_META_TAGS), 1), "")
    return transform(
        array_remove(transform(tags, target), ""), lambda href: resolve(col(url), href)
    )


def resolve(base: Column, href: Column) -> Column:
    """The URL that ``href`` means on the page at ``base``, with ``.`` and ``..`` worked out."""
    origin, path = (regexp_extract(base, _URL_PARTS, part) for part in (1, 2))
    before = (
        when(href.rlike(_SCHEME), "")
        .when(href.startswith("//"), regexp_extract(base, _SCHEME, 0))
        .when(href.startswith("/"), origin)
        .when(href.startswith("?"), concat(origin, path))
        .when(href.startswith("#"), substring_index(base, "#", 1))
        .otherwise(concat(origin, regexp_replace(path, r"/[^/]*\z", ""), lit("/")))
    )
    absolute = concat(before, href)
    return when(absolute.contains("/."), _remove_dot_segments(absolute)).otherwise(
        absolute
    )


def _remove_dot_segments(url: Column) -> Column:
    def follow(walked: Column, segment: Column) -> Column:
        up = regexp_replace(walked, r"/[^/]*\z", "")
        return (
            when(segment == "/..", up)
            .when(segment == "/.", walked)
            .otherwise(concat(walked, segment))
        )

    origin, path, rest = (regexp_extract(url, _URL_PARTS, part) for part in (1, 2, 3))
    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/[^/]*"), 0
    )
    return concat(origin, aggregate(segments, lit(""), follow), rest)
