"""Tests for URL filtering. All URLs, pages and rules are synthetic."""

from collections import Counter
from urllib.parse import urljoin

from pyspark.sql.functions import col, lit

from almoner.llm import queries, sql
from almoner.llm.page_links import extract_url_aliases, resolve
from almoner.llm.url_filter import apply_url_rules, build_rule_table
from tests.compare import assert_matches_sql
from tests.llm.rows import table

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_canonical_link_html(url):
    return f'<html><head><link rel="canonical" href="{url}"></head>'


def test_rules_handle_edge_case_urls(spark, without_python_tasks):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/1": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "HTTP://M.Example.COM/en/1?a=b#c": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://É.net/es/\ny://org/": ("É.net", "/es/\ny://org/", "net/es/", "block"),
        "://net/fr/#/x": ("net", "/fr/", "net/fr/", "block"),
        f"http://{'a.' * 50_000}net/fr/": (
            f"{'a.' * 50_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
    }
    pages_df = table(
        spark,
        2 * [(page_id or None, url, None) for page_id, url in enumerate(expected)],
        PAGE_SCHEMA,
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(
            ["host", "path", "rule", "verdict", "address", "targets"], lit("x")
        )
    )
    actual = apply_url_rules(
        pages_df, build_rule_table(spark, queries.URL_RULES)
    ).collect()
    assert Counter(row[:5] for row in actual) == {
        (n or None, *result): 2 for n, result in enumerate(expected.values())
    }


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, like_a_cluster, without_python_tasks
):
    pages = [
        ("block", "https://bad.test/a", ""),
        (
            "block",
            "https://mirror.test/1",
            make_canonical_link_html("http://BAD.test/a?utm_source=x#top"),
        ),
        (
            "block",
            "https://mirror.test/dir/2",
            '<meta http-equiv="refresh" content="0; url=../1">',
        ),
        (
            "allow",
            "https://good.test/3",
            make_canonical_link_html("//mirror.test/dir/2"),
        ),
        (
            "block",
            "https://behind-good.test/4",
            make_canonical_link_html("https://good.test/3"),
        ),
        ("block", "https://short.test/5", None),
        ("allow", "https://mirror.test/1?page=2", "<p>another page</p>"),
        ("allow", "https://loop.test/a", make_canonical_link_html("b")),
        ("allow", "https://loop.test/b", make_canonical_link_html("a")),
        (
            "allow",
            "https://quoted.test/",
            f"<!-- {make_canonical_link_html('https://bad.test/a')} -->",
        ),
        ("allow", None, make_canonical_link_html("https://bad.test/a")),
        (
            "block",
            "https://long.test/",
            "<p>text</p>" * 100_000
            + make_canonical_link_html("https://bad.test/uncrawled"),
        ),
        *(
            (
                "block",
                f"https://farm.test/{n}",
                make_canonical_link_html("https://hub.test/"),
            )
            for n in range(60)
        ),
    ]
    redirects = [
        ("http://short.test/5", "http://hub.test"),
        ("https://hub.test/", "https://bad.test/z"),
        (None, None),
    ]
    rules = [
        ("block", "bad.test/"),
        ("allow", "good.test"),
        ("block", "GOOD.test"),
        ("maybe", "loop.test"),
    ]
    rules_df = build_rule_table(spark, rules)
    pages_df = table(
        spark,
        [(page_id, url, html) for page_id, (_, url, html) in enumerate(pages)],
        PAGE_SCHEMA,
    )
    actual = (
        apply_url_rules(
            pages_df, rules_df, table(spark, redirects, "url string, target string")
        )
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in actual] == [verdict for verdict, _, _ in pages]
    assert all(
        row.blocked_by
        == ("bad.test/" if row.verdict == "block" and not row.rule else None)
        for row in actual
    )
    assert {row.alias_group for row in actual[:5]} == {"bad.test/a"}


def test_extracts_aliases_from_tag_syntax_variants(spark):
    expected = {
        "<LINK HREF='/a' REL=Canonical>": ["http://h.test/a"],
        '<link\nrel="alternate canonical" data-href="no" href=/b?x=1&amp;y=2 />': [
            "http://h.test/b?x=1&y=2"
        ],
        """<meta content="3;URL='c'" http-equiv=REFRESH>""": ["http://h.test/dir/c"],
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="canonical">': [],
        '<link rel="canonical" href=""><link rel="canonical">': [],
        f"<script>let a = '{make_canonical_link_html('/no')}'</script>{make_canonical_link_html('/d')}<!-- {make_canonical_link_html('/no')}": [
            "http://h.test/d"
        ],
    }
    pages_df = table(
        spark, [(0, "http://h.test/dir/page", html) for html in expected], PAGE_SCHEMA
    )
    assert (
        dict(pages_df.select("html", extract_url_aliases("url", "html")).collect())
        == expected
    )


def test_relative_link_resolution_matches_urljoin(spark):
    hrefs = "g ./g g/ /g //g/h ?y #s g?y/./x . .. ../g ../../../g g/../h https://o/../p".split()
    pairs = [
        (base, href) for base in ("http://a/b/c/d?q#f", "http://a") for href in hrefs
    ]
    actual = (
        table(spark, pairs, "base string, href string")
        .select("*", resolve(col("base"), col("href")))
        .collect()
    )
    assert all(
        url == urljoin(base, href) for base, href, url in actual if "//o/" not in href
    )
    assert {url for _, _, url in actual if "//o/" in url} == {"https://o/p"}


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            table(spark, [], PAGE_SCHEMA), build_rule_table(spark, queries.URL_RULES)
        ).count()
        == 0
    )
    page_df = table(spark, [(1, "http://a.test/", "")], PAGE_SCHEMA)
    assert (
        apply_url_rules(page_df, build_rule_table(spark, [])).first().verdict == "allow"
    )


def test_sample_page_verdicts_match_sql(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    direct_verdicts_df = verdicts_df.selectExpr(
        *verdicts_df.columns[:4], "if(blocked_by IS NULL, verdict, 'allow') AS verdict"
    )
    assert_matches_sql(direct_verdicts_df, medium_dir, sql.URL_RULE_MATCHES_SQL)
