"""Test URL classification against a brute-force scan of all rules. All URLs are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from riskloom.llm.jobs import SITE_RULES, filter_page_urls
from riskloom.llm.url_filter import RULES_SCHEMA, classify_urls
from riskloom.llm.urls import canonical_url
from riskloom.session import create_local_dataframe
from tests.llm.made_up import sort_null_safe, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, row string"
HOSTS = [
    "",
    *"com Example.COM a.www.example.com notexample.com x.net x.net:80 É.org".split(),
]
PATHS = (
    "",
    "/",
    "/en/1?x=/es/",
    "/EN/",
    "/en",
    "/es/a#b",
    "?/fr/",
    "/fr/http://y.com/",
)
URLS = [None, "", "example.com/en/", f"https://{'a.' * 5000}net/es/{'b' * 50_000}"]
URLS += [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]


def make_pages(spark, rows):
    return create_local_dataframe(spark, [(*row, "kept") for row in rows], PAGE_SCHEMA)


def expected_filter_result(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(site + prefix), site + prefix, verdict)
        for verdict, site, prefix in SITE_RULES
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


@pytest.mark.parametrize("max_filter_bytes", [1024**2, 8], ids=["roomy", "full"])
def test_verdicts_are_exact_regardless_of_filter_saturation(
    spark, max_filter_bytes, as_if_large
):
    rows = [*enumerate(URLS), (7, URLS[7]), (None, URLS[14])]
    blocklist = [(f"http://site.org/{n}",) for n in range(0, 2000, 2)]
    lookup_rows = [(1000 + n, f"https://www.site.org/{n}/#top") for n in range(50)]
    classified_df = classify_urls(
        make_pages(spark, rows + lookup_rows),
        create_local_dataframe(
            spark, [*SITE_RULES, *SITE_RULES, (None, "org", "/")], RULES_SCHEMA
        ),
        create_local_dataframe(
            spark,
            [*blocklist, (None,), ("no url",), ("https://com/EN/",)],
            "url string",
        ),
        max_filter_bytes=max_filter_bytes,
    )
    expected = [(page_id, *expected_filter_result(url)) for page_id, url in rows]
    expected += [
        (n, *expected_filter_result(url)[:3], "allow" if n % 2 else "block")
        for n, url in lookup_rows
    ]
    assert collect_sorted_tuples(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == sort_null_safe(expected)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = create_local_dataframe(
        spark, [("allow", "a.org", "/"), ("block", "org", "/bb")], RULES_SCHEMA
    )
    classified_df = classify_urls(make_pages(spark, [(1, "http://a.org/bbc")]), rules)
    assert collect_sorted_tuples(classified_df, "rule", "verdict") == [
        ("org/bb", "block")
    ]


def test_normalizes_urls_to_canonical_form(spark):
    canonical_by_url = {
        "HTTP://user@WWW.Site.org.:80//a//b/index.html#top": "site.org/a/b",
        "http://site.org/a?utm_source=x&z=1&a=2": "site.org/a?a=2&z=1",
        "https://m.site.org/?ref=x": "site.org",
        "https://site.org:8080/A?referrer=x": "site.org:8080/A?referrer=x",
        "site.org/a": None,
    }
    pages = make_pages(spark, enumerate(canonical_by_url))
    assert (
        dict(pages.select("url", canonical_url(F.col("url"))).collect())
        == canonical_by_url
    )


def test_empty_pages_and_empty_rules(spark):
    empty_rules = create_local_dataframe(spark, [], RULES_SCHEMA)
    assert classify_urls(make_pages(spark, []), empty_rules).isEmpty()
    classified_df = classify_urls(
        make_pages(spark, [(1, "http://a.net/es/")]), empty_rules
    )
    assert classified_df.first().verdict == "allow"


def test_job_reads_blocklist_from_text_files(spark, tmp_path):
    rows = [(1, "https://a.org/x/"), (2, "https://a.org/y")]
    make_pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    (tmp_path / "list.txt").write_text("http://www.a.org/x\n")
    classified_df = filter_page_urls(spark, str(tmp_path), str(tmp_path / "list.txt"))
    assert collect_sorted_tuples(classified_df, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]
