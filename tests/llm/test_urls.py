import random

import pytest
from pyspark.errors import PySparkException

from shelfgauge.llm.queries import URL_RULES
from shelfgauge.llm.urls import apply_url_rules
from tests.llm.support import create_df, with_extra_columns
from tests.support.compare import values
from tests.support.plans import get_physical_plan


def create_rules_df(spark, rules):
    return create_df(spark, "verdict string, host string, path string", rules)


def create_pages_df(spark, urls):
    return create_df(spark, "page_id long, url string", enumerate(urls))


def test_longest_matching_rule_takes_precedence(spark, either_join):
    long_path = "/es/" + "x/" * 100_000
    cases = [
        (
            "HTTP://WWW.Example.COM/en/?#",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/en", "example.com", "/en", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("https://example.com?to=/en/", "example.com", "", None, "allow"),
        ("ftp://a.net/fr/?u=http://b.com/", "a.net", "/fr/", "net/fr/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("://É.net/es/\nx", "É.net", "/es/\nx", "net/es/", "block"),
        (f"http://net{long_path}", "net", long_path, "net/es/", "block"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")],
    ]
    pages_df = create_pages_df(spark, [case[0] for case in cases])
    pages_df = with_extra_columns(
        pages_df, "host", "path", "rule", "verdict", "match", "domain"
    )
    result_df = apply_url_rules(pages_df, create_rules_df(spark, URL_RULES)).orderBy(
        "page_id"
    )
    assert result_df.select("url", "host", "path", "rule", "verdict").collect() == cases
    assert set(values(result_df, "match")) == {"extra"}


def test_verdicts_match_brute_force_for_random_rules(spark, either_join):
    rng = random.Random(5)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))

    def generate_path():
        return "".join(["/", *rng.choices("/xy", k=4)])[: rng.randint(0, 5)]

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(80)
    ]
    urls = [(generate_host(), generate_path()) for _ in range(400)]

    def get_expected_match(host, path):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matching_rules)[2:] if matching_rules else ("block", None)

    pages_df = create_pages_df(spark, [f"http://{host}{path}" for host, path in urls])
    result_df = apply_url_rules(
        pages_df, create_rules_df(spark, rules), default="block"
    ).orderBy("page_id")
    assert result_df.select("verdict", "rule").collect() == [
        get_expected_match(*url) for url in urls
    ]


def test_handles_edge_case_rules_and_empty_tables(spark):
    pages_df = create_pages_df(spark, ["http://a.org"])
    rules = [("allow", "A.org", None), ("block", "a.org", ""), ("allow", None, "/")]
    result_df = apply_url_rules(pages_df, create_rules_df(spark, rules))
    assert "Exchange" not in get_physical_plan(result_df)
    assert values(result_df, "rule", "verdict") == [("a.org", "block")]
    assert values(
        apply_url_rules(pages_df, create_rules_df(spark, [])), "rule", "verdict"
    ) == [(None, "allow")]
    assert (
        apply_url_rules(
            create_pages_df(spark, []), create_rules_df(spark, rules)
        ).collect()
        == []
    )
    with pytest.raises(PySparkException, match="neither allow nor block"):
        apply_url_rules(pages_df, create_rules_df(spark, [("deny", "a.org", "/")]))
