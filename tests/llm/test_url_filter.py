import random
import re

from pyspark.sql.functions import lit

from clerkwork.llm.queries import URL_RULE_SCHEMA, URL_RULES, url_verdicts
from clerkwork.llm.sql import URL_VERDICTS_SQL
from clerkwork.llm.url_filter import apply_url_rules
from clerkwork.schemas import BIGINT, TEXT, build_schema
from tests.support import assert_rows_equal, make_df


def run_url_filter(spark, urls, rules, **options):
    pages_df = make_df(spark, urls, build_schema(page_id=BIGINT, url=TEXT)).withColumns(
        {"host": lit(1), "rule": lit(2)}
    )
    return apply_url_rules(pages_df, make_df(spark, rules, URL_RULE_SCHEMA), **options)


def brute_force_verdict(page_id, url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return page_id, host, path, rule, verdict


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(9)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_segments):
        return "".join(
            rng.choices(["/", "/x", "/xy", "/é"], k=rng.randint(0, max_segments))
        )

    rules = [
        (random_host(3), random_path(2), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    urls = [
        (page_id, f"http://{random_host(5)}{random_path(4)}") for page_id in range(1500)
    ]
    urls += [(page_id, f"http://user{page_id}.a.a/") for page_id in range(1500, 2300)]
    assert_rows_equal(
        run_url_filter(spark, urls, rules, default="block"),
        [brute_force_verdict(*url, rules) for url in urls],
    )


def test_edge_case_urls_and_rules(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "HTTP://Blog.Example.COM/en/A?x=/y#z",
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?to=http://b.net/es/", "example.com", "", None, "allow"),
        (
            "http://É.net/fr/\n" + "x" * 100_000,
            "É.net",
            "/fr/\n" + "x" * 100_000,
            "net/fr/",
            "block",
        ),
        ("http://x.org", "x.org", "", "org", "block"),
    ] * 2
    rules = [
        *URL_RULES,
        (None, "/", "block"),
        ("", "", "block"),
        ("ORG", None, None),
        ("org", "", "allow"),
    ]
    assert_rows_equal(
        run_url_filter(spark, [(None, case[0]) for case in cases], rules),
        [(None, *case[1:]) for case in cases],
    )


def test_empty_tables(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []
    assert_rows_equal(
        run_url_filter(spark, [(1, "http://a/b")], []), [(1, "a", "/b", None, "allow")]
    )


def test_url_verdicts_query_matches_sql(spark, tables):
    tables.add_view("pages")
    tables.assert_matches(url_verdicts(spark, tables.path), URL_VERDICTS_SQL)
