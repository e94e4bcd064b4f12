"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import random

from quaymart.llm.pages.url_rules import drop_blocked, evaluate_url_rules
from quaymart.llm.queries import URL_RULES, url_verdicts
from tests.comparing import assert_matches_definition, collect_sorted_rows
from tests.llm.texts import uses_python_workers, table

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "host string, path string, verdict string"


def test_sample_verdicts_match_definition(spark, sample):
    verdicts_df = url_verdicts(spark, sample)
    assert_matches_definition(verdicts_df, "url_verdicts", sample)
    assert not uses_python_workers(verdicts_df)


def test_parses_and_evaluates_edge_case_urls(spark):
    expected_by_url = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/A?x=/y#z": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
        "http://É.network/\n": ("É.network", "/\n", None, "allow"),
        "x://org/fr/"
        + "😀" * 10**5: ("org", "/fr/" + "😀" * 10**5, "org/fr/", "allow"),
    }
    pages_df = table(
        spark, [*enumerate(expected_by_url), (0, None)], PAGE_SCHEMA
    ).selectExpr("*", "1 AS host", "map(1, 2) AS winner")
    verdicts_df = evaluate_url_rules(pages_df, spark.sql(URL_RULES))
    assert verdicts_df.columns == [*pages_df.columns, "path", "rule", "verdict"]
    actual = collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == [
        expected_by_url[None],
        *expected_by_url.values(),
    ]


def test_nested_rules_match_brute_force_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "13"})
    rng = random.Random(11)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/é", k=rng.randint(0, 5)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [generate_host_and_path() for _ in range(2000)] + [
        generate_host_and_path()
    ] * 1000

    def get_expected_match(host, path):
        matching_rules = (
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        )
        longest_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (longest_match[0] + longest_match[1], longest_match[2])
            if longest_match
            else (None, "block")
        )

    pages_df = table(
        spark,
        enumerate(f"https://{host}{path}" for host, path in url_parts),
        PAGE_SCHEMA,
    )
    verdicts_df = evaluate_url_rules(
        pages_df, table(spark, rules, RULE_SCHEMA), default="block"
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "rule", "verdict") == [
        (page_id, *get_expected_match(*parts))
        for page_id, parts in enumerate(url_parts)
    ]


def test_handles_incomplete_rules_and_empty_input(spark):
    pages_df = table(
        spark, [(1, "http://a.example"), (2, "http://b.example/")], PAGE_SCHEMA
    )
    rules_df = table(
        spark,
        [("A.example", None, "block"), (None, "/", "block"), ("b.example", "/", None)],
        RULE_SCHEMA,
    )
    assert collect_sorted_rows(drop_blocked(pages_df, rules_df)) == [
        (2, "http://b.example/")
    ]
    assert drop_blocked(pages_df, table(spark, [], RULE_SCHEMA)).count() == 2
    assert evaluate_url_rules(table(spark, [], PAGE_SCHEMA), rules_df).isEmpty()
