import itertools

import pytest

from closebook.llm import queries, url_filter
from closebook.llm.url_filter import UrlRule, build_trie, apply_url_rules, longest_match

CASES = [
    (
        "https://A.Example.ORG/es/X?q=/en/1",
        "a.example.org",
        "/es/X",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/123#top",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?to=http://x.com/de/", "example.org", "", None, "allow"),
    ("http://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
    (
        "http://x.com/de/" + "a/" * 50_000,
        "x.com",
        "/de/" + "a/" * 50_000,
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_handles_edge_case_urls_and_column_collisions(spark):
    pages = spark.createDataFrame(
        [(case[0], "stale", 1) for case in CASES], "url string, rule string, host int"
    )
    result_df = apply_url_rules(pages, queries.URL_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert [tuple(row) for row in result_df.collect()] == CASES
    assert apply_url_rules(pages.limit(0), queries.URL_RULES).count() == 0
    assert apply_url_rules(pages, [], default="block").filter(
        "verdict = 'block'"
    ).count() == len(CASES)


def test_trie_lookup_matches_brute_force():
    hosts = ["c", "b.c", "a.b.c", "ab.c", ""]
    paths = ["", "/", "/a", "/a/", "/ab", "/a/b", "//", "/a/bc/d"]
    all_rules = [
        UrlRule(*rule)
        for rule in itertools.product(("allow", "block"), hosts[:4], paths)
    ]
    for rules in (all_rules[::3], all_rules[1::5], all_rules):
        trie = build_trie(rules)
        for host, path in itertools.product(hosts, paths):
            matching_rules = [
                rule
                for rule in rules
                if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
            ]
            best_rule = max(
                matching_rules,
                key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule),
                default=None,
            )
            assert longest_match(trie, host, path) == (
                best_rule and (best_rule.host + best_rule.path, best_rule.verdict)
            )


def test_rejects_unknown_verdicts_and_oversized_rule_lists(spark, monkeypatch):
    pages = spark.createDataFrame([], "url string")
    with pytest.raises(ValueError, match="unknown verdicts"):
        apply_url_rules(pages, [UrlRule("deny", "org")])
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARACTERS", 10)
    with pytest.raises(ValueError, match="more than 10"):
        apply_url_rules(pages, queries.URL_RULES)
