"""Test the token index against brute-force matching of every rule on every URL. All URLs are synthetic."""

import random
import re

import pytest

from airshed.errors import InvalidRequestError
from airshed.llm.queries import url_verdicts
from airshed.llm.url_filters import (
    index_by_rarest_token,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from airshed.operators import joins
from airshed.sql_text import load_reference_sql
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.corpus import with_conflicting_columns, write_corpus

EDGE_CASE_URLS = (
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/x?y#z",
    "http://example.com:8080/en/",
    "http://example.com?/en/",
    "http://example.net/es",
    "http://\N{KELVIN SIGN}Ä.net/fr/\n",
    "http://example.org/?to=http://example.com/en/",
    "http://example.org/x.net/es/",
    "http://casino-win.example.org/",
    "http://casinos.example.org/login",
    "http://example.org/a.ZIP",
    "http://example.org/a.zip/b",
)


def make_pattern_rules(spark, rows):
    return compile_pattern_rules(
        make_df(spark, rows, part="string", pattern="string", verdict="string")
    )


def make_site_rules(spark, rows):
    return compile_site_rules(
        make_df(spark, rows, host="string", path="string", verdict="string")
    )


def make_urls_df(spark, urls):
    return make_df(spark, zip(urls), url="string")


def test_verdicts_match_reference_sql_without_python_udfs_or_cross_joins(
    spark, sample_dir, tmp_path
):
    for data_dir in (
        sample_dir,
        write_corpus(tmp_path, {"pages": enumerate(EDGE_CASE_URLS * 2)}),
    ):
        result = url_verdicts(spark, data_dir)
        assert_matches_sql(result, data_dir, load_reference_sql(url_verdicts))
        assert not re.search(
            "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result)
        )


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_index_retrieves_every_matching_pattern(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(24)
    parts = ["ab", "C", "d1", "/", ".", "+"]
    urls = ["".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(500)]
    rules = [
        (
            rng.choice(["", "|"]),
            rng.choices([*parts, "^", "*"], k=5),
            rng.choice(["", "|"]),
        )
        for _ in range(80)
    ]

    def matches_rule(url: str, start: str, body: list[str], end: str) -> bool:
        regex = "".join(
            {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}.get(part, re.escape(part))
            for part in body
        )
        return bool(
            re.search(r"\A" * len(start) + regex + r"\Z" * len(end), url, re.IGNORECASE)
        )

    expected = [
        (url, "block" if any(matches_rule(url, *rule) for rule in rules) else "allow")
        for url in urls
    ]
    compiled_rules = make_pattern_rules(
        spark,
        [("url", start + "".join(body) + end, "block") for start, body, end in rules],
    )
    assert_rows_equal(
        apply_url_rules(make_urls_df(spark, urls), compiled_rules).select(
            "url", "verdict"
        ),
        expected,
    )
    assert 20 < sum(verdict == "block" for _, verdict in expected) < 480


def test_wildcards_avoid_catastrophic_backtracking_on_long_urls(spark):
    urls = ["ab/" * 50_000 + "c/x", "ab/" * 50_000 + "c"]
    result = apply_url_rules(
        make_urls_df(spark, urls),
        make_pattern_rules(spark, [("url", "ab*^ab*/ab*^c|", "block")]),
    )
    assert_rows_equal(
        result.select("url", "verdict"), zip(urls, ["allow", "block"], strict=True)
    )


def test_rules_are_indexed_by_rarest_url_token(spark):
    urls = make_urls_df(
        spark,
        [
            "http://www.example.com/shop/",
            "http://www.example.org/",
            "http://example.com/",
        ],
    )
    rules = make_site_rules(spark, [("www.example.com", "/shop/it", "block")]).union(
        make_pattern_rules(spark, [("url", "ads", "block")])
    )
    index = index_by_rarest_token(rules, urls)
    assert_rows_equal(
        index.select("name", "token"),
        [("www.example.com/shop/it", "shop"), ("ads", "")],
    )


def test_handles_rule_precedence_ties_and_conflicting_columns(spark):
    site_rules = make_site_rules(
        spark,
        [("a.org", None, "allow"), ("b.org", "/", "allow"), ("B.org", "/", "block")]
        * 2,
    )
    rules = site_rules.union(
        make_pattern_rules(
            spark, [("path", "^ads^", "block"), ("host", "|good.", "allow")]
        )
    )
    urls = [
        "x://a.org",
        "x://a.org/ads",
        "x://a.organic/",
        "x://b.org/",
        "x://c.org/ads",
        "x://good.org/ads",
    ]
    result = apply_url_rules(
        with_conflicting_columns(
            make_urls_df(spark, urls), "host", "VERDICT", "token", "best", "page"
        ),
        rules,
        "unsure",
    )
    expected = [
        ("a.org", "allow", None),
        ("a.org", "allow", None),
        (None, "unsure", None),
        ("b.org/", "block", None),
        (None, "block", "^ads^"),
        (None, "allow", "|good."),
    ]
    actual = result.select("url", "rule", "verdict", "pattern", "token", "best", "page")
    assert_rows_equal(
        actual,
        [(url, *row, *["mine"] * 3) for url, row in zip(urls, expected, strict=True)],
    )


def test_accepts_empty_tables_and_rejects_invalid_rules(spark):
    assert (
        apply_url_rules(
            make_urls_df(spark, []), make_site_rules(spark, [("org", "/", "block")])
        ).collect()
        == []
    )
    assert (
        apply_url_rules(make_urls_df(spark, ["x://a.org/"]), make_site_rules(spark, []))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(InvalidRequestError, match="2 URL rules"):
        apply_url_rules(
            make_urls_df(spark, []),
            make_site_rules(spark, [(None, "/", "block"), ("org", "/", "maybe")]),
        )
