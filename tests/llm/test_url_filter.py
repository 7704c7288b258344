import random
import re

import pytest

from loadbay.llm import queries, sql
from loadbay.llm.url_filter import SiteRule, TermBlocklist, classify_urls
from tests.support import assert_rows, make_df


def make_urls_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url STRING")


def test_term_matching_agrees_with_brute_force_search(spark):
    blocklist = TermBlocklist(["abab"], {"a": 0.5, "ab": 1.0, "ba": 1.0, "a-b": 2.0})
    rng = random.Random(0)
    urls = [
        "".join(rng.choices("aaabbb--1é\n", k=rng.randrange(14))) for _ in range(3000)
    ]

    def build_expected_row(url):
        def find_matching_terms(terms):
            return sorted(t for t in terms if re.search(f"(?<![abé]){t}(?![abé])", url))

        strict = find_matching_terms(blocklist.strict)
        soft = find_matching_terms(blocklist.soft)
        is_blocked = strict or len(soft) > 1 and sum(map(blocklist.soft.get, soft)) >= 2
        return url, strict, soft, "block" if is_blocked else "allow"

    classified = classify_urls(make_urls_df(spark, urls), vocabulary=blocklist)
    actual = classified.select("url", "strict_terms", "soft_terms", "verdict")
    assert_rows(actual, map(build_expected_row, urls))


def test_first_rule_wins_length_ties_and_empty_blocklist_is_allowed(spark):
    rules = [SiteRule("allow", "org", "/ab"), SiteRule("block", "a.org")]
    classified = classify_urls(
        make_urls_df(spark, ["http://a.org/abc", "xxx"]), rules, TermBlocklist([], {})
    )
    assert_rows(
        classified.select("rule", "verdict"), [("org/ab", "allow"), (None, "allow")]
    )
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(classified, [SiteRule("deny", "org")])
