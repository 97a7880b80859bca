"""Tests for URL filtering against a linear scan of all rules. All hosts are synthetic."""

import random
import re

from proxylake.llm.url_filters import (
    SITE_RULES,
    index_rules,
    apply_url_rules,
    build_rule_table,
    url_verdicts,
)
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    assert_query_matches_sql,
    table,
    with_colliding_columns,
)


def reference_url_verdict(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def collect_url_verdicts(spark, urls, rules):
    pages_df = with_colliding_columns(
        table(spark, "url string, verdict int", [(url, 7) for url in urls])
    )
    rows = apply_url_rules(pages_df, build_rule_table(spark, rules)).collect()
    assert len(rows) == len(urls)
    assert_colliding_columns_preserved(rows)
    return {row.url: (row.host, row.path, row.rule, row.verdict) for row in rows}


def test_sample_pages_match_sql(spark, sample_dir):
    assert_query_matches_sql(spark, url_verdicts, sample_dir)


def test_indexed_lookup_matches_linear_scan(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(
            rng.choices(
                ["a", "ab", "b-c", "é", "example", "org", "com"], k=rng.randint(1, 3)
            )
        )
        return host, "".join(
            rng.choices(
                ["/", "/en", "/en/1", "/E.n", "/a+(b", "/\\E"], k=rng.randint(0, 2)
            )
        )

    rules = [
        *SITE_RULES,
        *(
            (*generate_host_and_path(), rng.choice(["allow", "block"]))
            for _ in range(150)
        ),
    ]
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://EXAMPLE.org",
        "x://example.org?/es/",
        "x://É.org/#/",
    ]
    urls += [
        "x://\n.org/",
        "x://notexample.org/es/",
        "x://example.org:80/es/",
        "x://a.net/?u=x://a.org/",
    ]
    urls += ["x://a.org/" + "en/" * 30_000, *["x://hot.com/de/", "x://hot.net"] * 1500]
    urls += ["http://" + "".join(generate_host_and_path()) for _ in range(600)]
    assert collect_url_verdicts(spark, urls, rules) == {
        url: reference_url_verdict(url, rules) for url in urls
    }


def test_wildcards_and_token_boundaries(spark):
    rules = [
        ("*^casino^*", None, "block"),
        (None, "/*track*.gif", "block"),
        ("a.test", "/", "unheard-of"),
    ]
    expected = {
        "x://best-casino.test/": "block",
        "x://casinos.test/": "allow",
        "x://a.test/casino/": "allow",
        "x://a.test/img/adtracker1.gif": "block",
        "x://track.test/a.gif": "allow",
    }
    assert {
        url: result[-1]
        for url, result in collect_url_verdicts(spark, list(expected), rules).items()
    } == expected


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    addresses_df = table(
        spark,
        "address string",
        [("a.shop.test/en/1",), ("b.shop.test/en/2",), ("b.shop.test/cart/",)],
    )
    blocklist = [("shop.test", "/cart/"), ("b.shop.test", "/car"), ("gone.test", "")]
    rules_df = build_rule_table(spark, [(*address, "block") for address in blocklist])
    token_by_rule = {
        row.claim.rule: row.token
        for row in index_rules(rules_df, addresses_df).collect()
    }
    assert token_by_rule == {"shop.test/cart/": "cart", "b.shop.test/car": "b"}


def test_empty_tables(spark):
    assert apply_url_rules(
        table(spark, "url string", []), build_rule_table(spark, SITE_RULES)
    ).isEmpty()
    assert collect_url_verdicts(spark, ["x://a.org/"], []) == {
        "x://a.org/": ("a.org", "/", None, "allow")
    }
