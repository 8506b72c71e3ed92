"""Tests for URL filtering rules. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest

from skyledger.llm import url_filter
from skyledger.llm.queries import URL_LIST
from skyledger.llm.url_filter import ALLOW, BLOCK, ListedRule
from skyledger.operators import skew
from tests.builders import collect_sorted_tuples
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_URLS, table, with_conflicting_columns


def generate_labelled_urls(seed: int, count: int) -> list[tuple]:
    """Generate labelled URLs, blocking host `casino` or `free` plus `pills`, with 1% label noise."""
    rng, rows = random.Random(seed), []
    for n in range(count):
        host = rng.choice(["news", "shop", "free", "casino", "wiki"])
        path = rng.choice(["pills", "games", "books", "help"])
        should_block = host == "casino" or (host, path) == ("free", "pills")
        url = f"https://{host}.example.{rng.choice(['com', 'net'])}/{path}/{n}?ref={n % 3}"
        rows.append((url, BLOCK if should_block != (rng.random() < 0.01) else ALLOW))
    return rows


def run_rule_mining(spark, rows, **mining_options):
    labels_df = spark.createDataFrame(rows, "url string, label string")
    return url_filter.mine_rules(
        with_conflicting_columns(labels_df).withColumn("verdict", labels_df.label),
        **mining_options,
    )


def mine_rules_brute_force(
    rows: list[tuple], min_hits: int, min_confidence: float
) -> list[tuple]:
    """Return (tokens, support, confidence) for each minimal rule by enumerating frequent itemsets."""
    token_bitmaps = Counter()
    for n, (url, _) in enumerate(rows):
        parts = zip(
            ["host", "path", "query"], re.match(r".*//(.*?)/(.*)\?(.*)", url).groups()
        )
        tokens = {
            f"{name}:{w}" for name, part in parts for w in re.findall(r"\w+", part)
        }
        token_bitmaps.update(dict.fromkeys(tokens, 1 << n))
    blocked_bitmap = sum(
        1 << n for n, (_, verdict) in enumerate(rows) if verdict == BLOCK
    )
    frequent_itemsets = [([], -1)]
    for token in sorted(token_bitmaps):
        candidates = [
            ([*tokens, token], match_bitmap & token_bitmaps[token])
            for tokens, match_bitmap in frequent_itemsets
        ]
        frequent_itemsets += [
            pair
            for pair in candidates
            if (pair[1] & blocked_bitmap).bit_count() >= min_hits
        ]
    rules = []
    for tokens, match_bitmap in sorted(
        frequent_itemsets[1:], key=lambda pair: len(pair[0])
    ):
        hits = (match_bitmap & blocked_bitmap).bit_count()
        matches = match_bitmap.bit_count()
        if hits / matches >= min_confidence and not any(
            set(r[0]) < set(tokens) for r in rules
        ):
            rules.append((tokens, hits / len(rows), hits / matches))
    return sorted(rules)


def test_longest_matching_listed_rule_takes_precedence(spark):
    pages_df = with_conflicting_columns(
        table(spark, "pages", list(enumerate(EDGE_CASE_URLS)))
    )
    result_df = url_filter.apply_listed_rules(pages_df, URL_LIST)
    actual = collect_sorted_tuples(
        result_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == [
        (n, *plain.listed(url, URL_LIST)) for n, url in enumerate(EDGE_CASE_URLS)
    ]
    assert actual[4][1:] == ("www.example.org", "/es/É", "example.org/es/", BLOCK)


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, -1])
def test_mined_rules_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rows = generate_labelled_urls(1, 1500)
    rules_df = run_rule_mining(
        spark, [*rows, ("x://unlabelled/", None)], min_support=0.01, min_confidence=0.9
    )
    expected = mine_rules_brute_force(rows, 15, 0.9)
    assert_same_rows(
        collect_sorted_tuples(rules_df, "tokens", "support", "confidence"), expected
    )
    assert [rule[0] for rule in expected] == [
        ["host:casino"],
        ["host:free", "path:pills"],
    ]


@pytest.mark.parametrize("basket_tokens", [0, 9, 13])
def test_mines_all_rules_from_urls_with_many_tokens(spark, basket_tokens):
    rng, rows = random.Random(3), []
    for _ in range(600):
        words = rng.sample("abcdefghijklmnop", rng.randint(2, 13))
        should_block = {"a", "h", "p"} <= set(words) or {"n", "o"} <= set(words)
        url = f"x://host/{'/'.join(words)}?{'twin' * ('p' in words)}"
        rows.append((url, BLOCK if should_block else ALLOW))
    rules_df = run_rule_mining(spark, rows, min_count=60, basket_tokens=basket_tokens)
    expected = mine_rules_brute_force(rows, 60, 0.95)
    assert_same_rows(
        collect_sorted_tuples(rules_df, "tokens", "support", "confidence"), expected
    )
    assert ["path:a", "path:h", "query:twin"] in [rule[0] for rule in expected]


@pytest.mark.parametrize("basket_tokens", [0, 12])
def test_mines_and_applies_rule_with_many_tokens(spark, basket_tokens):
    url = "x://host/a/b/c/d/e"
    rows = [(url, BLOCK), *[(url.replace(f"/{word}", ""), ALLOW) for word in "abcde"]]
    rules_df = run_rule_mining(spark, rows * 10, basket_tokens=basket_tokens)
    assert collect_sorted_tuples(rules_df, "tokens", "confidence") == [
        ([f"path:{word}" for word in "abcde"], 1.0)
    ]
    pages_df = table(spark, "pages", [(n, url) for n, (url, _) in enumerate(rows)])
    assert_same_rows(
        collect_sorted_tuples(
            url_filter.classify_urls(pages_df, [], rules_df), "url", "verdict"
        ),
        rows,
    )


def test_search_prunes_tokens_that_exclude_no_allowed_urls(spark):
    blocked_urls = [
        "x://host/" + "/".join(str(n) for n in range(30) if n != omitted)
        for omitted in range(30)
    ]
    allowed_url = "x://host/" + "/".join(map(str, range(30)))
    assert run_rule_mining(
        spark, [(url, BLOCK) for url in blocked_urls] + [(allowed_url, ALLOW)] * 30
    ).isEmpty()


def test_classifies_unseen_urls_with_listed_rules_before_mined_rules(spark):
    held_out_rows = generate_labelled_urls(2, 500)
    rules_df = run_rule_mining(
        spark, generate_labelled_urls(1, 1500), min_confidence=0.9
    )
    pages_df = table(
        spark, "pages", [(None, url, verdict) for url, verdict in held_out_rows * 2]
    )
    classified_df = url_filter.classify_urls(
        with_conflicting_columns(pages_df), [], rules_df
    )
    assert (
        classified_df.count() == 1000
        and classified_df.where("verdict = html").count() >= 970
    )

    pages_df = table(
        spark, "pages", [(1, "x://casino.net/help/"), (2, "x://casino.net/"), (3, None)]
    )
    classified_df = url_filter.classify_urls(
        pages_df, [ListedRule(ALLOW, "net", "/help")], rules_df
    )
    assert collect_sorted_tuples(
        classified_df, "page_id", "rule", "mined_rule", "verdict"
    ) == [
        (1, "net/help", None, ALLOW),
        (2, None, ["host:casino"], BLOCK),
        (3, None, None, ALLOW),
    ]


def test_repeated_long_url_does_not_cause_combinatorial_explosion(spark):
    long_url = EDGE_CASE_URLS[-1]
    assert (
        run_rule_mining(
            spark, [(long_url, BLOCK), ("https://a.example/", ALLOW)] * 10
        ).count()
        == 5_000
    )
    assert run_rule_mining(spark, [(long_url, BLOCK), (long_url, ALLOW)] * 10).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [("https://a.example/", ALLOW)] * 9, [(None, BLOCK)] * 9]
)
def test_allows_all_urls_when_labels_are_uninformative(spark, rows):
    pages_df = table(spark, "pages", list(enumerate(EDGE_CASE_URLS)))
    classified_df = url_filter.classify_urls(pages_df, [], run_rule_mining(spark, rows))
    assert collect_sorted_tuples(classified_df, "verdict") == [(ALLOW,)] * len(
        EDGE_CASE_URLS
    )
