"""URL classification by a curated list, falling back to association rules mined from labelled URLs.

FP-growth finds frequent itemsets of tokens among blocked URLs. Those with enough support and
confidence become rules. An inverted index keys each rule by its rarest token, so a URL is compared
only with the rules indexed under one of its own tokens.
"""

import functools
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.rows import ascii_lower, text_or_empty, temp_column_name, with_fields
from skyledger.operators.skew import broadcast_if_small, lookup_join
from skyledger.session import checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"

MINED_RULE_SCHEMA = (
    "key string, tokens array<string>, support double, confidence double"
)

_URL_PARTS = ("host", "path", "query")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class ListedRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str


def apply_listed_rules(pages: DataFrame, rules: Sequence[ListedRule]) -> DataFrame:
    """Add the `host` and `path` of `url`, plus the longest matching `rule` and its `verdict`.

    The host follows the first `://` and is lowercased (ASCII only). A null URL, or one without
    `://`, has an empty host and path. Block rules take precedence among rules of equal length. If
    no rule matches, rule and verdict are null. Existing columns with these names are overwritten
    and all others are preserved.
    """
    host, path = F.col("host"), F.col("path")
    parsed = with_fields(
        pages,
        F.struct(
            _extract_url_part("host").alias("host"),
            _extract_url_part("path").alias("path"),
        ),
    )
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        fields = F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        best_match = best_match.when(is_match, F.struct(*fields))
    return with_fields(parsed, best_match)


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.95,
    min_count: int = 5,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine block rules from `url` and `verdict`, returning rows of `MINED_RULE_SCHEMA`.

    A rule blocks any URL that contains all its `tokens`. Its `support` is the fraction of labelled
    rows that it correctly blocks (at least `min_count` rows), and its `confidence` is the fraction
    of its matches that are labelled blocked. Rules may have any number of tokens, but supersets of
    another rule are dropped. Rows without a verdict are ignored, duplicate rows all count, and the
    result is empty if no rows are blocked.

    FP-growth enumerates every subset of a recurring basket, so it only receives baskets of up to
    `basket_tokens` tokens. Longer ones are mined level-wise. This affects performance, not results.
    """
    baskets = labelled_urls.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
        _tokenize_url().alias("basket"),
        (F.col("verdict") == BLOCK).alias("blocked"),
        F.monotonically_increasing_id().alias("row"),
    )
    baskets = checkpoint_to_parquet(baskets, "url-baskets")
    blocked_count, total_count = baskets.agg(*_hit_and_match_counts()).first()
    min_hits = max(min_count, math.ceil(min_support * total_count), 1)
    if blocked_count < min_hits:
        return labelled_urls.sparkSession.createDataFrame([], MINED_RULE_SCHEMA)

    items = baskets.select("row", "blocked", F.explode("basket").alias("token"))
    frequent_tokens = checkpoint_to_parquet(
        _frequent_tokens(items, min_hits), "url-tokens"
    )
    confidence = (F.col("hits") / F.col("matches")).alias("confidence")
    is_rule = (F.col("hits") >= min_hits) & (confidence >= min_confidence)

    # A token that is a rule by itself cannot be in another minimal rule, so the search skips it.
    canonical_tokens = frequent_tokens.where(F.col("token") == F.col("stand_in"))
    low_confidence_tokens = canonical_tokens.where(~is_rule).select("token")
    blocked_baskets = (
        lookup_join(items.where("blocked"), low_confidence_tokens, ["token"], ["row"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("token")).alias("items"))
    )
    blocked_baskets = checkpoint_to_parquet(
        blocked_baskets.select("items"), "blocked-baskets"
    )

    def filter_by_support(itemsets: DataFrame) -> DataFrame:
        matched = _matches(
            baskets, _build_inverted_index(itemsets, frequent_tokens)
        ).groupBy("key", "tokens")
        return matched.agg(*_hit_and_match_counts()).where(F.col("hits") >= min_hits)

    itemsets = _generate_candidate_itemsets(
        blocked_baskets,
        min_hits,
        basket_tokens,
        lambda df: filter_by_support(df).where(~is_rule),
    )
    single_token_rules = canonical_tokens.where(is_rule).select(
        F.array("token").alias("tokens")
    )
    confident_rules = (
        filter_by_support(
            functools.reduce(DataFrame.union, itemsets, single_token_rules)
        )
        .where(is_rule)
        .select(
            "key", "tokens", (F.col("hits") / total_count).alias("support"), confidence
        )
    )
    confident_rules = checkpoint_to_parquet(confident_rules, "confident-url-rules")
    redundant = _matches(
        confident_rules.select(F.col("tokens").alias("basket")), confident_rules
    )
    redundant = (
        redundant.where(F.col("basket") != F.col("tokens"))
        .select("basket")
        .toDF("tokens")
    )
    minimal_rules = confident_rules.join(redundant, "tokens", "left_anti")
    return _build_inverted_index(
        _expand_equivalent_tokens(
            checkpoint_to_parquet(minimal_rules, "url-rules"), frequent_tokens
        ),
        frequent_tokens,
    )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify URLs with `apply_listed_rules`, falling back to `mined_rules` for unmatched URLs.

    An unmatched URL is blocked if a mined rule matches and allowed otherwise. Null URLs are
    allowed. `mined_rule` holds the tokens of the highest-confidence match. Duplicate rows get the
    same verdict, and empty input gives empty output.
    """
    classified = apply_listed_rules(pages, listed_rules)
    unmatched_urls = classified.where(F.col("rule").isNull()).select(
        "url", _tokenize_url().alias("basket")
    )
    url_col = temp_column_name()
    tokens_col = temp_column_name()
    blocked_urls = (
        _matches(unmatched_urls, mined_rules)
        .groupBy(F.col("url").alias(url_col))
        .agg(
            F.max(F.struct("confidence", "support", "tokens"))["tokens"].alias(
                tokens_col
            )
        )
    )
    blocked_urls = broadcast_if_small(
        checkpoint_to_parquet(blocked_urls, "blocked-urls")
    )
    mined_verdict = F.when(F.col(tokens_col).isNull(), ALLOW).otherwise(BLOCK)
    verdict_cols = {
        "verdict": F.coalesce("verdict", mined_verdict),
        "mined_rule": F.col(tokens_col),
    }
    joined = classified.join(blocked_urls, F.col("url") == F.col(url_col), "left")
    return joined.withColumns(verdict_cols).drop(url_col, tokens_col)


def _extract_url_part(part_name: str) -> Column:
    part = F.regexp_extract(
        text_or_empty("url"), _URL_PATTERN, _URL_PARTS.index(part_name) + 1
    )
    return ascii_lower(part) if part_name == "host" else part


def _tokenize_url() -> Column:
    """Return the distinct words and numbers of `url`, prefixed by URL part, as in `host:casino`."""

    def tokenize_part(part_name: str) -> Column:
        words = F.regexp_extract_all(
            ascii_lower(_extract_url_part(part_name)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part_name}:"), word))

    return F.array_distinct(F.concat(*map(tokenize_part, _URL_PARTS)))


def _hit_and_match_counts() -> tuple[Column, Column]:
    return F.count_if("blocked").alias("hits"), F.count("*").alias("matches")


def _frequent_tokens(items: DataFrame, min_hits: int) -> DataFrame:
    """Return each frequent `token` with its counts and `stand_in`, its smallest equivalent token.

    Equivalent tokens occur in exactly the same rows, like the words of a long repeated URL, and so
    produce the same rules. They are identified by a 128-bit hash of their row IDs.
    """
    row_set_hash = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "row")) for seed in range(2)]
    )
    return (
        items.groupBy("token")
        .agg(*_hit_and_match_counts(), row_set_hash.alias("rows"))
        .where(F.col("hits") >= min_hits)
        .withColumn("stand_in", F.min("token").over(Window.partitionBy("rows")))
        .drop("rows")
    )


def _generate_candidate_itemsets(
    baskets: DataFrame,
    min_hits: int,
    basket_tokens: int,
    select_low_confidence: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield DataFrames of sorted `tokens` covering every minimal rule found in `min_hits` baskets.

    Such an itemset occurs in the `items` of more than `slack` long baskets, or else of at least
    `min_hits - slack` short ones. `select_low_confidence` counts itemsets over all labelled rows
    and keeps those that meet the support threshold but not the confidence threshold.
    """
    is_long = F.size("items") > basket_tokens
    short_count, long_count = baskets.agg(
        F.count_if(~is_long), F.count_if(is_long)
    ).first()
    slack = min(long_count, min_hits // 2)
    if short_count >= min_hits - slack:
        # Subtract 0.5 so that floating-point rounding cannot raise the count threshold.
        model = FPGrowth(minSupport=(min_hits - slack - 0.5) / short_count).fit(
            baskets.where(~is_long)
        )
        yield model.freqItemsets.select(F.sort_array("items").alias("tokens"))
    if long_count > slack:
        yield from _mine_levelwise(
            baskets.where(is_long), slack + 1, select_low_confidence
        )


def _mine_levelwise(
    baskets: DataFrame,
    min_hits: int,
    select_low_confidence: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield the itemsets (`tokens`) of each size that occur in at least `min_hits` baskets.

    An itemset is extended only while it can still lead to a minimal rule.
    """
    candidates = baskets.groupBy("items").agg(F.count("*").alias("copies"))
    candidates = candidates.withColumns(
        {"tokens": F.array().cast("array<string>"), "last": F.lit("")}
    )
    remaining_items = F.filter("items", lambda item: item > F.col("last"))
    frontier = None
    while frontier is None or not frontier.isEmpty():
        candidates = candidates.withColumn("last", F.explode(remaining_items))
        candidates = candidates.withColumn(
            "tokens", F.array_append("tokens", F.col("last"))
        )
        itemset_counts = candidates.groupBy("tokens").agg(
            F.sum("copies").alias("copies")
        )
        frequent_itemsets = checkpoint_to_parquet(
            itemset_counts.where(F.col("copies") >= min_hits).drop("copies"), "itemsets"
        )
        yield frequent_itemsets
        false_positives = (F.col("matches") - F.col("hits")).alias("misses")
        low_confidence = select_low_confidence(frequent_itemsets).select(
            "tokens", false_positives
        )
        frontier = (
            low_confidence
            if frontier is None
            else _prune_redundant_itemsets(low_confidence, frontier)
        )
        frontier = checkpoint_to_parquet(frontier, "promising-itemsets")
        candidates = lookup_join(
            candidates, frontier.select("tokens"), ["tokens"], ["items"]
        )


def _prune_redundant_itemsets(
    itemsets: DataFrame, previous_level: DataFrame
) -> DataFrame:
    """Keep itemsets whose immediate subsets are all in `previous_level` with more false positives.

    A token that excludes no allowed row cannot raise the confidence of any superset either, so none
    of those supersets is a minimal rule.
    """
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    return (
        itemsets.withColumn("subset", F.explode(subsets))
        .join(previous_level.toDF("subset", "subset_misses"), "subset")
        .where(F.col("misses") < F.col("subset_misses"))
        .groupBy("tokens", "misses")
        .count()
        .where(F.col("count") == F.size("tokens"))
        .drop("count")
    )


def _expand_equivalent_tokens(
    rules: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Expand each rule into one row per combination of equivalent tokens."""
    max_tokens = rules.agg(F.max(F.size("tokens"))).first()[0] or 1
    token_cols = [f"token_{index}" for index in range(max_tokens)]
    for index, col_name in enumerate(token_cols):
        equivalents = frequent_tokens.select("stand_in", F.col("token").alias(col_name))
        rules = rules.withColumn("stand_in", F.get("tokens", index)).join(
            equivalents, "stand_in", "left"
        )
    tokens = F.sort_array(F.array_compact(F.array(*token_cols)))
    return rules.select(tokens.alias("tokens"), "support", "confidence")


def _build_inverted_index(itemsets: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Index each distinct row of `itemsets` by its rarest token, stored as `key`."""
    exploded = itemsets.withColumn("token", F.explode("tokens")).join(
        token_counts, "token"
    )
    rarest_token = F.min(F.struct("matches", "token"))["token"]
    indexed = exploded.groupBy(itemsets.columns).agg(rarest_token.alias("key"))
    return checkpoint_to_parquet(indexed.select("key", *itemsets.columns), "url-index")


def _matches(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of `baskets` to every rule whose `tokens` are all in its `basket`."""
    candidates = lookup_join(
        baskets.withColumn("key", F.explode("basket")), rules, ["key"], ["basket"]
    )
    return candidates.where(F.size(F.array_except("tokens", "basket")) == 0)
