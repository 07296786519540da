"""URL filtering with a short list of hand-written rules, falling back to association rules mined from labelled URLs.

The mined rules form a classifier as in Liu, Hsu and Ma, "Integrating Classification and Association Rule Mining"
(1998). Everything here runs in the JVM.
"""

import string
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from lapledger.llm.columns import unique_column_name
from lapledger.operators.joins import skew_join
from lapledger.storage.folders import materialize

VERDICTS = ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
NON_LETTERS_PATTERN = r"[^\p{L}]+"
MINED_RULES_SCHEMA = "tokens array<string>, anchor string, verdict string, confidence double, support long"


class ListedRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    return translate(
        _extract_url_part(url_col, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url_col, 2)


def tokenize_url(url_col: str) -> Column:
    """Return the sorted distinct words of a URL's host, path and query, prefixed by component, e.g. `path:news`."""

    def prefixed_tokens(group_index: int, prefix: str) -> Column:
        words = array_remove(
            split(lower(_extract_url_part(url_col, group_index)), NON_LETTERS_PATTERN),
            "",
        )
        return transform(words, lambda word: concat(lit(prefix), word))

    return sort_array(
        array_distinct(
            concat(
                prefixed_tokens(1, "host:"),
                prefixed_tokens(2, "path:"),
                prefixed_tokens(3, "query:"),
            )
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    url_col: str = "url",
    blocked_col: str = "blocked",
    min_support: float = 0.005,
    min_count: int = 20,
    min_confidence: float = 0.7,
    max_tokens: int = 10,
) -> DataFrame:
    """Mine association rules from `tokens` to a `verdict`, using all URLs whose `blocked_col` flag is not null.

    A rule must reach `min_confidence` and be supported by at least `min_count` URLs and a `min_support` fraction of
    all URLs. A URL counts once per distinct verdict. A rule that is no more confident than a parent rule with one
    token fewer could never be selected, so it is pruned. All other rules are returned, with support and confidence
    computed over all tokens of all URLs. `anchor` is a rare token of the rule that serves as its index key.

    FP-growth enumerates every subset of a frequent basket, so it only gets URLs with up to `max_tokens` frequent
    tokens. Itemsets in longer URLs are mined level-wise. `max_tokens` only splits the work and does not affect the result.
    """
    verdict = when(col(blocked_col), BLOCK).when(~col(blocked_col), ALLOW)
    examples = (
        labelled_urls.select(col(url_col).alias("url"), verdict.alias("verdict"))
        .dropna()
        .distinct()
    )
    examples = materialize(examples.withColumn("tokens", tokenize_url("url")))
    min_support_count = max(min_count, min_support * examples.count())
    tokens = examples.select("url", "verdict", explode("tokens").alias("token"))
    frequent_tokens = materialize(
        tokens.groupBy("token").count().where(col("count") >= min_support_count)
    )
    tokens_by_frequency = expr(
        "sort_array(collect_list(struct(count, token))).token AS tokens"
    )
    urls = materialize(
        skew_join(tokens, frequent_tokens, "token")
        .groupBy("url", "verdict")
        .agg(tokens_by_frequency)
        .drop("url")
    )
    if urls.isEmpty():
        return labelled_urls.sparkSession.range(0).select(
            inline(array().cast(f"array<struct<{MINED_RULES_SCHEMA}>>"))
        )
    count_exprs = (count_if(col("verdict") == label).alias(label) for label in VERDICTS)
    verdict_counts = materialize(urls.groupBy("tokens").agg(*count_exprs))
    short_url_itemsets = _mine_frequent_itemsets(
        urls.where(size("tokens") <= max_tokens), min_support_count
    )
    itemset_dfs = [
        *short_url_itemsets,
        *_grow_frequent_itemsets(verdict_counts, min_support_count, max_tokens),
    ]
    itemsets = reduce(lambda acc, df: acc.union(df), itemset_dfs)
    anchored_itemsets = itemsets.groupBy(sort_array("items").alias("tokens")).agg(
        expr("min(items[0]) AS anchor")
    )
    rules = _compute_rule_metrics(verdict_counts, anchored_itemsets)
    strong_rules = materialize(
        rules.where(
            (col("support") >= min_support_count)
            & (col("confidence") >= min_confidence)
        )
    )
    return materialize(_prune_redundant_rules(strong_rules))


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    listed_rules: Sequence[ListedRule] = (),
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add `host`, `path`, the best matching listed `rule` and `mined_rule`, the latter's `confidence`, and `verdict`.

    The longest matching listed rule takes precedence, then the most confident mined rule whose tokens all occur in
    the URL, then `default`. Ties in length or confidence go to the blocking rule, then to the rule with higher
    support. A URL that is null or has no `://` gets an empty host and path and the default verdict.
    All rows are preserved, and existing columns with the output names are replaced.
    """
    best_rule_col = unique_column_name(pages, "best")
    tokenized = pages.select(
        struct("*").alias("page"), tokenize_url(url_col).alias("tokens")
    )
    best_rules = _select_best_rules(
        tokenized.select("tokens").distinct(), mined_rules
    ).toDF("tokens", best_rule_col)
    joined = skew_join(tokenized, best_rules, "tokens", "left").select(
        "page.*", best_rule_col
    )
    joined = joined.withColumns(
        {"host": extract_host(url_col), "path": extract_path(url_col)}
    )
    listed_rule = _match_longest_listed_rule(listed_rules)
    output_columns = {
        "rule": listed_rule["name"],
        "mined_rule": col(best_rule_col)["tokens"],
        "confidence": col(best_rule_col)["confidence"],
        "verdict": coalesce(
            listed_rule["verdict"], col(best_rule_col)["verdict"], lit(default)
        ),
    }
    return joined.withColumns(output_columns).drop(best_rule_col)


def _extract_url_part(url_col: str, group_index: int) -> Column:
    return coalesce(regexp_extract(url_col, URL_PARTS_PATTERN, group_index), lit(""))


def _mine_frequent_itemsets(
    urls: DataFrame, min_support_count: float
) -> Iterator[DataFrame]:
    """Use FP-growth to find `items` that occur with one verdict in at least `min_support_count` URLs, rarest token first."""
    baskets = urls.selectExpr("array_append(tokens, verdict) AS items")
    if (num_baskets := baskets.count()) and num_baskets >= min_support_count:
        itemsets = (
            FPGrowth(minSupport=(min_support_count - 1e-6) / num_baskets)
            .fit(baskets)
            .freqItemsets
        )
        with_antecedent = itemsets.withColumn(
            "antecedent", array_except("items", lit(list(VERDICTS)))
        )
        yield with_antecedent.where(
            "size(antecedent) BETWEEN 1 AND size(items) - 1"
        ).selectExpr("antecedent AS items")


def _grow_frequent_itemsets(
    verdict_counts: DataFrame, min_support_count: float, max_tokens: int
) -> Iterator[DataFrame]:
    """Yield, level by level, the frequent `items` found in URLs with over `max_tokens` tokens, rarest token first.

    Adding a token cannot raise an itemset's confidence if it excludes none of the itemset's URLs, or if those URLs all
    have the same verdict. The same holds for every superset, so these branches are pruned without losing any rule.
    """
    is_long = size("tokens") > max_tokens
    candidates = verdict_counts.withColumn(
        "items", explode(transform("tokens", lambda token: array(token)))
    )
    if verdict_counts.where(is_long).isEmpty():
        yield candidates.select("items").limit(0)
        return

    def filter_frequent(candidates: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(label).alias(label) for label in VERDICTS)
        totals = candidates.groupBy("items").agg(
            *sum_exprs, bool_or(is_long).alias("in_long")
        )
        supported = totals.where(
            col("in_long") & (greatest(*VERDICTS) >= min_support_count)
        )
        return supported.selectExpr(
            "items",
            f"{ALLOW} + {BLOCK} AS covered",
            f"least({ALLOW}, {BLOCK}) > 0 AS mixed",
        )

    level = materialize(filter_frequent(candidates))
    yield level.select("items")
    while not (frontier := level.where("mixed")).isEmpty():
        matches = _match_rules(
            verdict_counts,
            frontier.selectExpr(
                "items[0] AS anchor", "struct(items AS tokens) AS rule"
            ),
        )
        remaining_tokens = "slice(tokens, int(array_position(tokens, element_at(rule.tokens, -1))) + 1, size(tokens))"
        candidates = matches.selectExpr("*", f"explode({remaining_tokens}) AS added")
        extended = filter_frequent(
            candidates.withColumn("items", expr("array_append(rule.tokens, added)"))
        )
        subsets = extended.selectExpr(
            "*",
            "explode(transform(items, item -> array_remove(items, item))) AS parent",
        )
        parents = frontier.selectExpr("items AS parent", "covered AS parent_covered")
        more_selective = skew_join(subsets, parents, "parent").where(
            "covered < parent_covered"
        )
        level = materialize(
            more_selective.groupBy(*extended.columns)
            .count()
            .where("count = size(items)")
            .drop("count")
        )
        yield level.select("items")


def _compute_rule_metrics(verdict_counts: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Compute support and confidence per itemset and verdict, in `MINED_RULES_SCHEMA`.

    URLs with the same frequent tokens are matched only once.
    """
    matches = _match_rules(
        verdict_counts, itemsets.selectExpr("anchor", "struct(tokens) AS rule")
    )
    totals = matches.groupBy("rule", "anchor").agg(
        *(F.sum(label).alias(label) for label in VERDICTS)
    )
    return (
        totals.withColumn("covered", col(ALLOW) + col(BLOCK))
        .unpivot(["rule", "anchor", "covered"], list(VERDICTS), "verdict", "support")
        .selectExpr(
            "rule.tokens",
            "anchor",
            "verdict",
            "support / covered AS confidence",
            "support",
        )
    )


def _match_rules(token_sets: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join the exploded `tokens` to the rule index on `anchor`, keeping each `rule` whose tokens are all present."""
    candidates = skew_join(
        token_sets.selectExpr("*", "explode(tokens) AS anchor"), rule_index, "anchor"
    )
    return candidates.where("size(array_except(rule.tokens, tokens)) = 0")


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    subsets = rules.selectExpr(
        "*",
        "explode(transform(tokens, token -> array_remove(tokens, token))) AS parent",
    )
    parents = rules.selectExpr(
        "tokens AS parent", "verdict", "confidence AS parent_confidence"
    )
    grouped = skew_join(subsets, parents, ["parent", "verdict"], "left").groupBy(
        *rules.columns
    )
    non_redundant = grouped.agg(
        expr("coalesce(max(parent_confidence), 0) AS bar")
    ).where("confidence > bar")
    return non_redundant.drop("bar")


def _select_best_rules(token_sets: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Select the highest-priority matching rule for each token set."""
    sort_keys = [
        "-confidence AS doubt",
        f"verdict = '{ALLOW}' AS allows",
        "-support AS scarcity",
    ]
    rule_index = mined_rules.selectExpr(
        "anchor", f"struct({', '.join(sort_keys)}, tokens, verdict, confidence) AS rule"
    )
    return _match_rules(token_sets, rule_index).groupBy("tokens").agg(F.min("rule"))


def _match_longest_listed_rule(listed_rules: Sequence[ListedRule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    match_exprs = (
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            listed_rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW),
        )
    )
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
