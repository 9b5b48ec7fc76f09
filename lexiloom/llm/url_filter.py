"""Allow or block URLs using site rules, falling back to association rules mined from labelled URLs.

A mined rule is a set of URL tokens that predicts blocking. All processing runs in Spark SQL and MLlib.
"""

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.llm.columns import ascii_lower, unique_column_name, with_struct_fields
from lexiloom.operators.joins import join_lookup
from lexiloom.runtime.scratch import materialize, release

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_WORD_PATTERN = r"\p{L}{2,}"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule must match at least a ``min_support`` fraction of the blocked URLs, and no fewer than ``min_count``.
    Of all labelled URLs it matches, at least a ``min_confidence`` fraction must be blocked.

    FP-growth enumerates every subset of a frequent itemset, so blocked URLs with more than ``max_tokens`` frequent
    tokens are mined level by level instead. This only determines how the work is split, not the result.
    """

    min_support: float = 0.005
    min_count: int = 5
    min_confidence: float = 0.9
    max_tokens: int = 16


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's sorted distinct words, prefixed by component: ``host:shop``, ``path:cart``, ``query:ref``."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(_WORD_PATTERN), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.sort_array(
        F.array_distinct(
            F.concat(
                tokenize_part("host", 1),
                tokenize_part("path", 2),
                tokenize_part("query", 3),
            )
        )
    )


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine minimal blocking rules from a DataFrame with ``url`` and ``blocked`` columns.

    The result has ``tokens``, ``key`` (the rule's rarest token), ``support`` and ``confidence``. A rule is dropped if
    a proper subset of its tokens is already a rule. URLs are deduplicated, and those with conflicting labels count as
    blocked. Null URLs and labels are ignored. Empty input produces no rules.
    """
    urls = (
        labelled_urls.dropna(subset=["url", "blocked"])
        .groupBy("url")
        .agg(F.bool_or("blocked").alias("blocked"))
    )
    baskets = urls.groupBy(url_tokens(F.col("url")).alias("basket"))
    baskets = materialize(
        baskets.agg(F.count_if("blocked").alias("blocked"), F.count("*").alias("urls"))
    )
    count_aggs = _count_aggregates()
    num_blocked, num_urls = (count or 0 for count in baskets.agg(*count_aggs).first())
    min_count = max(config.min_count, config.min_support * num_blocked)

    confidence = F.col("blocked") / F.col("urls")
    # Confidence must also exceed the overall block rate (lift > 1), which any token reaches by chance.
    is_rule = (confidence >= config.min_confidence) & (
        confidence > num_blocked / max(num_urls, 1)
    )

    exploded = baskets.withColumn("token", F.explode("basket"))
    frequent_tokens = (
        exploded.groupBy("token").agg(*count_aggs).filter(F.col("blocked") >= min_count)
    )
    frequent_tokens = materialize(
        frequent_tokens.select(
            "token", is_rule.alias("alone"), F.col("urls").alias("reach")
        )
    )
    # A minimal multi-token rule cannot contain a token that is a rule by itself or that occurs in every URL.
    combinable_tokens = frequent_tokens.filter(
        ~F.col("alone") & (F.col("reach") < num_urls)
    )
    pruned_baskets = join_lookup(
        exploded.filter("blocked > 0"), combinable_tokens, ["token"], "left_semi"
    ).groupBy("basket", "blocked")
    pruned_baskets = materialize(
        pruned_baskets.agg(F.sort_array(F.collect_list("token")).alias("items")).drop(
            "basket"
        )
    )
    is_long = F.size("items") > config.max_tokens
    # An itemset either occurs in a long basket or has all its support in the short ones, so none is missed.
    itemsets = (
        frequent_tokens.filter("alone")
        .select(F.array("token").alias("tokens"))
        .union(_frequent_itemsets(pruned_baskets.filter(~is_long), min_count))
        .union(
            _mine_rules_by_level(
                pruned_baskets.filter(is_long),
                baskets,
                combinable_tokens,
                min_count,
                is_rule,
            )
        )
    )
    by_itemset = (
        itemsets.withColumn("token", F.explode("tokens"))
        .join(frequent_tokens, "token")
        .groupBy("tokens")
    )
    candidates = by_itemset.agg(
        F.min_by("token", F.struct("reach", "token")).alias("key")
    )

    confident = (
        _match_rules(baskets, candidates)
        .groupBy("tokens", "key")
        .agg(*count_aggs)
        .filter(is_rule)
    )
    support = F.col("blocked") / max(num_blocked, 1)
    rules = materialize(
        confident.select(
            "tokens", "key", support.alias("support"), confidence.alias("confidence")
        )
    )
    release(baskets, frequent_tokens, pruned_baskets)
    redundant = _match_rules(
        rules.select(F.col("tokens").alias("basket")), rules
    ).filter(F.size("tokens") < F.size("basket"))
    return rules.join(
        redundant.select(F.col("basket").alias("tokens")), "tokens", "left_anti"
    )


def filter_urls(
    pages: DataFrame, site_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add the ``host``, ``path``, matching site ``rule``, ``verdict`` and best ``mined_rule`` for each ``url``.

    ``site_rules`` has ``host``, ``path`` and ``verdict`` columns. A site rule matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest match wins; ties go to the longer host, then to blocking. If no
    site rule matches, a URL is blocked when a mined rule matches and allowed otherwise.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. URLs may have any length, and rows
    are evaluated independently. Empty input returns an empty DataFrame. Other columns are preserved, unless they share
    a name with an output column.
    """
    urls = materialize(pages.select("url").dropna().distinct())
    matches = _match_rules(
        urls.withColumn("basket", url_tokens(F.col("url"))), mined_rules
    )
    best_rule = F.max(
        F.struct("confidence", "support", F.array_join("tokens", " ").alias("name"))
    )
    mined_matches = matches.groupBy("url").agg(best_rule["name"].alias("mined_rule"))
    url_matches = _match_site_rules(urls, site_rules).join(mined_matches, "url", "full")
    url_matches = url_matches.select("url", F.struct("rule", "verdict", "mined_rule"))

    temp_name = unique_column_name(pages, "finding")
    url = F.col("url")
    match_col = F.col(temp_name)
    verdict = F.coalesce(
        match_col["verdict"],
        F.when(match_col["mined_rule"].isNull(), ALLOW).otherwise(BLOCK),
    )
    fields = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": match_col["rule"],
        "verdict": verdict,
    }
    result = F.struct(
        *(value.alias(field) for field, value in fields.items()),
        match_col["mined_rule"].alias("mined_rule"),
    )
    return with_struct_fields(
        join_lookup(pages, url_matches.toDF("url", temp_name), ["url"]), result
    ).drop(temp_name)


def _count_aggregates() -> tuple[Column, Column]:
    return F.sum("blocked").alias("blocked"), F.sum("urls").alias("urls")


def _frequent_itemsets(baskets: DataFrame, min_count: float) -> DataFrame:
    # FP-growth does not support weights, so replicate rows. Two explodes bound the array size for very common baskets.
    batches = baskets.withColumn(
        "done", F.explode(F.sequence(F.lit(0), F.col("blocked") - 1, F.lit(10_000)))
    )
    num_copies = F.least(F.col("blocked") - F.col("done"), F.lit(10_000)).cast("int")
    repeated = F.explode(F.array_repeat("items", num_copies))
    transactions = materialize(
        batches.hint("rebalance").select(repeated.alias("items"))
    )
    if (num_transactions := transactions.count()) < min_count:
        return transactions.select(F.col("items").alias("tokens")).limit(0)
    model = FPGrowth(minSupport=(min_count - 1e-6) / num_transactions).fit(transactions)
    return model.freqItemsets.select(F.sort_array("items").alias("tokens"))


def _mine_rules_by_level(
    long_baskets: DataFrame,
    baskets: DataFrame,
    combinable_tokens: DataFrame,
    min_count: float,
    is_rule: Column,
) -> DataFrame:
    """Return the ``tokens`` of minimal rules within the ``items`` of ``long_baskets``, counted over all ``baskets``.

    The search is Apriori-style: an itemset is extended only while it is frequent, is not yet a rule, and matches fewer
    URLs than each of its proper subsets. A subset that matches the same URLs could replace the itemset in any rule, so
    such a rule would not be minimal.
    """
    level = combinable_tokens.select(
        F.array("token").alias("tokens"), "token", "reach"
    ).toDF("tokens", "key", "urls")
    rules = level.select("tokens").limit(0)
    if long_baskets.isEmpty():
        return rules
    long_baskets = materialize(
        long_baskets.select(F.col("items").alias("basket")).distinct()
    )
    materialized = [long_baskets]
    while not level.isEmpty():
        extensions = _match_rules(long_baskets, level).withColumn(
            "token", F.explode(F.array_except("basket", "tokens"))
        )
        extensions = extensions.select(
            F.sort_array(F.array_append("tokens", F.col("token"))),
            "token",
            "key",
            "urls",
        ).distinct()
        supersets = (
            extensions.toDF("tokens", "token", "key", "urls")
            .groupBy("tokens")
            .agg(
                F.count("*").alias("parts"),
                F.min(F.struct(F.col("urls").alias("narrowest"), "key")).alias("part"),
            )
        )
        candidates = supersets.filter(F.col("parts") == F.size("tokens")).select(
            "tokens", "part.*"
        )
        counts = (
            _match_rules(baskets, candidates)
            .groupBy("tokens", "key", "narrowest")
            .agg(*_count_aggregates())
        )
        materialized.append(
            frequent := materialize(
                counts.filter(F.col("blocked") >= min_count).filter("urls < narrowest")
            )
        )
        rules = rules.union(frequent.filter(is_rule).select("tokens"))
        level = frequent.filter(~is_rule).select("tokens", "key", "urls")
    rules = materialize(rules)
    release(*materialized)
    return rules


def _match_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of its ``basket``, using an inverted index on ``key``.

    A bit signature prefilter rejects nearly all non-matching rules with the same key before tokens are compared.
    """
    probes = rows.withColumn("offered", _bit_signature("basket")).withColumn(
        "key", F.explode("basket")
    )
    joined = join_lookup(
        probes, rules.withColumn("needed", _bit_signature("tokens")), ["key"], "inner"
    )
    return joined.filter(
        "needed & ~offered = 0 and size(array_except(tokens, basket)) = 0"
    ).drop("offered", "needed")


def _bit_signature(tokens_col: str) -> Column:
    return F.expr(
        f"aggregate({tokens_col}, 0L, (bits, token) -> bits | shiftleft(1L, hash(token)))"
    )


def _match_site_rules(urls: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return the highest-precedence site ``rule`` and its ``verdict`` for each URL with a match."""
    rules = site_rules.dropna(subset=["host", "verdict"]).filter(F.col("host") != "")
    site = ascii_lower(F.col("host"))
    prefix = F.coalesce("path", F.lit(""))
    rules = rules.select(site.alias("site"), prefix.alias("prefix"), "verdict")
    max_depth = rules.agg(F.max(F.size(F.split("site", r"\.")))).first()[0] or 1
    parsed = urls.select(
        "url",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    host_matches = join_lookup(
        parsed.withColumn("site", F.explode(suffixes)), rules, ["site"], "inner"
    )
    rule = F.concat("site", "prefix")
    best = F.max(
        F.struct(
            F.length(rule),
            F.length("site"),
            F.col("verdict") == BLOCK,
            rule.alias("rule"),
            "verdict",
        )
    )
    best_matches = (
        host_matches.filter(F.startswith("path", "prefix"))
        .groupBy("url")
        .agg(best.alias("best"))
    )
    return best_matches.select("url", "best.rule", "best.verdict")


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
