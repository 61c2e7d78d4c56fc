"""Allow or block URLs by host and path, using Bloom filter cascades to avoid a join with the rules table."""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)

from wiretone.llm.bloom_cascade import build_cascade, is_member
from wiretone.llm.frames import unused_name
from wiretone.plans.workspace import materialize

HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default_verdict: str = "allow",
    rules_per_pass: int = 1_000_000,
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule` (null if none) and `verdict`.

    `rules` has columns `host`, `path` and `verdict` (allow or block). A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule wins, with ties broken by the longer host, and a rule
    listed with both verdicts blocks. Unmatched URLs get `default_verdict`. Host matching is ASCII case-insensitive.

    A URL that is null or lacks `://` has an empty host and path and matches nothing. Rules with no host, an invalid
    verdict or a path missing its leading slash are ignored; a null path is treated as empty. Duplicate pages are
    preserved, and either DataFrame may be empty.

    Pages are never shuffled. Rules are shipped with the tasks as cascades of a few bytes per rule, and rule sets
    larger than `rules_per_pass` are applied in multiple passes.
    """
    url = coalesce(col(url_column), lit(""))
    host, path = (regexp_extract(url, HOST_PATH_PATTERN, group) for group in (1, 2))
    valid_rules = _prepare_rules(rules)
    num_passes = max(1, math.ceil(valid_rules.count() / rules_per_pass))
    best_col = unused_name("best")
    df = pages.withColumns(
        {"host": _ascii_lower(host), "path": path, best_col: lit(None)}
    )
    for pass_index in range(num_passes):
        if pass_index:
            df = materialize(df, "judged-urls")
        pass_rules = valid_rules.filter(
            pmod(F.hash("key"), lit(num_passes)) == pass_index
        )
        df = df.withColumn(
            best_col,
            greatest(col(best_col), _best_rule(df.select("host", "path"), pass_rules)),
        )
    verdict = coalesce(col(best_col)["verdict"], lit(default_verdict))
    return df.withColumns({"rule": col(best_col)["rule"], "verdict": verdict}).drop(
        best_col
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's `key`, `verdict` and shape: its number of host `labels` and its `path_length`."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid = rules.filter(
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin("allow", "block")
    )
    return valid.select(
        concat(host, path).alias("key"),
        "verdict",
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
    )


def _best_rule(urls: DataFrame, rules: DataFrame) -> Column:
    """Return the best matching rule for each `host` and `path` in `urls` as a struct ordered by precedence, or null."""
    # Safe to collect: the number of distinct shapes is bounded by the longest rule, regardless of the rule count.
    shapes_json = rules.agg(
        to_json(collect_set(struct("labels", "path_length")))
    ).first()[0]
    candidate_keys = transform(
        from_json(lit(shapes_json), "array<struct<labels: int, path_length: int>>"),
        lambda shape: concat(
            call_function("substring_index", col("host"), lit("."), -shape["labels"]),
            left("path", shape["path_length"]),
        ),
    )
    rule_cascade = build_cascade(
        rules, urls.select(explode(candidate_keys).alias("key"))
    )
    block_cascade = build_cascade(rules.filter(col("verdict") == "block"), rules)

    def to_ranked_rule(key: Column) -> Column:
        return struct(
            length(key).alias("length"),
            length(substring_index(key, "/", 1)).alias("host_length"),
            key.alias("rule"),
            when(is_member(block_cascade, key), "block")
            .otherwise("allow")
            .alias("verdict"),
        )

    return array_max(
        transform(
            F.filter(candidate_keys, lambda key: is_member(rule_cascade, key)),
            to_ranked_rule,
        )
    )
