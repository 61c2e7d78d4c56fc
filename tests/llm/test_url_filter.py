import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import collect_and_check_passthrough, with_conflicting_columns
from wiretone.llm import bloom_cascade, url_filter

RULES_SCHEMA = "host string, path string, verdict string"


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "unlisted", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize("rules_per_pass", [1000, 25])
def test_verdicts_match_brute_force(spark, rules_per_pass):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("xX/", k=3)))[: rng.randint(0, 4)]

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    rules += [("b.b", "/", "allow"), ("b.b", "/", "block")]
    urls = [
        "http://{}{}{}".format(
            *generate_host_and_path(), rng.choice(["", "?q=://a/", "#/x"])
        )
        for _ in range(600)
    ]
    urls += [
        None,
        "",
        "b.b/",
        "://",
        "x://B.B/",
        "x://É/x",
        "x://b.b:80/",
        "x://b.b/\n",
    ]
    urls += ["x://" + "a." * 50_000 + "b.b/"]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("a", "b", "block"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(url, "stale") for url in urls], "url string, verdict string"
        )
    )
    rules_df = spark.createDataFrame(rules + invalid_rules, RULES_SCHEMA)
    rows = collect_and_check_passthrough(
        url_filter.apply_url_rules(
            pages_df, rules_df, "url", "unlisted", rules_per_pass
        )
    )
    actual = Counter(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    )
    assert actual == Counter(reference_verdict(url, rules) for url in urls)


def test_empty_rules_return_default_verdict(spark):
    pages_df = spark.createDataFrame([("http://example.com/",)], "url string")
    result_df = url_filter.apply_url_rules(
        pages_df, spark.createDataFrame([], RULES_SCHEMA)
    )
    assert [tuple(row) for row in result_df.select("rule", "verdict").collect()] == [
        (None, "allow")
    ]


def test_bloom_cascade_is_exact_compact_and_needs_no_join(spark):
    universe_df = spark.range(100_000).select(
        col("id").cast("string").alias("key"), "id"
    )
    cascade = bloom_cascade.build_cascade(
        universe_df.filter("id % 50 = 0"), universe_df
    )
    assert (
        len(cascade) > 2 and 8 * sum(len(level.words) for level in cascade) < 3 * 2000
    )
    misclassified_df = universe_df.filter(
        bloom_cascade.is_member(cascade, col("key")) != (col("id") % 50 == 0)
    )
    assert misclassified_df.isEmpty()
    assert not re.search(
        "Join|Exchange|Python",
        misclassified_df._jdf.queryExecution().executedPlan().toString(),
    )
