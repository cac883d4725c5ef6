import random
import re
from collections import Counter

from pyspark.sql import functions as F

from caudal.llm import queries
from caudal.llm.prefix_join import prefix_join
from caudal.llm.url_rules import judge_urls
from caudal.session import create_small_df
from tests.helpers import (
    assert_results_equal,
    get_sample_folder,
    settings,
    to_sorted_tuples,
)
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    run_reference_report,
    with_clashing_columns,
)


def make_pages_and_rules(spark, urls, rules):
    pages_df = create_small_df(
        spark, [(url,) for url in urls], "url string"
    ).repartition(3)
    return pages_df, create_small_df(
        spark, rules, "host string, path string, verdict string"
    )


def compute_expected_verdict(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return (
        url,
        host,
        path,
        *(max(matching_rules)[2:] if matching_rules else (None, "allow")),
    )


def test_nested_rules_across_partitions_match_brute_force(cluster):
    rng = random.Random(5)

    def generate_host_and_path(max_labels, max_segments):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/a", "/ab", "/ñ"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*generate_host_and_path(3, 2), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = ["http://" + "".join(generate_host_and_path(4, 4)) for _ in range(1000)] + [
        "ftp://B.A/a?x"
    ] * 500
    with settings(cluster, {"spark.sql.shuffle.partitions": "13"}):
        actual = to_sorted_tuples(
            judge_urls(*make_pages_and_rules(cluster, urls, rules))
        )
    assert Counter(actual) == Counter(
        compute_expected_verdict(url, rules) for url in urls
    )


def test_edge_case_urls(spark):
    urls = [
        None,
        None,
        "",
        "example.net/en/",
        "://",
        "http://example.net",
        "http://a.net?/en/",
    ]
    urls += [
        "HTTP://Sub.EXAMPLE.net/en/x#/de",
        "http://badexample.net/en/",
        "a://example.net/EN/",
    ]
    urls += [
        "x?u=http://org/fr/\n://net/",
        "http://internet/",
        "http://a.net/" + "x" * 500_000,
    ]
    actual = to_sorted_tuples(
        judge_urls(*make_pages_and_rules(spark, urls, queries.URL_RULES))
    )
    assert Counter(actual) == Counter(
        compute_expected_verdict(url, queries.URL_RULES) for url in urls
    )


def test_edge_case_rules_with_default_verdict_and_bare_hosts(spark):
    rules = [
        ("A.org", None, "allow"),
        (None, "/", "allow"),
        ("", "", "allow"),
        ("b.org", "", None),
    ]
    urls = ["http://a.org", "http://b.org/", "http://me@a.org.:80/x"]
    for bare_hosts, last_verdict in [(False, "block"), (True, "allow")]:
        verdicts_df = judge_urls(
            *make_pages_and_rules(spark, urls, rules),
            default="block",
            bare_hosts=bare_hosts,
        )
        assert [row[-1] for row in to_sorted_tuples(verdicts_df)] == [
            "allow",
            "block",
            last_verdict,
        ]


def test_empty_input_and_clashing_columns(spark):
    assert (
        judge_urls(*make_pages_and_rules(spark, [], queries.URL_RULES)).collect() == []
    )
    pages_df, rules_df = make_pages_and_rules(spark, ["http://a.net/"], [])
    pages_df = with_clashing_columns(pages_df, "host", "verdict")
    verdicts_df = judge_urls(pages_df, with_clashing_columns(rules_df))
    assert_clashing_columns_preserved(verdicts_df)
    assert to_sorted_tuples(verdicts_df.select("host", "rule", "verdict")) == [
        ("a.net", None, "allow")
    ]


def test_prefix_join_spreads_skewed_key_across_partitions(cluster):
    skewed_df = cluster.range(4000).withColumn("key", F.lit(b"hot key"))
    prefixes_df = create_small_df(
        cluster, [(b"hot", 1), (b"", 2), (b"hot keys", 3)], "key binary, n int"
    )
    partition_counts = (
        prefix_join(skewed_df, prefixes_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 8000
    assert max(row["count"] for row in partition_counts) < 3600


def test_url_verdicts_match_reference_sql(spark):
    folder = get_sample_folder("sf0.01")
    assert_results_equal(
        queries.url_verdicts(spark, folder),
        run_reference_report(folder, "url_verdicts"),
    )
