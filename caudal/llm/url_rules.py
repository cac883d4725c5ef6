"""URL filtering against allowlists and blocklists of any size, using sort-merge range joins.

Reversing the labels of `example.net` gives `net.example.`, a prefix of the keys of all its
subdomains. The first prefix join finds the rule hosts that cover each URL. The second, keyed on
rule host and path, finds the rules whose path is a prefix of the URL's path. Each distinct
(host, path) pair is evaluated once, and neither side is broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.frames import preserve_other_columns, only
from caudal.llm.prefix_join import SEPARATOR, prefix_join
from caudal.llm.texts import ascii_lower, or_empty, utf8
from caudal.operators.joins import salted_join

VERDICTS = ("allow", "block")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_OR_LAST_DOT = r"^.*@|\.?(:\d*)?$"


@preserve_other_columns("url")
def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", bare_hosts: bool = False
) -> DataFrame:
    """Add the `host`, `path`, best-matching `rule` and `verdict` for each `url`.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased, and the path from
    there to `?` or `#`. A rule (`host`, `path`, `verdict`) matches its host and all subdomains when
    its path is a prefix of the URL's path. With `bare_hosts`, matching ignores the URL's userinfo,
    port and trailing dot in the host. The longest rule takes precedence, then the one with the
    longer host, then `block`. If no rule matches, `rule` is null and the verdict is `default`.

    Every row is returned. A null URL, or one without `://`, has an empty host and path and matches
    no rule. A rule with a null path matches all paths; one without a host or a valid verdict is
    ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    host, path = (
        F.regexp_extract(or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    matched_rules = _find_longest_matching_rules(
        pages.select("host", "path").distinct(), _normalize_rules(rules), bare_hosts
    )
    return salted_join(pages, matched_rules, ["host", "path"], "left").fillna(
        {"verdict": default}
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return (
        only(rules, "host", "path", "verdict")
        .filter((F.length("host") > 0) & F.col("verdict").isin(*VERDICTS))
        .groupBy(
            ascii_lower("host").alias("listed"), or_empty("path").alias("listed_path")
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _find_longest_matching_rules(
    urls: DataFrame, rules: DataFrame, bare_hosts: bool
) -> DataFrame:
    host = (
        F.regexp_replace("host", _USER_PORT_OR_LAST_DOT, "")
        if bare_hosts
        else F.col("host")
    )
    rule_host = F.col("listed")
    host_matches = prefix_join(
        urls.withColumn("key", _host_key(host)),
        rules.select("listed").distinct().withColumn("key", _host_key(rule_host)),
    )
    rule = F.concat("listed", "listed_path")
    rule_matches = prefix_join(
        host_matches.withColumn("key", _path_key(rule_host, "path")),
        rules.select(
            _path_key(rule_host, "listed_path").alias("key"),
            rule.alias("rule"),
            "verdict",
        ),
    )
    longest_match = F.max_by(
        F.struct("rule", "verdict"), F.struct(F.length("rule"), F.length(rule_host))
    )
    return (
        rule_matches.groupBy("host", "path")
        .agg(longest_match.alias("best"))
        .select("host", "path", "best.*")
    )


def _host_key(host: Column) -> Column:
    return utf8(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
    )


def _path_key(host: Column, path_col: str) -> Column:
    return F.concat(_host_key(host), F.lit(SEPARATOR), utf8(path_col))
