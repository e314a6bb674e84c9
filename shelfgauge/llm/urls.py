"""Allow or block URLs by the longest matching rule, looked up in a broadcast trie."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    split,
    startswith,
    struct,
    transform,
    when,
)

from shelfgauge.llm.staging import BROADCAST_BYTES, BROADCAST_ROWS, store
from shelfgauge.llm.text import ascii_lower
from shelfgauge.llm.workers import prepare_workers, with_fields

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


class RuleMatch(NamedTuple):
    """A matching rule, ordered by precedence: total length, host length, then block over allow."""

    length: int
    host_length: int
    verdict: str
    rule: str


@dataclass(slots=True)
class _Node:
    labels: dict[str, "_Node"] = field(default_factory=dict)
    segments: dict[str, "_Node"] = field(default_factory=dict)
    # Rules keyed by the text after their path's last slash, a required prefix of the next segment.
    endings: dict[str, RuleMatch] = field(default_factory=dict)
    longest_ending: int = -1


class RuleTrie:
    """A trie of URL rules, keyed by reversed host labels and then by path segments."""

    def __init__(self, rules: Iterable[Row]) -> None:
        self._root = _Node()
        for rule in rules:
            node = self._root
            for label in reversed(rule.host.split(".")):
                node = node.labels.setdefault(label, _Node())
            *segments, last_segment = rule.path.split("/")
            for segment in segments:
                node = node.segments.setdefault(segment, _Node())
            match = RuleMatch(*rule.match)
            node.endings[last_segment] = max(
                match, node.endings.get(last_segment, match)
            )
            node.longest_ending = max(node.longest_ending, len(last_segment))

    def best(self, host: str, path: str) -> RuleMatch | None:
        matches = []
        segments = path.split("/")
        domain_node = self._root
        for label in reversed(host.split(".")):
            if (domain_node := domain_node.labels.get(label)) is None:
                break
            node = domain_node
            for segment in segments:
                for length in range(min(len(segment), node.longest_ending) + 1):
                    if match := node.endings.get(segment[:length]):
                        matches.append(match)
                if (node := node.segments.get(segment)) is None:
                    break
        return max(matches, default=None)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and its ``verdict`` to every row of ``pages``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path`` columns. A rule matches its
    host and all subdomains when its path is a prefix of the ``url`` path. The longest combined
    host and path takes precedence; ties go to the longer host, then to block over allow. If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased. The path ends before ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. Rows are evaluated independently,
    with no length limit. A null rule path is treated as empty, rules without a host are ignored,
    and a verdict other than allow or block raises an error.

    The size of the rules is checked first. If they exceed the broadcast limits, matching falls
    back to a join with the same result.
    """
    rules = _validate_rules(rules)
    rule_count, rule_bytes = rules.agg(
        count("*"), F.sum(octet_length("match.rule"))
    ).first()
    url = coalesce("url", lit(""))
    pages = pages.drop("rule", "verdict").withColumns(
        {
            "host": ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    can_broadcast = rule_count <= BROADCAST_ROWS.of(pages) and (
        rule_bytes or 0
    ) <= BROADCAST_BYTES.of(pages)
    matched_df = (
        _match_in_trie(pages, rules) if can_broadcast else _match_by_join(pages, rules)
    )
    return matched_df.withColumn("verdict", coalesce("verdict", lit(default)))


def _validate_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(
            format_string("a rule's verdict is neither allow nor block: %s", "verdict")
        )
    )
    match = struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        verdict.alias("verdict"),
        concat(host, path).alias("rule"),
    )
    rules_with_host = rules.filter(col("host") != "")
    return rules_with_host.select(
        host.alias("host"), path.alias("path"), match.alias("match")
    )


def _match_in_trie(pages: DataFrame, rules: DataFrame) -> DataFrame:
    spark = pages.sparkSession
    prepare_workers(spark)
    trie = spark.sparkContext.broadcast(RuleTrie(rules.collect()))

    @arrow_udf("rule string, verdict string")
    def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(trie.value.best, hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [(m.rule, m.verdict) if m else (None, None) for m in matches], _MATCH_TYPE
        )

    return with_fields(pages, find_best_rule("host", "path"), "rule", "verdict")


def _match_by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    best_rules = store(
        pages.select("host", "path")
        .distinct()
        .withColumn("domain", explode(_domain_suffixes(col("host"))))
        .join(rules.toDF("domain", "prefix", "match"), "domain")
        .filter(startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max("match").alias("match"))
        .select("host", "path", "match.rule", "match.verdict")
    )
    join_condition = (pages["host"] == best_rules["host"]) & (
        pages["path"] == best_rules["path"]
    )
    return pages.join(best_rules, join_condition, "left").drop(
        best_rules["host"], best_rules["path"]
    )


def _domain_suffixes(host: Column) -> Column:
    """Return an array of the host and all its parent domains."""
    labels = split(host, r"\.")
    return transform(
        labels, lambda _, i: array_join(F.slice(labels, -i - 1, i + 1), ".")
    )
