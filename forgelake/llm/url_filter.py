"""Apply any number of allow and block rules to URLs using a sort-merge range join.

The join key is the reversed host: ``www.example.net`` becomes ``net.example.www.``. A domain and its subdomains then
form one key interval, and these intervals nest. URLs and rules are sorted together by key and matched in a single
pass that keeps only a stack of the enclosing domains' rules in memory.

Key ranges are processed in parallel. Each rule is replicated to every range its interval overlaps, and URL keys are
salted with a hash suffix to spread a skewed host across many ranges.

A host with too many rules would overflow the stack and be too costly to replicate. For such hosts, the path is appended
to the join key, giving each rule its own narrow interval, and the rules are matched in a second range join.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    shiftleft,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from forgelake.llm.expressions import ascii_lower, sanitize_text
from forgelake.llm.ranges import RANGE_COLUMN, RangePartitioner
from forgelake.operators.joins import lookup
from forgelake.operators.tasks import Batches, map_batches
from forgelake.sources.scratch import Snapshot, materialize, snapshot

ALLOW, BLOCK = "allow", "block"
MAX_STACKED_RULES = 10_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_SCHEMA = pa.schema(
    [("verdict", pa.string()), ("host", pa.string()), ("path", pa.string())]
)
_DECISION_COLUMNS = ("precedence", "rule", "verdict")
_NO_DECISION = (None, None, None)

Decision = tuple[int, str, str] | tuple[None, None, None]


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame for :func:`apply_url_rules` from a small list of (verdict, host, path) tuples."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_RULE_SCHEMA.names, rule)) for rule in rules], _RULE_SCHEMA
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bare_hosts: bool = False,
    id_column: str = "page_id",
    url_column: str = "url",
    stacked_rules: int = MAX_STACKED_RULES,
) -> DataFrame:
    """Return each row's id, URL ``host`` and ``path``, best matching ``rule`` (if any) and ``verdict``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest rule takes precedence, then the more specific host, then block over
    allow. Any verdict other than 'allow' blocks, a null path matches every path, and a rule without a host is ignored.

    Hosts are compared as written, with A-Z lowercased. With ``bare_hosts``, matching ignores userinfo, the port and a
    trailing dot. A URL that is null or lacks ``://`` has an empty host and path and gets the ``default`` verdict. All
    rows are evaluated, including duplicates, and either input may be empty. A task holds at most ``stacked_rules``
    rules per host in memory.
    """
    url = sanitize_text(url_column)
    urls = pages.select(
        col(id_column).alias("id"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    host = (
        regexp_replace("host", r"^.*@|\.?(:[0-9]*)?\z", "")
        if bare_hosts
        else col("host")
    )
    urls = urls.withColumn("key", _reverse_host(host))
    rules = _with_join_key(rules)

    skewed_hosts = snapshot(
        rules.groupBy("key").count().filter(col("count") > stacked_rules).select("key"),
        labels=F.max(_label_count("key")),
    )
    if skewed_hosts.figures["labels"]:
        host_matches = _range_join(
            urls, lookup(rules, skewed_hosts.rows, ["key"], "left_anti")
        )
        path_matches = _best_match_by_path(
            urls, lookup(rules, skewed_hosts.rows, ["key"]), skewed_hosts
        )
        best_match = greatest(struct(*_DECISION_COLUMNS), col("best"))
        joined = lookup(
            host_matches, path_matches, ["key", "path"], "left"
        ).withColumns({name: best_match[name] for name in _DECISION_COLUMNS})
    else:
        joined = _range_join(urls, rules)
    verdict = coalesce("verdict", lit(default))
    return joined.select(
        col("id").alias(id_column), "host", "path", "rule", verdict.alias("verdict")
    )


def _with_join_key(rules: DataFrame) -> DataFrame:
    """Drop rules without a host and derive the join ``key``, ``path`` and decision columns."""
    host = ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    rule_name = concat(host, path)
    return rules.filter(host != "").select(
        _reverse_host(host).alias("key"),
        path.alias("path"),
        (shiftleft(F.length(rule_name).cast("long"), 32) + F.length(host)).alias(
            "precedence"
        ),
        rule_name.alias("rule"),
        when(col("verdict") == ALLOW, ALLOW).otherwise(BLOCK).alias("verdict"),
    )


def _range_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Left-join each URL to the highest-precedence rule whose ``key`` and ``path`` are prefixes of its own."""
    salted_key = concat("key", lit("/"), F.hex(xxhash64(*urls.columns)))
    partitioner = RangePartitioner.sample(
        rules.select("key").union(urls.select(salted_key)), col("key")
    )
    replicated_rules = rules.withColumn(
        RANGE_COLUMN, explode(partitioner.covering(col("key")))
    )
    combined = urls.withColumn(
        RANGE_COLUMN, partitioner.number_of(salted_key)
    ).unionByName(replicated_rules, allowMissingColumns=True)
    sorted_rows = partitioner.distribute(combined).sortWithinPartitions(
        "key", asc_nulls_last("verdict")
    )
    sorted_rows = sorted_rows.select(*urls.columns, *_DECISION_COLUMNS)
    return map_batches(sorted_rows, _match_sorted_urls, sorted_rows.schema)


def _best_match_by_path(
    urls: DataFrame, rules: DataFrame, hosts: Snapshot
) -> DataFrame:
    """Return the ``best`` decision for each ``key`` and ``path`` that matches a rule for one of ``hosts``."""
    depths = sequence(lit(1), least(_label_count("key"), lit(hosts.figures["labels"])))
    key_prefixes = transform(
        depths, lambda depth: concat(_leading_labels("key", depth), lit("."))
    )
    exploded_urls = urls.select(
        struct("key", "path").alias("address"),
        explode(key_prefixes).alias("key"),
        "path",
    )
    # "#" is a safe delimiter because it never appears in a URL's host or path.
    path_key_columns = {"key": concat("key", lit("#"), "path"), "path": lit("")}
    probes = materialize(
        lookup(exploded_urls, hosts.rows, ["key"])
        .withColumns(path_key_columns)
        .distinct()
    )
    matches = _range_join(probes, rules.withColumns(path_key_columns)).filter(
        "rule IS NOT NULL"
    )
    return matches.groupBy("address.key", "address.path").agg(
        F.max(struct(*_DECISION_COLUMNS)).alias("best")
    )


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _label_count(key: str) -> Column:
    return regexp_count(key, lit(r"\."))


def _leading_labels(key: str, count: Column) -> Column:
    return call_function("substring_index", col(key), lit("."), count)


@dataclass
class _Interval:
    """Rule decisions for a single join key, indexed by path."""

    key: str
    rules: dict[str, Decision] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)


def _match_sorted_urls(batches: Batches) -> Batches:
    """Match URLs to rules in one pass. Rows must be sorted by key, then as allow rules, block rules and URLs."""
    interval_stack: list[_Interval] = []
    for batch in batches:
        keys, paths, *decision_values = (
            batch[name].to_pylist() for name in ("key", "path", *_DECISION_COLUMNS)
        )
        decisions = []
        for key, path, decision in zip(keys, paths, zip(*decision_values)):
            while interval_stack and not key.startswith(interval_stack[-1].key):
                interval_stack.pop()
            if decision == _NO_DECISION:
                decisions.append(_find_best_match(interval_stack, path))
                continue
            if not interval_stack or interval_stack[-1].key != key:
                interval_stack.append(_Interval(key))
            interval_stack[-1].rules[path] = decision
            interval_stack[-1].path_lengths.add(len(path))
        if decisions:
            urls = batch.filter(batch["rule"].is_null()).drop_columns(
                list(_DECISION_COLUMNS)
            )
            decision_arrays = (
                pa.array(values, batch[name].type)
                for name, values in zip(_DECISION_COLUMNS, zip(*decisions))
            )
            yield pa.record_batch([*urls.columns, *decision_arrays], batch.schema.names)


def _find_best_match(intervals: list[_Interval], path: str) -> Decision:
    matches = (
        interval.rules.get(path[:length])
        for interval in intervals
        for length in interval.path_lengths
    )
    return max(filter(None, matches), default=_NO_DECISION)
