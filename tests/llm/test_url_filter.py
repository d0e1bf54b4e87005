import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from forgelake.llm.ranges import RANGE_COLUMN, RangePartitioner
from forgelake.llm.settings import URL_RULES
from forgelake.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.corpus import table
from tests.support import assert_rows, get_physical_plan, collect_rows

PAGE_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("host", pa.string()),
        ("verdict", pa.string()),
    ]
)


def reference_decision(page_id, url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
    ]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
        default=None,
    )
    return page_id, host, path, best and best[1] + best[2], best[0] if best else "allow"


def test_nested_rules_match_brute_force_with_skewed_host(spark):
    rng = random.Random(1)

    # Synthetic labels that are prefixes of each other, with characters that sort before and after the dot.
    def random_host():
        return ".".join(
            rng.choices(["a", "a-b", "ab", "b", "é", "😀"], k=rng.randint(1, 4))
        )

    def random_path():
        return "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(300)
    ]
    pages = [
        (
            page_id,
            f"http://{random_host() if page_id % 3 else 'b.ab.a'}{random_path()}?q=/",
        )
        for page_id in range(3000)
    ]
    result = apply_url_rules(
        table(spark, pages, PAGE_SCHEMA), create_rule_table(spark, rules)
    )
    assert get_physical_plan(result).count(
        "Exchange"
    ) == 1 and "Broadcast" not in get_physical_plan(result)
    assert_rows(result, [reference_decision(*page, rules) for page in pages])
    assert (
        max(Counter(collect_rows(result.selectExpr("spark_partition_id()"))).values())
        < 700
    )


@pytest.mark.parametrize("stacked_rules", [0, 8])
def test_hosts_with_many_rules_match_brute_force(spark, spread_out, stacked_rules):
    rng = random.Random(2)

    # Build synthetic hosts and paths from a few components so that rules nest and tie in length.
    def random_host_and_path():
        labels = ["a", "a-b", "b", "😀", ""]
        segments = ["/", "/x", "/xy", "/\U0010ffff"]
        host = ".".join(rng.choices(labels, k=rng.randint(1, 4)))
        return host or "a", "".join(rng.choices(segments, k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(400)
    ]
    pages = [
        (page_id, "http://" + "".join(random_host_and_path()))
        for page_id in range(2000)
    ] + [(None, None), (0, "x://a/x")] * 2
    result = apply_url_rules(
        table(spark, pages, PAGE_SCHEMA),
        create_rule_table(spark, rules),
        stacked_rules=stacked_rules,
    )
    assert_rows(result, [reference_decision(*page, rules) for page in pages])


def test_skewed_host_rules_are_partitioned_with_minimal_replication(spark, monkeypatch):
    rules = [("block", "hot.example", f"/{page_id}/") for page_id in range(0, 6000, 2)]
    pages = [
        (page_id, f"http://www.hot.example/{page_id}/page") for page_id in range(6000)
    ]
    rule_counts = []
    original_distribute = RangePartitioner.distribute

    def distribute_spy(partitioner, rows):
        rule_counts.extend(
            row["count"]
            for row in rows.filter("rule IS NOT NULL")
            .groupBy(RANGE_COLUMN)
            .count()
            .collect()
        )
        return original_distribute(partitioner, rows)

    monkeypatch.setattr(RangePartitioner, "distribute", distribute_spy)
    result = apply_url_rules(
        table(spark, pages, PAGE_SCHEMA),
        create_rule_table(spark, rules),
        stacked_rules=100,
    )
    assert_rows(
        result.filter("verdict = 'block'").select("page_id"),
        [(page_id,) for page_id in range(0, 6000, 2)],
    )
    assert sum(rule_counts) < 1.01 * len(rules) and max(rule_counts) < len(rules) / 3


def test_handles_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "http://",
            "http:///en/",
            "http://net",
            "http://net?x=/",
            "x://net/",
        ),
        *(
            "HTTP://WWW.Example.NET/en/A#/",
            "http://example.net/EN/",
            "http://badexample.net/en/",
            "http://É.org/fr/",
        ),
        *(
            "http://a.com/?u=http://b.net/",
            "http://example.net:80/x",
            "http://a.net/\n",
            "http://a.net/" + "x" * 10**6,
        ),
    ]
    pages = [*enumerate(urls), (0, None), (None, "x://net/")]
    result = apply_url_rules(
        table(spark, pages, PAGE_SCHEMA), create_rule_table(spark, URL_RULES)
    )
    assert_rows(result, [reference_decision(*page, URL_RULES) for page in pages])


def test_handles_edge_case_rules_and_bare_hosts(spark):
    rules = create_rule_table(
        spark,
        [
            (None, "A.org", None),
            ("allow", None, "/"),
            ("allow", "b.org", "/"),
            ("allow", "b.org", "/"),
        ],
    )
    pages = table(
        spark,
        [(1, "http://me@a.org.:8080"), (2, "http://b.org:1/"), (3, "http:///")],
        PAGE_SCHEMA,
    )
    result = apply_url_rules(pages, rules, default="block", bare_hosts=True).select(
        "page_id", "rule", "verdict"
    )
    assert_rows(
        result, [(1, "a.org", "block"), (2, "b.org/", "allow"), (3, None, "block")]
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        collect_rows(
            apply_url_rules(
                table(spark, [], PAGE_SCHEMA), create_rule_table(spark, URL_RULES)
            )
        )
        == []
    )
    assert_rows(
        apply_url_rules(
            table(spark, [(1, "x://a/")], PAGE_SCHEMA), create_rule_table(spark, [])
        ),
        [(1, "a", "/", None, "allow")],
    )
