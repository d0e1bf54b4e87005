import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from forgelake.operators.components import connected_components
from forgelake.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    lookup,
    repeated_lookup,
)
from forgelake.operators.pairs import match_members
from forgelake.operators.sequences import (
    CHUNK,
    with_range_chunks,
    with_previous,
    with_running_total,
)
from tests.brute_force import find_components
from tests.support import (
    assert_rows,
    get_executed_plan,
    get_physical_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("spread_out")

SERIES = {"a": [5], "hot": list(range(300)), "z": [3, 1, 4]}


@pytest.fixture
def series(spark):
    rows = [
        (key, position, value)
        for key, values in SERIES.items()
        for position, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "key string, place int, value int")


def test_with_previous_crosses_chunk_boundaries_for_hot_key(series):
    result_df = with_previous(series, ["key"], ["place"], ["value"])
    assert result_df.filter("key = 'hot'").select(CHUNK).distinct().count() > 4
    expected = [
        (key, *pair)
        for key, values in SERIES.items()
        for pair in zip(values, [None, *values])
    ]
    assert_rows(
        result_df.select("key", "value", col("previous.value").alias("before")),
        expected,
    )


def test_running_totals_carry_over_between_chunks(series):
    result_df = with_running_total(
        with_range_chunks(series, ["key", "place"]), ["key"], ["place"], "value"
    )
    expected = [
        (key, total, sum(values))
        for key, values in SERIES.items()
        for total in accumulate(values)
    ]
    assert_rows(result_df.select("key", "running_total", "total"), expected)


def test_lookup_enables_aqe_skew_join_where_plain_join_does_not(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_df = spark.range(20_000).withColumn(
        "key", when(col("id") % 10 == 0, col("id")).otherwise(-1)
    )
    lookup_df = skewed_df.groupBy("key").count()
    assert "skew=true" in get_executed_plan(lookup(skewed_df, lookup_df, ["key"]))
    assert "skew=true" in get_executed_plan(
        lookup(skewed_df, lookup_df, ["key"]).groupBy("key").sum("id", "count")
    )
    assert "skew=true" not in get_executed_plan(skewed_df.join(lookup_df, "key"))


def test_repeated_lookup_distributes_hot_key_and_shuffles_only_lookup_side(spark):
    skewed_df = spark.range(3_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 100).otherwise(-1)
    )
    lookup_df = spark.range(-1, 90).select(
        col("id").alias("key"), (2 * col("id")).alias("value")
    )
    with repeated_lookup(skewed_df, "key") as join:
        assert_rows(join(lookup_df), collect_rows(skewed_df.join(lookup_df, "key")))
        partition_sizes = [
            count
            for _, count in collect_rows(
                join(lookup_df).groupBy(spark_partition_id()).count()
            )
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 4
        assert get_physical_plan(join(lookup_df)).count("ENSURE_REQUIREMENTS") == 1


def test_broadcast_if_small_respects_size_limit(spark):
    def get_join_plan(size_bytes):
        return get_executed_plan(
            spark.range(9).join(broadcast_if_small(spark.range(3), size_bytes), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(BROADCAST_LIMIT_BYTES)
    assert "BroadcastHashJoin" not in get_join_plan(BROADCAST_LIMIT_BYTES + 1)


def test_tiled_self_join_emits_each_pair_exactly_once(spark):
    groups = {"large": range(25), "small": range(3), "single": range(1)}
    df = spark.createDataFrame(
        [(key, n) for key, members in groups.items() for n in members],
        "key string, n int",
    )
    pairs_df = match_members(df, ["key"], "n", tile_side=4).selectExpr(
        "key", "a.n AS a", "b.n AS b"
    )
    assert_rows(
        pairs_df,
        [
            (key, a, b)
            for key, members in groups.items()
            for a, b in combinations(members, 2)
        ],
    )


@pytest.mark.parametrize("block_size", [50, 1_000_000])
def test_connected_components_on_long_chain_hub_and_random_edges(spark, block_size):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(2_000)]
    edges += [(-1, -n) for n in range(2, 700)]
    edges += [
        (rng.randrange(5_000, 5_400), rng.randrange(5_400, 5_800)) for _ in range(400)
    ]
    nodes_by_root = {}
    for node, root in collect_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"), block_size)
    ):
        nodes_by_root.setdefault(root, []).append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(
        map(sorted, find_components(edges))
    )
