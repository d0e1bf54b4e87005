import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from forgelake.llm import jobs
from forgelake.llm.neighbours import group_into_tiles
from forgelake.llm.simhash import (
    deduplicate_by_simhash,
    find_near_duplicates,
    group_fingerprints,
    plan_segments,
)
from tests.llm.corpus import reference_component_roots, random_text, stored, table
from tests.support import assert_rows, collect_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return reference_component_roots(
        range(len(fingerprints)),
        np.argwhere(
            np.bitwise_count(values[:, None] ^ values) <= max_distance
        ).tolist(),
    )


def test_job_matches_brute_force(spark, sample_dir):
    rows = sorted(stored(sample_dir, "documents", "doc_id", "text"))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_groups(fingerprints, 4)
    expected = [
        (rows[i][0], f"{fingerprints[i]:016x}", rows[root][0], i == root)
        for i, root in roots.items()
    ]
    assert_rows(jobs.simhash_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize("max_distance", [1, 4])
def test_components_match_brute_force_across_shards_and_tiles(
    spark, spread_out, monkeypatch, max_distance
):
    monkeypatch.setattr("forgelake.llm.simhash._MATCHES_AT_ONCE", 500)
    rng = random.Random(3)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(500)]
    fingerprints += [
        flip_random_bits(value, max_distance + i % 2)
        for i, value in enumerate(fingerprints)
    ]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(0, 6)) for _ in range(600)
    ]
    for _ in range(100):
        fingerprints.append(flip_random_bits(fingerprints[-1], max_distance))
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {
                "id": range(len(fingerprints)),
                "node": np.array(fingerprints, np.uint64).view(np.int64),
            }
        )
    )
    components_df = group_fingerprints(
        fingerprints_df, max_distance, strip_rows=100
    ).select("id", "component_id")
    assert_rows(components_df, reference_groups(fingerprints, max_distance).items())


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**11])
@pytest.mark.parametrize("max_distance", range(8))
def test_segment_radii_cover_max_hamming_distance(count, max_distance):
    assert (
        sum(
            segment.radius + 1 for segment in plan_segments(count, max_distance, 16_384)
        )
        == max_distance + 1
    )


def test_tiles_have_bounded_size_and_cover_all_candidate_pairs(spark):
    rows = [(node, int(node >= 300), node % 3) for node in range(310)]

    def collect_nodes(tile: pa.Table) -> pa.Table:
        return pa.table({"nodes": [tile["node"].to_pylist()]})

    grouped_by_tile = group_into_tiles(
        spark.createDataFrame(rows, "node long, bucket int, side int"), ["bucket"], 25
    )
    tiles = [
        sorted(nodes)
        for (nodes,) in collect_rows(
            grouped_by_tile.applyInArrow(collect_nodes, "nodes array<long>")
        )
    ]
    required_pairs = {
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and (a[2] != b[2] or a[2] == 0)
    }
    assert required_pairs <= {pair for tile in tiles for pair in combinations(tile, 2)}
    assert max(map(len, tiles)) < 80


def test_handles_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\ttwo\x0bthree",
        "É a\u00a0b c d\x1ce",
        "a b c d e",
        "a " * 9,
    ]
    texts.append(random_text(0, 400_000))
    result_df = find_near_duplicates(
        table(spark, [*enumerate(texts), (3, "One"), (None, "ONE")])
    )
    signed_fingerprints = (
        np.array([reference_fingerprint(text) for text in texts], np.uint64)
        .view(np.int64)
        .tolist()
    )
    expected = [
        (doc_id, value, doc_id if value else 0)
        for doc_id, value in enumerate(signed_fingerprints)
    ]
    assert_rows(result_df, [*expected, expected[3], (None, *expected[3][1:])])


def test_deduplicate_keeps_one_full_row_per_group(spark):
    text = random_text(1, 3000)
    other_text = random_text(2, 50)
    rows = [
        (5, text),
        (5, text),
        (5, text + " end"),
        (6, text.upper()),
        (None, text),
        (6, other_text),
        (8, None),
        (7, ""),
    ]
    documents_df = table(spark, rows)
    deduplicated_df = deduplicate_by_simhash(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted((row[0], row[1][:20]) for row in collect_rows(deduplicated_df)) == [
        (5, text[:20]),
        (6, other_text[:20]),
        (7, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicates(table(spark, []))) == []
