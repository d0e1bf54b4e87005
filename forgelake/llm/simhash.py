"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Each fingerprint is split into segments. Two fingerprints within a small Hamming distance must be very close in at
least one segment, so it is enough to enumerate a small Hamming ball around each segment, look up the candidates, and
verify their full distance (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
The search has no false negatives.

Each segment's table is sharded by the segment's leading bits. A fingerprint is replicated to the shards reached by
flipping those bits, and the rest of its Hamming ball is enumerated there. Fingerprints are deduplicated before the
search, and each task returns a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from forgelake.llm.arrays import positions_within_segments
from forgelake.llm.memory import limit_arrow_batch_size
from forgelake.llm.neighbours import assign_component_ids, group_into_tiles
from forgelake.llm.survivors import deduplicate_by_group
from forgelake.operators.components import find_component_roots
from forgelake.operators.joins import lookup
from forgelake.sources.scratch import materialize, snapshot

BITS = 64
HASH_SEED = 42
STRIP_ROWS = 16_384

_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)
_MATCHES_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits starting at ``low``, searched within ``radius`` and sharded by its top ``shard_bits``."""

    low: int
    width: int
    radius: int
    shard_bits: int

    @property
    def local_bits(self) -> int:
        return self.width - self.shard_bits


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles. Words are split on
    ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    Null and blank texts hash to 0.
    """
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(coalesce(text, lit("")).cast("binary"))


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts share
    fingerprint 0 and are matched like any other. All rows are returned, including duplicates. A null id is never used
    as the ``component_id`` of a component that has a non-null id.
    """
    fingerprints = documents.select(
        col(id_column).alias("id"),
        fingerprint(text_column, shingle_words).alias("node"),
    )
    grouped = group_fingerprints(materialize(fingerprints), max_distance)
    return grouped.select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def deduplicate_by_simhash(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row, with the minimum id, from each group found by :func:`find_near_duplicates`."""
    key = struct(
        isnull(id_column).alias("lacks_id"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text"),
    )
    fingerprints = documents.select(
        key.alias("id"), fingerprint(text_column, shingle_words).alias("node")
    )
    members = group_fingerprints(materialize(fingerprints), max_distance).filter(
        "has_company"
    )
    return deduplicate_by_group(
        documents,
        key,
        members.selectExpr(
            "id AS key", "component_id AS group", "id = component_id AS wins"
        ),
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, strip_rows: int = STRIP_ROWS
) -> DataFrame:
    """Cluster fingerprints, adding ``component_id`` and ``has_company`` (whether the row has a near-duplicate).

    The input must be materialized and have the columns ``id`` and ``node``, a 64-bit fingerprint.
    """
    distinct = snapshot(
        fingerprints.groupBy("node").agg(
            F.min("id").alias("least_id"), F.count("*").alias("copies")
        ),
        count=F.count("*"),
    )
    segments = plan_segments(distinct.figures["count"], max_distance, strip_rows)

    def search_tile(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(
            tile, segments[tile["segment"][0].as_py()], max_distance
        )

    tiles = group_into_tiles(
        _visits(distinct.rows, segments), ["segment", "shard"], strip_rows
    )
    edges = snapshot(
        tiles.applyInArrow(search_tile, "node long, root long"), count=F.count("*")
    )
    components = assign_component_ids(
        distinct.rows, edges.rows, edges.figures["count"]
    ).select("node", "component_id")
    distinct.discard()
    edges.discard()
    return lookup(fingerprints, components, ["node"], "left").withColumns(
        {
            "component_id": coalesce("component_id", "id"),
            "has_company": col("component_id").isNotNull(),
        }
    )


def plan_segments(count: int, max_distance: int, rows_per_shard: int) -> list[Segment]:
    """Choose the lowest-cost segmentation for ``count`` fingerprints.

    Fewer segments mean larger Hamming balls but fewer false-positive candidates. The sum of ``radius + 1`` over all
    segments exceeds ``max_distance``, so every matching pair is within the radius of at least one segment.
    """

    def build_segments(num_segments: int) -> list[Segment]:
        segments = []
        for i in range(num_segments):
            low, high = BITS * i // num_segments, BITS * (i + 1) // num_segments
            radius = (max_distance + 1 + i) // num_segments - 1
            valid_shard_bits = (
                bits
                for bits in range(high - low)
                if count * _hamming_ball_size(bits, radius) <= rows_per_shard << bits
            )
            segments.append(
                Segment(low, high - low, radius, next(valid_shard_bits, high - low))
            )
        return [segment for segment in segments if segment.radius >= 0]

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            _hamming_ball_size(segment.width, segment.radius)
            * (1 + count / 2**segment.width)
            for segment in segments
        )

    return min(build_segments(2), build_segments(3), key=estimate_cost)


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, distance) for distance in range(radius + 1))


def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` of the lowest ``bits`` bits."""
    return [
        sum(1 << bit for bit in positions)
        for distance in range(radius + 1)
        for positions in combinations(range(bits), distance)
    ]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.array(
            [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles for about 1 MB of text at a time, to avoid holding all words of a large text in memory."""
    words, word_count = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk_words
        word_count += len(chunk_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < word_count < shingle_words:
        yield iter([b" ".join(words)])


def _visits(nodes: DataFrame, segments: Sequence[Segment]) -> DataFrame:
    """Replicate each fingerprint, per segment, to its home shard (``side`` 0) and the shards in its Hamming ball.

    Matching is symmetric, so replicas are only sent to lower-numbered shards.
    """
    routes = [
        f"named_struct('segment', {segment_id}, 'shift', {segment.low + segment.local_bits}, "
        f"'bits', {(1 << segment.shard_bits) - 1}L, 'flip', {flip_mask}L)"
        for segment_id, segment in enumerate(segments)
        for flip_mask in _hamming_ball_masks(segment.shard_bits, segment.radius)
    ]
    home_shard = expr("shiftrightunsigned(node, shift) & bits")
    return (
        nodes.selectExpr("node", f"inline(array({', '.join(routes)}))")
        .withColumn("shard", home_shard.bitwiseXOR(col("flip")))
        .filter(col("shard") <= home_shard)
        .select(
            "segment", "shard", (col("flip") != 0).cast("int").alias("side"), "node"
        )
    )


def _build_spanning_forest(
    tile: pa.Table, segment: Segment, max_distance: int
) -> pa.Table:
    """Probe the shard's own fingerprints with every fingerprint in the tile and return a spanning forest of matches."""
    nodes = tile["node"].to_numpy()
    keys = nodes >> segment.low & (1 << segment.local_bits) - 1
    home_shards = (
        nodes >> segment.low + segment.local_bits & (1 << segment.shard_bits) - 1
    )
    shard_distances = np.bitwise_count(home_shards ^ tile["shard"][0].as_py())
    key_order = np.argsort(keys)
    build_rows = key_order[shard_distances[key_order] == 0]

    roots = np.arange(len(nodes))
    for flip_mask in _hamming_ball_masks(segment.local_bits, segment.radius):
        probe_rows = key_order[
            shard_distances[key_order] + flip_mask.bit_count() <= segment.radius
        ]
        while len(probe_rows):
            left, right, probe_rows = _probe_table(
                build_rows,
                keys,
                probe_rows,
                flip_mask,
                roots == np.bincount(roots).argmax(),
            )
            is_match = (
                np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                <= max_distance
            )
            is_new_edge = is_match & (roots[left] != roots[right])
            if is_new_edge.any():
                roots = find_component_roots(
                    len(nodes), roots[left[is_new_edge]], roots[right[is_new_edge]]
                )[roots]
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots][is_non_root]})


def _probe_table(
    build_rows: np.ndarray,
    keys: np.ndarray,
    probe_rows: np.ndarray,
    flip_mask: int,
    in_largest_component: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probe and build indices of a bounded batch of candidate pairs, plus the remaining probe rows.

    Each probe row is paired with the build rows whose key equals its own XOR ``flip_mask``. Pairs within the current
    largest component are skipped, which avoids almost all comparisons in a large cluster of near-duplicates.
    """
    sort_keys = 2 * keys + in_largest_component
    table = build_rows[np.argsort(sort_keys[build_rows], kind="stable")]
    probe_keys = 2 * (keys[probe_rows] ^ flip_mask)
    starts, ends = np.searchsorted(
        sort_keys[table],
        [probe_keys, probe_keys + 2 - in_largest_component[probe_rows]],
    )
    batch_size = np.searchsorted(np.cumsum(ends - starts), _MATCHES_AT_ONCE) + 1
    match_counts = (ends - starts)[:batch_size]
    matched_rows = table[
        np.repeat(starts[:batch_size], match_counts)
        + positions_within_segments(match_counts)
    ]
    return (
        np.repeat(probe_rows[:batch_size], match_counts),
        matched_rows,
        probe_rows[batch_size:],
    )
