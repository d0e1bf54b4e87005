"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq

from forgelake.sources.inputs import input_path

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Names the operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "key",
    "group",
    "size",
    "range",
    "node",
    "kept",
    "score",
    "document",
    "position",
    "a.b",
)


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from tuples, padding missing values with null and appending CONFLICTING_COLUMNS."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def stored(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(input_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate space-separated random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def reference_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in edges:
        low, high = sorted((find(left), find(right)))
        parent[high] = low
    return {node: find(node) for node in parent}
