"""Normalize chat records with different layouts to one schema: an array of turns, each with a role and text.

A record's nested field paths are hashed into a fingerprint, the fingerprint selects a declared layout, and the
layout defines how to extract the turns. Only column expressions are used, so mixed layouts convert in one pass.

In a path, ``[]`` denotes the elements of an array, and a trailing ``?`` marks an optional field.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    floor,
    lit,
    map_entries,
    nullif,
    octet_length,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    url_encode,
    when,
)

from forgelake.llm.expressions import sanitize_text
from forgelake.operators.joins import broadcast_if_small, lookup
from forgelake.sources.scratch import snapshot

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
TURNS_PER_PART = 256

_KEY_OVERHEAD_BYTES = 100


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn that joins the non-empty values at ``paths`` with blank lines. Omitted if all are null."""

    role: str
    paths: tuple[str, ...]

    def read(self, record: Column) -> Column:
        texts = [_extract_text(record, path) for path in self.paths]
        joined = concat_ws("\n\n", *(nullif(text, lit("")) for text in texts))
        return when(
            coalesce(*texts).isNotNull(), array(_turn_struct(lit(self.role), joined))
        ).otherwise(array())


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at ``items``. ``roles`` maps source role names to canonical ones."""

    items: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    text_parts: str | None = None

    @property
    def paths(self) -> tuple[str, ...]:
        subpaths = (
            (self.role, f"{self.text}?", f"{self.text_parts}?")
            if self.text_parts
            else (self.role, self.text)
        )
        return tuple(f"{self.items}[].{path}" for path in subpaths)

    def read(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _extract_text(message, self.role)
            role_cases = (
                when(role == source, canonical)
                for source, canonical in self.roles.items()
            )
            texts = (
                _extract_text(message, path)
                for path in (self.text_parts, self.text)
                if path
            )
            return _turn_struct(coalesce(*role_cases, role), coalesce(*texts))

        return transform(
            try_variant_get(record, f"$.{self.items}", "array<variant>"), parse_message
        )


@dataclass(frozen=True)
class Layout:
    """A chat schema made of ordered ``parts``. Optional ``redundant`` paths duplicate a part and are not read."""

    name: str
    parts: tuple[Turn | Messages, ...]
    redundant: tuple[str, ...] = ()

    def read(self, record: Column) -> Column:
        return concat(*(part.read(record) for part in self.parts))

    def path_sets(self) -> list[set[str]]:
        """Return every combination of field paths that matches this layout."""
        paths = [
            *(path for part in self.parts for path in part.paths),
            *(f"{path}?" for path in self.redundant),
        ]
        choices = [
            (path[:-1], None) if path.endswith("?") else (path,) for path in paths
        ]
        return [set(filter(None, combination)) for combination in product(*choices)]


_SYSTEM_PROMPT = Turn(SYSTEM, ("system?", "system_prompt?"))

LAYOUTS = (
    Layout(
        "messages",
        (
            _SYSTEM_PROMPT,
            Messages("messages", "role", "content", text_parts="content[].text"),
        ),
        ("prompt",),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_PROMPT,
            Messages(
                "conversations", "from", "value", {"human": USER, "gpt": ASSISTANT}
            ),
        ),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_PROMPT,
            Turn(USER, ("instruction", "input?")),
            Turn(ASSISTANT, ("output",)),
        ),
    ),
    Layout(
        "context",
        (
            _SYSTEM_PROMPT,
            Turn(USER, ("instruction", "context?")),
            Turn(ASSISTANT, ("response",)),
        ),
    ),
    Layout(
        "completion",
        (_SYSTEM_PROMPT, Turn(USER, ("prompt",)), Turn(ASSISTANT, ("completion",))),
    ),
    Layout(
        "response",
        (_SYSTEM_PROMPT, Turn(USER, ("prompt",)), Turn(ASSISTANT, ("response",))),
    ),
    Layout(
        "question",
        (
            _SYSTEM_PROMPT,
            Turn(USER, ("context?", "question")),
            Turn(ASSISTANT, ("answer",)),
        ),
    ),
)


def parse_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_column: str = "record",
) -> DataFrame:
    """Replace a JSON string column with each record's ``fingerprint``, ``layout`` name and ``turns``.

    The fingerprint covers only paths used by some layout, so metadata is ignored. If layouts share a fingerprint, the
    first takes precedence. Records that are null, malformed or match no layout are kept with null layout and turns.
    A message's null role or text becomes an empty string. Input columns with these three names are overwritten.
    """
    name_by_hash = {
        _fingerprint(paths): layout.name
        for layout in reversed(layouts)
        for paths in layout.path_sets()
    }
    known_paths = sorted(
        {path for layout in layouts for paths in layout.path_sets() for path in paths}
    )
    record = col("record")
    paths = array_intersect(
        lit(known_paths),
        _field_paths(
            record, max(len(re.split(r"\.|\[", path)) for path in known_paths)
        ),
    )
    layout_map = create_map(*map(lit, chain(*name_by_hash.items())))
    layout_cases = (
        when(col("layout") == layout.name, layout.read(record)) for layout in layouts
    )

    row = col("row")
    for name in ("fingerprint", "layout", "turns"):
        row = row.withField(name, col(name))
    return (
        records.select(
            struct("*").alias("row"), try_parse_json(record_column).alias("record")
        )
        .withColumn("fingerprint", sha2(array_join(paths, "\n"), 256))
        .withColumn("layout", try_element_at(layout_map, col("fingerprint")))
        .withColumn("turns", coalesce(*layout_cases))
        .select(row.dropFields(record_column).alias("row"))
        .select("row.*")
    )


def collect_turns(
    df: DataFrame, turns_per_part: int = TURNS_PER_PART, id_column: str = "conv_id"
) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into a ``turns`` array per conversation.

    A conversation of up to ``turns_per_part`` turns becomes one row with a null ``part``. Longer ones are split into
    sortable parts of at most that size, distributed across tasks. Rows are ordered by turn (nulls last), role and text.
    Duplicates are preserved, null ids form one conversation, and a null role or text becomes an empty string.
    """
    # Wrap the id in a struct to make the join key null-safe.
    turns_df = df.select(
        struct(col(id_column).alias("id")).alias("key"),
        "turn",
        _turn_struct("role", "text").alias("said"),
    )
    oversized_keys = snapshot(
        turns_df.groupBy("key").count().filter(col("count") > turns_per_part),
        bytes=F.sum(octet_length(to_json("key")) + _KEY_OVERHEAD_BYTES),
    )
    turn_bucket = coalesce(floor(col("turn") / turns_per_part), lit(2**63 - 1))
    turn_window = Window.partitionBy("key", "stretch").orderBy(
        asc_nulls_last("turn"), "said"
    )
    part = when(col("stretch").isNotNull(), struct("stretch", "overflow"))
    return (
        lookup(
            turns_df,
            broadcast_if_small(
                oversized_keys.rows, oversized_keys.figures["bytes"] or 0
            ),
            ["key"],
            "left",
        )
        .select(
            "key",
            when(col("count").isNotNull(), turn_bucket).alias("stretch"),
            "turn",
            "said",
        )
        .withColumn("place", row_number().over(turn_window) - 1)
        .groupBy(
            "key", "stretch", floor(col("place") / turns_per_part).alias("overflow")
        )
        .agg(sort_array(collect_list(struct("place", "said")))["said"].alias("turns"))
        .select(col("key.id").alias(id_column), part.alias("part"), "turns")
    )


def _turn_struct(role: Column | str, text: Column | str) -> Column:
    return struct(sanitize_text(role).alias("role"), sanitize_text(text).alias("text"))


def _fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at a path, concatenating the values if the path traverses an array."""
    outer_path, array_marker, inner_path = path.removesuffix("?").partition("[].")
    if not array_marker:
        return try_variant_get(value, f"$.{outer_path}", "string")
    items = try_variant_get(value, f"$.{outer_path}", "array<variant>")
    return array_join(
        transform(items, lambda item: _extract_text(item, inner_path)), ""
    )


def _field_paths(record: Column, max_depth: int) -> Column:
    """Return the leaf paths of a variant, down to ``max_depth`` levels."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        def field_to_node(entry: Column) -> Column:
            # URL-encode the key so a field name containing brackets is not mistaken for an array.
            return make_node(
                concat_ws(".", parent["path"], url_encode(entry["key"])), entry["value"]
            )

        def item_to_node(item: Column) -> Column:
            return make_node(concat(parent["path"], lit("[]")), item)

        fields = map_entries(
            try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        items = try_variant_get(parent["value"], "$", "array<variant>")
        return coalesce(
            transform(fields, field_to_node),
            transform(items, item_to_node),
            array(parent),
        )

    levels = sequence(lit(1), lit(max_depth))
    root = array(make_node(lit(""), record))
    leaves = aggregate(
        levels, root, lambda nodes, _: flatten(transform(nodes, get_children))
    )
    return transform(leaves, lambda leaf: substr(leaf["path"], lit(2)))
