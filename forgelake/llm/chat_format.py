"""Render conversations as training text with a loss mask, in a format that parses back to the exact same turns.

A message containing one of the template's control strings could inject a fake turn. Such strings are escaped with a
backslash after the first character, or one more if backslashes are already there. All other text is unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelake.llm.chat_layouts import (
    ASSISTANT,
    LAYOUTS,
    SYSTEM,
    USER,
    Layout,
    parse_turns,
)
from forgelake.llm.expressions import bind, prefix_sums
from forgelake.operators.tasks import Batches, map_batches

# Matching the bracket first keeps the regex from trying every control string at every character.
_OPEN_BRACKET_PATTERN = r"[\[<]"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit turns: ``markers`` for known roles, ``other`` for any other role's name and text.

    Each must be a word in square or angle brackets. The loss mask covers only the text of ``trained`` roles.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            SYSTEM: ("[SYS]", "[/SYS]"),
            USER: ("[INST]", "[/INST]"),
            ASSISTANT: ("<s>", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained: tuple[str, ...] = (ASSISTANT,)

    def __post_init__(self) -> None:
        openers = [self.other[0], *(opener for opener, _ in self.markers.values())]
        if len(set(openers)) < len(openers):
            raise ValueError("Every role needs an opening string of its own.")
        if not all(
            re.fullmatch(rf"{_OPEN_BRACKET_PATTERN}[\w/|]+[\]>]", control)
            for control in self._controls
        ):
            raise ValueError(
                "A control string must be a word in square or angle brackets."
            )

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(text, self._lookalike_start, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return regexp_replace(text, rf"({self._lookalike_start})\\", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of formatted ``text`` and ``loss_spans`` with ``start`` and ``end`` offsets."""

        def build_segment(turn: Column) -> Column:
            role, (before_name, before_text, after_text) = turn["role"], self.other
            opener = self._by_role(
                role, 0, concat(lit(before_name), self.escape(role), lit(before_text))
            )
            return struct(
                opener.alias("opener"),
                self.escape(turn["text"]).alias("body"),
                self._by_role(role, 1, lit(after_text)).alias("closer"),
                role.isin(*self.trained).alias("is_trained"),
            )

        def get_loss_span(seg: Column, turn_end: Column) -> Column:
            end = turn_end - length(seg["closer"])
            return when(
                seg["is_trained"],
                struct((end - length(seg["body"])).alias("start"), end.alias("end")),
            )

        def join_segments(segments: Column) -> Column:
            texts = transform(
                segments, lambda seg: concat(seg["opener"], seg["body"], seg["closer"])
            )
            spans = zip_with(
                segments,
                prefix_sums(transform(texts, lambda text: length(text))),
                get_loss_span,
            )
            return struct(
                array_join(texts, "").alias("text"),
                array_compact(spans).alias("loss_spans"),
            )

        return bind(transform(turns, build_segment), join_segments)

    def parse(self, text: Column) -> Column:
        """Parse formatted text back into an array of turns."""
        before_name, before_text, _ = map(re.escape, self.other)
        openers = "|".join(re.escape(opener) for opener, _ in self.markers.values())
        closers = "|".join(
            map(
                re.escape,
                [self.other[2], *(closer for _, closer in self.markers.values())],
            )
        )
        pattern = f"(?s)(?:{before_name}(.*?){before_text}|({openers}))(.*?)(?={_OPEN_BRACKET_PATTERN})(?:{closers})"

        def parse_turn(match: Column) -> Column:
            role_cases = (
                when(match["opener"] == opener, role)
                for role, (opener, _) in self.markers.items()
            )
            role = coalesce(*role_cases, self.unescape(match["role"]))
            return struct(
                role.alias("role"), self.unescape(match["body"]).alias("text")
            )

        groups = (regexp_extract_all(text, lit(pattern), group) for group in (1, 2, 3))
        return transform(
            arrays_zip(*groups).cast(
                "array<struct<role string, opener string, body string>>"
            ),
            parse_turn,
        )

    def masked_text(self, text: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        parts = transform(
            loss_spans,
            lambda span: substr(text, span["start"] + 1, span["end"] - span["start"]),
        )
        return array_join(transform(parts, self.unescape), "")

    @property
    def _controls(self) -> list[str]:
        return [
            *self.other,
            *(control for pair in self.markers.values() for control in pair),
        ]

    @property
    def _lookalike_start(self) -> str:
        """Regex matching the first character of a control string, however many backslashes follow that character."""
        suffixes = (
            rf"(?<={re.escape(control[0])})\\*+{re.escape(control[1:])}"
            for control in self._controls
        )
        return f"{_OPEN_BRACKET_PATTERN}(?={'|'.join(suffixes)})"

    def _by_role(self, role: Column, marker_index: int, default: Column) -> Column:
        return coalesce(
            *(
                when(role == name, pair[marker_index])
                for name, pair in self.markers.items()
            ),
            default,
        )


def format_chats(
    records: DataFrame,
    keys: Sequence[str] = ("conv_id",),
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    record_column: str = "record",
) -> DataFrame:
    """Format each JSON record, returning its ``keys``, ``fingerprint``, ``layout``, ``text`` and ``loss_spans``.

    Every row is formatted, including duplicates. Records that are null, malformed or match no layout get null text.
    Turns are rendered independently, so concatenating a conversation's formatted parts in order gives its full text.
    """
    parsed_df = parse_turns(
        records.select(*keys, record_column), layouts, record_column
    )
    rendered_df = parsed_df.withColumn("turns", template.render(col("turns")))
    return rendered_df.select(*keys, "fingerprint", "layout", "turns.*")


def digest_formatted_chats(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
) -> DataFrame:
    """Parse formatted rows and compute per-conversation digests for round-trip validation against the source.

    Expects the output of :func:`format_chats` with a sortable ``part``, which is null for unsplit conversations. Rows
    without text contribute nothing. The result has ``n_turns``, ``turns_sha256`` (over every role and text, each
    followed by a line feed), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.

    Unsplit conversations are hashed within their partition, so only the text of split conversations is shuffled.
    """
    parsed_df = formatted_df.select(
        col(id_column).alias("id"),
        "part",
        coalesce(template.parse(col("text")), array()).alias("turns"),
        coalesce(template.masked_text(col("text"), col("loss_spans")), lit("")).alias(
            "masked"
        ),
        coalesce(length("text"), lit(0)).alias("chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts_df = parsed_df.select(
        "id",
        "part",
        size("turns").alias("turns"),
        array_join(lines, "").alias("lines"),
        "masked",
        "chars",
    )
    unsplit_df = parts_df.where("part IS NULL").select(
        "id",
        "turns",
        sha2("lines", 256),
        length("masked"),
        sha2("masked", 256),
        "chars",
    )
    return (
        _digest_in_order(parts_df.where("part IS NOT NULL"))
        .union(unsplit_df)
        .withColumnRenamed("id", id_column)
    )


def _digest_in_order(parts_df: DataFrame) -> DataFrame:
    """Hash split conversations. Hashing is sequential, so each one's parts stream through a single task in order."""
    schema = StructType([parts_df.schema["id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def digest_batches(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            dict(zip(schema.names, (key, *_digest_conversation(group))))
            for key, group in groupby(rows, itemgetter("id"))
        )
        while output_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    sorted_df = (
        parts_df.repartition("id").sortWithinPartitions("id", "part").drop("part")
    )
    return map_batches(sorted_df, digest_batches, schema)


def _digest_conversation(
    parts: Iterable[dict[str, Any]],
) -> tuple[int, str, int, str, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    turns = loss_chars = chars = 0
    for part in parts:
        turns_digest.update(part["lines"].encode())
        loss_digest.update(part["masked"].encode())
        turns = turns + part["turns"]
        loss_chars = loss_chars + len(part["masked"])
        chars = chars + part["chars"]
    return turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), chars
