"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, randomly reordered for every epoch. A document's virtual finish time is the
source's cumulative token count, including that document, divided by the source's target. Sorting all queues by finish
time interleaves them so that the target proportions hold throughout the mix, which is truncated at the token budget.

Only ids and sizes go through a shuffle. All running totals are computed over equal-sized ranges, so a very large
source is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from forgelake.operators.joins import broadcast_if_small
from forgelake.operators.sequences import with_range_chunks, with_running_total
from forgelake.sources.scratch import materialize, snapshot

_SOURCE_OVERHEAD_BYTES = 100


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``sources`` holds each source's ``weight``, ``source_size`` and ``target``. ``schedule`` has one row per document
    occurrence, with its 1-based ``epoch`` and its ``position``, the token offset within the mix.
    """

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame
    id_column: str
    source_column: str

    def report(self) -> DataFrame:
        """Return each row's id, ``size`` and tokens ``taken``, with its source's ``source_size`` and ``target``."""
        usage_df = self.schedule.groupBy("document").agg(count("*").alias("uses"))
        return (
            self.sizes.join(usage_df, "document", "left")
            .join(self.sources, "queue")
            .select(
                col("document.id").alias(self.id_column),
                "size",
                "source_size",
                "target",
                (col("size") * coalesce("uses", lit(0))).alias("taken"),
            )
        )

    def rows(self, position_column: str | None = None) -> DataFrame:
        """Return the full input row for each occurrence, with its offset in the mix in ``position_column``, if set."""
        keyed_df = self.documents.select(
            struct("*").alias("row"), _document_key(self.id_column, self.source_column)
        )
        scheduled_df = keyed_df.join(self.schedule, "document")
        if position_column:
            scheduled_df = scheduled_df.withColumn(
                "row", col("row").withField(position_column, col("position"))
            )
        return scheduled_df.select("row.*")


def plan_mix(
    documents: DataFrame,
    size: Column,
    weights: DataFrame | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix with a budget of ``budget_share`` times the total token count, given each row's ``size`` in tokens.

    ``weights`` is a (source, weight) DataFrame, or a sequence cycled over the sources in code point order, nulls last.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Each source
    ends within one document of its target. The same rows and ``seed`` give the same mix, regardless of partitioning.

    Null is treated as a separate source. Sources without a positive weight and rows of null or zero size are excluded.
    Rows with the same id and source are all counted and are sampled as a unit. Empty input produces an empty mix.
    """
    sizes = materialize(
        documents.select(
            _document_key(id_column, source_column),
            _queue_key(source_column),
            coalesce(size, lit(0)).cast("long").alias("size"),
        )
    )
    source_stats = snapshot(
        _with_weights(
            sizes.groupBy("queue").agg(F.sum("size").alias("source_size")), weights
        ),
        tokens=F.sum("source_size"),
        bytes=F.sum(octet_length(to_json("queue")) + _SOURCE_OVERHEAD_BYTES),
    )
    budget = budget_share * (source_stats.figures["tokens"] or 0)
    sources = broadcast_if_small(
        _with_targets(source_stats.rows, budget, max_epochs),
        source_stats.figures["bytes"] or 0,
    )
    schedule = _schedule_within_budget(
        _compute_finish_times(sizes, sources, max_epochs, seed), budget
    )
    return MixPlan(documents, sizes, sources, schedule, id_column, source_column)


# Both join keys are structs, which makes joins on id and source null-safe.
def _document_key(id_column: str, source_column: str) -> Column:
    return struct(col(id_column).alias("id"), col(source_column).alias("source")).alias(
        "document"
    )


def _queue_key(source_column: str) -> Column:
    return struct(col(source_column).alias("source")).alias("queue")


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weights_df = (
            weights.toDF("source", "weight")
            .groupBy(_queue_key("source"))
            .agg(F.sum("weight").alias("weight"))
        )
        return sources.join(weights_df, "queue", "left").withColumn(
            "weight", greatest(col("weight"), lit(0.0))
        )
    sort_keys = ["is_null", "queue"]
    rank_input_df = sources.withColumns(
        {"is_null": col("queue.source").isNull(), "one": lit(1)}
    )
    ranked_df = with_running_total(
        with_range_chunks(rank_input_df, sort_keys), [], sort_keys, "one"
    )
    weight = lit([float(weight) for weight in weights])[
        (col("running_total") - 1) % len(weights)
    ]
    return ranked_df.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Assign targets by water-filling: raise tokens per unit weight until uncapped sources use the remaining budget."""
    capacity = col("source_size").cast("double") * max_epochs
    weight = col("weight")
    fill_level = 0.0
    while True:
        is_capped = capacity <= weight * fill_level
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else fill_level
        )
        if next_level <= fill_level:
            return sources.withColumn("target", least(capacity, weight * fill_level))
        fill_level = next_level


def _compute_finish_times(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Compute virtual ``finish`` times for each source's queue, through the document that reaches its target."""
    epochs = sequence(
        lit(1), least(ceil(col("target") / col("source_size")), lit(max_epochs))
    )
    sort_keys = ["epoch", "draw", "document"]
    queued_df = (
        sizes.filter("size > 0")
        .groupBy("queue", "document")
        .agg(F.sum("size").alias("size"))
        .join(sources.filter("target > 0"), "queue")
        .select("queue", "document", "size", "target", explode(epochs).alias("epoch"))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "document"))
    )
    running_total = col("running_total")
    return (
        with_running_total(
            with_range_chunks(queued_df, ["queue", *sort_keys]),
            ["queue"],
            sort_keys,
            "size",
        )
        .filter(running_total - col("size") < col("target"))
        .select(
            "document", "epoch", "size", (running_total / col("target")).alias("finish")
        )
    )


def _schedule_within_budget(queued_df: DataFrame, budget: float) -> DataFrame:
    """Schedule documents in finish time order while the cumulative token count stays within the budget."""
    sort_keys = ["finish", "document", "epoch"]
    return (
        with_running_total(
            with_range_chunks(queued_df, sort_keys), [], sort_keys, "size"
        )
        .filter(col("running_total") <= budget)
        .select(
            "document", "epoch", (col("running_total") - col("size")).alias("position")
        )
    )
