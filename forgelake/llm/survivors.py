"""Apply deduplication decisions to the source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, octet_length, struct, to_json

from forgelake.operators.joins import broadcast_if_small
from forgelake.operators.ranking import first_per_key
from forgelake.sources.scratch import snapshot

_DECISION_OVERHEAD_BYTES = 100


def deduplicate_by_group(
    documents: DataFrame, join_key: Column, members: DataFrame
) -> DataFrame:
    """Drop all but one document from each duplicate group, preserving all columns.

    ``members`` has one row per document with its ``key``, its ``group`` and a ``wins`` flag marking the row to keep.
    The key is a struct of the id and a text digest, which distinguishes different texts that share an id. If several
    rows in a group are flagged, as with identical rows, only one is kept. Texts are shuffled only if the set of keys to
    drop is too large to broadcast.
    """
    keys = members.groupBy("key", "group", "wins").count()
    tied_groups = (
        members.filter("wins")
        .groupBy("group")
        .count()
        .filter("count > 1")
        .select("group")
    )
    dropped_or_tied = snapshot(
        keys.filter("NOT wins")
        .unionByName(keys.filter("wins").join(tied_groups, "group", "left_semi"))
        .drop("count"),
        ties=count_if("wins"),
        bytes=F.sum(
            octet_length(to_json(struct("key", "group"))) + _DECISION_OVERHEAD_BYTES
        ),
    )
    decisions = broadcast_if_small(
        dropped_or_tied.rows, dropped_or_tied.figures["bytes"] or 0
    )
    keyed_documents = documents.select(struct("*").alias("row"), join_key.alias("key"))
    deduplicated = keyed_documents.join(decisions, "key", "left_anti").select("row")
    if dropped_or_tied.figures["ties"]:
        tied_documents = keyed_documents.join(decisions.filter("wins"), "key")
        deduplicated = deduplicated.union(
            first_per_key(tied_documents, ["group"], [to_json("row")]).select("row")
        )
    return deduplicated.select("row.*")
