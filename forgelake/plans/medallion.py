"""End-to-end medallion pipeline: archives to bronze, silver, the star schema and the gold summaries."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from forgelake.bronze.ingestion import ingest
from forgelake.functions.checksums import checksum
from forgelake.gold.summaries import SUMMARIES, TOTAL_COLUMN
from forgelake.session import run_concurrently, session_defaults
from forgelake.silver import star_schema
from forgelake.silver.cleaning import clean
from forgelake.silver.storage import to_silver_schema, events_table, read_silver_events
from forgelake.sources.event_files import read_events
from forgelake.sources.lake import Lake, ValidationError
from forgelake.sources.locations import Location
from forgelake.sources.tables import Table

Builders = Mapping[str, Callable[[DataFrame], DataFrame]]

STAR_SCHEMA: Builders = {
    "fact_events": star_schema.fact_events,
    "dim_actor": star_schema.dim_actor,
    "dim_repo": star_schema.dim_repo,
}


def run_medallion(
    manifest: DataFrame,
    landing: DataFrame,
    root: str,
    storage_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build every layer of the lake at ``root`` and return its :func:`overview`.

    Progress is checkpointed after each layer, so an interrupted run resumes at the first unfinished one. New requests
    or downloads trigger a rebuild from bronze. Any other change to silver triggers a rebuild from the star schema.
    """
    lake = Lake.at(manifest.sparkSession, root, storage_options)
    progress = _Progress(
        lake.ops / "medallion_progress.json", _fingerprint(manifest, landing)
    )
    progress.run(
        {
            "bronze": lambda: ingest(manifest, landing, lake),
            "silver": lambda: build_silver(lake),
        }
    )
    refresh_derived_layers(lake)
    return overview(lake)


def build_silver(lake: Lake) -> None:
    """Parse and clean all bronze files. Downstream steps read Parquet, so the JSON is parsed only once."""
    # By default Spark counts each file as at least 4 MB, which leaves tasks underutilized when files are small.
    with session_defaults(lake.root.spark, {"spark.sql.files.openCostInBytes": "256k"}):
        events_table(lake).write(to_silver_schema(clean(read_events(lake.bronze))))


def refresh_derived_layers(lake: Lake) -> None:
    """Rebuild the star schema and the gold summaries, unless they were built from the current silver version."""
    table = events_table(lake)
    table.finish_update()
    build_derived_layers(lake, read_silver_events(lake), table.version())


def build_derived_layers(lake: Lake, events: DataFrame, version: str) -> None:
    """Write and validate the star schema, then write the summaries. Skip layers already built for ``version``."""
    _Progress(lake.ops / "derived_progress.json", version).run(
        {
            "star_schema": lambda: validate_star_schema(
                **_write_concurrently(STAR_SCHEMA, events, lake.silver)
            ),
            "gold": lambda: _write_concurrently(SUMMARIES, events, lake.gold),
        }
    )


def validate_totals(reports: DataFrame) -> None:
    """Raise if an :func:`overview` has different totals for silver, the facts and the summaries of all events."""
    report_names = (
        "clean_events",
        "fact_events",
        "events_per_day",
        "events_by_visibility",
    )
    totals = dict(
        reports.filter(col("report").isin(*report_names))
        .groupBy("report")
        .sum("value")
        .collect()
    )
    if len({totals.get(report, 0) for report in report_names}) > 1:
        raise ValidationError(
            f"The layers count different numbers of events: {totals}."
        )


def validate_star_schema(
    fact_events: DataFrame, dim_actor: DataFrame, dim_repo: DataFrame
) -> None:
    """Raise unless event ids are unique and each fact has exactly one row in each dimension, null keys included."""
    duplicate_ids = fact_events.groupBy("event_id").count().filter(col("count") > 1)
    violations = [duplicate_ids.select(lit("repeated event ids").alias("rule"))]
    for key, dimension in (("actor_id", dim_actor), ("repo_id", dim_repo)):
        all_keys = fact_events.select(key, lit(0).alias("described")).union(
            dimension.select(key, lit(1))
        )
        invalid_keys = (
            all_keys.groupBy(key)
            .agg(F.sum("described").alias("rows"))
            .filter(col("rows") != 1)
        )
        violations.append(
            invalid_keys.select(lit(f"{key} values without exactly one dimension row"))
        )
    violation_counts = dict(
        reduce(DataFrame.union, violations).groupBy("rule").count().collect()
    )
    if violation_counts:
        raise ValidationError(f"The star schema is inconsistent: {violation_counts}.")


def overview(lake: Lake) -> DataFrame:
    """Return the stored silver row counts and gold summary rows as ``report``, ``label`` and ``value``."""
    events = read_silver_events(lake)

    def to_report(name: str, df: DataFrame, label: str, value: str) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS report",
            f"string({label}) AS label",
            f"double({value}) AS value",
        )

    reports = [to_report("clean_events", events, "NULL", "count(*)")]
    for name, build in STAR_SCHEMA.items():
        reports.append(
            to_report(
                name,
                Table(lake.silver / name, build(events).schema).read(),
                "NULL",
                "count(*)",
            )
        )
    for name, build in SUMMARIES.items():
        summary = Table(lake.gold / name, build(events).schema).read()
        label, value = (
            (summary.columns[0], TOTAL_COLUMN)
            if TOTAL_COLUMN in summary.columns
            else ("NULL", summary.columns[0])
        )
        reports.append(to_report(name, summary, label, value))
    return reduce(DataFrame.union, reports)


def _write_concurrently(
    builders: Builders, events: DataFrame, layer: Location
) -> dict[str, DataFrame]:
    def write_table(name: str) -> DataFrame:
        return Table(layer / name).write(builders[name](events))

    return dict(zip(builders, run_concurrently(layer.spark, write_table, builders)))


def _fingerprint(manifest: DataFrame, landing: DataFrame) -> str:
    """Compute a fingerprint of the requests and download attempts, without reading any archive."""
    entries = manifest.select(lit("request").alias("kind"), "request_id", "url").union(
        landing.select(lit("download"), "fetch_id", "file_name")
    )
    return "{}:{}".format(*entries.agg(count("*"), checksum(*entries.columns)).first())


class _Progress:
    """Checkpoint that tracks the completed layers for one input fingerprint."""

    def __init__(self, file: Location, fingerprint: str):
        self._file, self._fingerprint = file, fingerprint
        try:
            self.finished: list[str] = json.loads(file.read_text()).get(fingerprint, [])
        except json.JSONDecodeError:
            self.finished = []
        # Save immediately to invalidate checkpoints for other inputs before their tables are overwritten.
        self._save()

    def run(self, layers: Mapping[str, Callable[[], object]]) -> None:
        """Build the unfinished layers in order."""
        for layer, build in layers.items():
            if layer not in self.finished:
                build()
                self.finished.append(layer)
                self._save()

    def _save(self) -> None:
        self._file.write_text(json.dumps({self._fingerprint: self.finished}))
