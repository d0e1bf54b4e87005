"""Directory layout of the data lake."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from forgelake.sources.locations import Location
from forgelake.sources.scratch import shared_folder

LAYERS = ("bronze", "silver", "gold")

_log = logging.getLogger("forgelake")


class ValidationError(RuntimeError):
    """Raised when newly written data violates a constraint that downstream steps rely on."""


@dataclass(frozen=True)
class Lake:
    """A lake root with three medallion layers, trained ``models``, and ``ops`` for logs, reports and checkpoints."""

    root: Location

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        storage_options: Mapping[str, str] | None = None,
    ) -> Lake:
        return cls(Location(spark, str(root), dict(storage_options or {})))

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lake:
        """Return an empty lake in the session's shared folder, for jobs run without an explicit lake."""
        return cls(shared_folder(spark) / f"lake-{uuid.uuid4().hex}")

    @property
    def bronze(self) -> Location:
        return self.root / "bronze"

    @property
    def silver(self) -> Location:
        return self.root / "silver"

    @property
    def gold(self) -> Location:
        return self.root / "gold"

    @property
    def models(self) -> Location:
        return self.root / "models"

    @property
    def ops(self) -> Location:
        return self.root / "ops"

    def create_layers(self) -> None:
        """Create any missing layer folders."""
        for layer in LAYERS:
            (self.root / layer).make_folder()

    def report(self, job_name: str, metrics: Mapping[str, Any]) -> None:
        """Log a job's metrics and save them to ``ops/reports``, overwriting its previous report."""
        metrics_json = json.dumps(dict(metrics))
        _log.info("%s: %s", job_name, metrics_json)
        (self.ops / "reports" / f"{job_name}.json").write_text(metrics_json)

    def last_report(self, job_name: str) -> dict[str, Any]:
        """Return the metrics from a job's latest report."""
        return json.loads((self.ops / "reports" / f"{job_name}.json").read_text())
