"""Checksum aggregates for comparing two datasets without joining them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64


def checksum(*columns: Column | str) -> Column:
    """Return an order-independent aggregate checksum that detects missing, added or modified rows."""
    return F.sum(xxhash64(*columns).cast("decimal(38,0)"))
