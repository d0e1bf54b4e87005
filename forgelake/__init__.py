"""A PySpark medallion data lake (bronze, silver, gold) for the activity log of a code-hosting site."""

__version__ = "0.1.0"
