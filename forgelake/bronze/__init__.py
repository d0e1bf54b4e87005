"""Bronze layer: ingest hourly archives as event files, then list, validate and compact them."""
