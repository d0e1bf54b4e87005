"""The silver layer: cleaned, deduplicated events, the star schema, and incremental updates to both."""
