"""Data quality audits of the raw feed: dropped rows, duplicates, skew and late arrivals."""
