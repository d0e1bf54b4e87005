"""Tables maintained incrementally with Structured Streaming.

Events can arrive weeks late and may be redelivered at any time. No event-time watermark is set, because it would
silently drop those rows. Deduplication state is therefore kept in Parquet rather than in the state store, partitioned
into buckets by day or ID range, and each micro-batch reads only the buckets it touches.
"""
