"""Approximate aggregations using small, mergeable sketches, where exact results would need a large shuffle."""
