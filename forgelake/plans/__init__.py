"""Pipelines that span multiple layers."""
