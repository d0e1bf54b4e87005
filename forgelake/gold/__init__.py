"""The gold layer: small aggregate tables for dashboards and reports."""
