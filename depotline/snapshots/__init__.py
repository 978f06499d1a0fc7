"""Materialized monthly aggregates that dashboards query instead of the order tables."""
