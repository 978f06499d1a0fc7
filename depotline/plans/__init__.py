"""Lazily evaluated building blocks shared by queries: dimensions, facts and SQL views."""
