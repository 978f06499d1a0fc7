"""Parameterized reports, dashboard datasets, registers and approximate metrics."""
