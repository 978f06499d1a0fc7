"""Gap-free document numbers per type, branch and year, such as ``SO-VEL-001-2024-00017``."""
