"""Load partners, roles, addresses, products and BOM lines from the master data feed.

The feed identifies records by natural keys, which are matched exactly: case, whitespace and
Unicode normalization form are all significant. Loads only insert missing records, so they are
idempotent.
"""
