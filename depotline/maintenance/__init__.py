"""Table maintenance: imports, bulk loads, purges, repairs, audits and load checks."""
