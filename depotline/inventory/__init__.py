"""Stock ledger, stored balances and bill of materials (BOM) requirements."""
