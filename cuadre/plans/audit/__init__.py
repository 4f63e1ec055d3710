"""Invoice audits: arithmetic, numbering, amounts, bank payment coverage and cross-checks."""
