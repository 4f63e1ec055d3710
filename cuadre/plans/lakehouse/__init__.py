"""The lakehouse: raw bronze snapshots, cleaned silver tables and gold summaries."""
