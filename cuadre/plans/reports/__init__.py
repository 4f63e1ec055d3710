"""Management reports on purchases, bank payments, fixed assets, staff and financial results."""
