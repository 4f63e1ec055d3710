"""Monthly tax jobs: VAT settlement and reconciliation of declarations against invoices."""
