"""Models trained on accounting data. Fitted parameters are kept in tables and applied by joins."""
