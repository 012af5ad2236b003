"""Data quality: declarative checks, cross-layer reconciliation and failure diagnostics."""
