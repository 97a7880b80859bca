"""Data quality assertions, publishing gates and audits."""
