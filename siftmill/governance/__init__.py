"""Data catalogs, retention, PII protection and privacy audits."""
