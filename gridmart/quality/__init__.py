"""Data quality: report validation, cleaning audits and completeness checks."""
