"""Declarative data quality checks on the models, and audits for issues those checks cannot detect."""
