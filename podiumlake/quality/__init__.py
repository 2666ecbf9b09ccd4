"""Data-quality checks, profiles and audits."""
