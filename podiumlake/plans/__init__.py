"""Pipelines that build and persist the warehouse: full, gated, partial, nightly and incremental."""
