"""Measures and reports over the star schema.

Given a store, a report reads the stored gold tables. Otherwise it derives the tables it needs from the raw
source, which is useful for ad hoc analysis of a batch that has not been loaded into the warehouse yet.
"""
