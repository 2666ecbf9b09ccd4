"""A layered warehouse of medal results, built, validated and queried with PySpark."""

__version__ = "0.1.0"
