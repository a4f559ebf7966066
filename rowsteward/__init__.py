"""Spark jobs for data operations across a fleet of relational databases."""

__version__ = "0.1.0"
