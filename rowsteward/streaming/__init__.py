"""Utilities for running Structured Streaming queries that write to stored tables."""
