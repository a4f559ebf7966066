"""Helpers that control how Spark executes a plan: size estimation, checkpointing and parallelism."""
