"""Benchmark jobs: progress parsing, run comparisons and settings tuning."""
