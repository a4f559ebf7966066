"""Flights and their tickets: views, constraints, loading and monthly partitions."""
