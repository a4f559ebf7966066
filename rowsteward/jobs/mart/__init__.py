"""The sales mart: incrementally maintained totals per product name, and the report it replaces."""
