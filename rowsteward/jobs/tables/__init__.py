"""Common table-level jobs: bulk changes, sorted copies, statistics and test data."""
