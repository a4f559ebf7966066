"""Jobs that analyze server monitoring snapshots: counters, settings, table sizes and view dependencies."""
