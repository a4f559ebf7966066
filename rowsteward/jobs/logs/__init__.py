"""Jobs that parse server logs and analyze lock waits, deadlocks and errors."""
