"""Jobs that analyze blocking between sessions in lock snapshots."""
