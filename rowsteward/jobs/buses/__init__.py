"""Bus routes, their vehicle models and their timetables."""
