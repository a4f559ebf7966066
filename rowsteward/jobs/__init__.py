"""The jobs, one package per subject. A job takes a session and an input folder and returns a DataFrame."""
