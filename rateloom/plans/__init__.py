"""Whole jobs: each function takes a session and an input folder and
returns the job's result as a DataFrame."""
