"""Readers for the tables, raw text drops and zipped snapshots."""
