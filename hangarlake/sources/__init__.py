"""Readers and writers for input tables, JSON feeds, stage folders and stored results."""
