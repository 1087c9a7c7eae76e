"""Scans of landed responses and stored tables, and the database sink."""
