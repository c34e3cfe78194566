"""Readers and writers for stored tables, raw CSV and JSON Lines input files, and CSV reports."""
