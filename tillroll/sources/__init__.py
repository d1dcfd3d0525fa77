"""Readers for stored tables, CSV exports and workbooks, and a writer for result tables."""
