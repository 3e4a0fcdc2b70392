"""Readers for the typed tables and for delimited text files."""
