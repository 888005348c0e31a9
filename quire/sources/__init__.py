"""Readers for the input tables and for plain text files."""
