"""Readers for tables, text files, whole documents and CSV files, and the shared work folder."""
