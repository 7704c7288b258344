"""Readers for tables, SQL queries, text files and CSV exports."""
