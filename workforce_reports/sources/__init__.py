"""Readers for extract tables and delivered CSV files, and the CSV report sink."""
