"""Readers for tables and raw text files, and writers for job output."""
