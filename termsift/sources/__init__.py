"""Readers for review tables, landed JSON-lines files and stop lists."""
