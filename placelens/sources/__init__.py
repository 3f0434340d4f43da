"""Scans of the landed tables and readers and writers of click maps and reports."""
