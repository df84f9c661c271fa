"""Readers and parsers for rating tables, rating files and personal rating sheets."""
