"""Readers and writers for rating files, typed tables and stored results."""
