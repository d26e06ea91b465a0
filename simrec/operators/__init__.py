"""Algorithms implemented as DataFrame transformations."""
