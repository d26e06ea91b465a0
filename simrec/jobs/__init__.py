"""Batch jobs that compose the operators and persist their results to stores."""
