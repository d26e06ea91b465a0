"""Column expressions: validity rules, hashes, similarity measures and vector algebra."""
