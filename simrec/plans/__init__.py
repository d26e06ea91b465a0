"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

The directory contains the tables defined in `simrec.sources.tables`. Queries that write output take
an optional `output_path`, which defaults to a new directory under `spark.checkpoint.dir`.

Most queries have a matching `..._SQL` constant: a DuckDB reference implementation written for
clarity rather than scale. The tests compare each query's result against its reference.
"""
