"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from simrec.plans import (
    correlation,
    evaluation,
    factorization,
    file_jobs,
    minhash,
    neighbourhood,
    preparation,
    similarity,
    streams,
    updates,
)

Query = Callable[..., DataFrame]

MODULES = (
    file_jobs,
    preparation,
    minhash,
    similarity,
    correlation,
    neighbourhood,
    factorization,
    evaluation,
    updates,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> DataFrame:
    """Run the named query, passing `output_path` if it writes tables."""
    query = QUERIES[name]
    if "output_path" in inspect.signature(query).parameters:
        return query(spark, data_dir, output_path)
    return query(spark, data_dir)


def get_reference_sql(name: str) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no exact expected result."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
