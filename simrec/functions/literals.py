"""Small lookup tables as column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def bigint_array_literal(numbers: Iterable[int]) -> Column:
    """Build an ARRAY<BIGINT> literal, avoiding the per-element JVM calls that `lit` makes."""
    return from_json(lit(json.dumps(list(numbers))), "array<bigint>")
