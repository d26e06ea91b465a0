"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    transform,
    translate,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(name), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_held_out(num_buckets: int, key: str = "doc_id") -> Column:
    """Flag a deterministic holdout by the CRC-32 of the key as a string. Null keys are held out."""
    bucket = crc32(col(key).cast("string").cast("binary")) % num_buckets
    return coalesce(bucket == 0, lit(True))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if a lambda reuses it."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
