"""Helpers for pair tables, where the columns of the two sides have the suffixes _1 and _2."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def select_pair_side(
    df: DataFrame, side: int, *columns: str, shared: tuple[str, ...] = ()
) -> DataFrame:
    """Select `columns` with the suffix for one side of a pair, and `shared` columns unchanged."""
    return df.selectExpr(*shared, *[f"{name} AS {name}_{side}" for name in columns])


def symmetrize_pairs(pairs: DataFrame, key: str) -> DataFrame:
    """Return each pair in both directions. Pairs with the same `key` on both sides appear once."""
    forward, backward = _direction_structs(pairs)
    return pairs.selectExpr(
        f"inline(if({key}_1 = {key}_2, array({forward}), array({forward}, {backward})))"
    )


def canonicalize_pairs(pairs: DataFrame, key: str) -> DataFrame:
    """Swap the sides of each pair where needed, so that `key`_1 <= `key`_2."""
    return pairs.selectExpr(
        *[
            f"if({key}_1 <= {key}_2, {c}, {_opposite_side_column(c)}) AS {c}"
            for c in pairs.columns
        ]
    )


def distinct_pairs(pairs: DataFrame, key: str) -> DataFrame:
    """Canonicalize and deduplicate externally supplied pairs, dropping self-pairs and null ids."""
    id_cols = [f"{key}_1", f"{key}_2"]
    valid_pairs = pairs.select(id_cols).where(col(id_cols[0]) != col(id_cols[1]))
    return canonicalize_pairs(valid_pairs, key).distinct()


def _opposite_side_column(column: str) -> str:
    base_name, _, suffix = column.rpartition("_")
    return {"1": f"{base_name}_2", "2": f"{base_name}_1"}.get(suffix, column)


def _direction_structs(pairs: DataFrame) -> tuple[str, str]:
    forward = ", ".join(pairs.columns)
    backward = ", ".join(
        f"{_opposite_side_column(column)} AS {column}" for column in pairs.columns
    )
    return f"struct({forward})", f"struct({backward})"
