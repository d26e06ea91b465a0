"""Test helpers for comparing results and writing small datasets."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from simrec.sources.store import Store
from simrec.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}


@dataclass(frozen=True)
class QueryRun:
    """The input directory, store and result table of a completed query."""

    name: str
    data_dir: str
    store: Store
    table: pa.Table

    @property
    def rows(self) -> list[Row]:
        return [Row(**row) for row in self.table.to_pylist()]


def parametrize_runs(
    query_names: Sequence[str], datasets: Sequence[str]
) -> pytest.MarkDecorator:
    """Parametrize the `run` fixture over each query and dataset (small, medium, odd or empty)."""
    cases = [
        pytest.param(
            None, marks=pytest.mark.runs(name, dataset), id=f"{name}-{dataset}"
        )
        for dataset in datasets
        for name in query_names
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[position] for row in rows], _ARROW_TYPES[sql_type])
            for position, (name, sql_type) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_data_dir(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all tables to `data_dir` as Parquet. Any missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        check_dtype=False,
        rtol=0,
        atol=1e-9,
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_sorted_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()
