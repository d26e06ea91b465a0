"""Shared input readers and output helpers for the queries."""

from pyspark.sql import DataFrame, SparkSession

from simrec.functions.validity import is_valid_rating
from simrec.operators.listings import build_rater_sets
from simrec.operators.matrix import SparseMatrix
from simrec.operators.pairs import distinct_pairs
from simrec.operators.ratings import clean_ratings, distinct_visits
from simrec.sources.store import Store
from simrec.sources.tables import read_table
from simrec.workspace import materialize, new_output_path


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid training rating for each (user, business) pair."""
    return materialize(clean_ratings(read_table(spark, data_dir, "train_ratings")))


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (user, business) training pairs, regardless of rating value."""
    return materialize(distinct_visits(read_table(spark, data_dir, "train_ratings")))


def read_business_sets(spark: SparkSession, data_dir: str) -> SparseMatrix:
    return build_rater_sets(read_table(spark, data_dir, "train_ratings"))


def held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid test rows, including duplicates."""
    return read_table(spark, data_dir, "test_ratings").where(is_valid_rating())


def listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_pairs(read_table(spark, data_dir, "listed_pairs"), "business_id")


def open_output_store(
    spark: SparkSession, output_path: str | None, label: str
) -> Store:
    return Store(spark, output_path or new_output_path(spark, label))


def write_and_reload(
    df: DataFrame, output_path: str | None, table_name: str
) -> DataFrame:
    """Write a single table and read it back."""
    with open_output_store(df.sparkSession, output_path, table_name).change() as txn:
        return txn.replace(table_name, df)
