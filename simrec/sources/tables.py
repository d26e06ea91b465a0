"""Schemas and a reader for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "line_no BIGINT, user_id STRING, business_id STRING, stars DOUBLE"
LINES_SCHEMA = "line_no BIGINT, file_name STRING, raw_line STRING"
FEED_SCHEMA = (
    "event_id BIGINT, user_id STRING, business_id STRING, stars DOUBLE, "
    "rated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
)
PAIRS_SCHEMA = "business_id_1 STRING, business_id_2 STRING"

SCHEMAS = {
    "train_ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "train_lines": LINES_SCHEMA,
    "test_lines": LINES_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "listed_pairs": PAIRS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
