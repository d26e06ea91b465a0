"""Tuning parameters read from the Spark config. They affect partitioning, never results."""

from pyspark.sql import SparkSession

HOT_ROWS = "spark.simrec.hotRows"
TILE_ROWS = "spark.simrec.tileRows"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task reads before the key is split across tasks."""
    return int(spark.conf.get(HOT_ROWS, "200000"))


def get_tile_size(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task self-joins to generate pairs."""
    return int(spark.conf.get(TILE_ROWS, "2500"))


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose output is much larger than its input."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
