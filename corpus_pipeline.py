"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage.
All but the last preserve the schema of `docs`. Results are materialized to shared storage as
Parquet between stages, so losing an executor recomputes at most part of one stage.

Null text is treated as empty and dropped by the quality stage. The near-duplicate stage also drops
rows with a null id and deduplicates by id. Nulls in other columns and extra columns of any name
pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from simrec.llm import mixing, near_duplicates, packing, quality
from simrec.llm.queries import SOURCE_WEIGHTS, default_tokenizer_path, fit_toxicity
from simrec.llm.scratch import materialize
from simrec.operators.skew import repartition_if_small


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `data_dir`."""
    return fit_toxicity(spark, data_dir).keep_harmless(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail any rule of the current quality policy."""
    return quality.filter_by_quality(repartition_if_small(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% overlap of five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its target weight."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token `ids` and position.

    Use `packing.assemble_sequences` to concatenate the pieces into sequences.
    """
    pieces = packing.tokenize_into_pieces(
        repartition_if_small(docs), default_tokenizer_path()
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
