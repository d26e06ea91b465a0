"""Predefined corpus queries. Each takes `(spark, data_dir)` and runs over a full table.

The data directory contains the Parquet tables `documents`, `labels`, `pages` and `embeddings`.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from simrec.llm import mixing, packing, quality, sharding
from simrec.llm.columns import is_held_out, null_to_empty
from simrec.llm.html_extraction import BlockLabeller
from simrec.llm.lm_scoring import ContextMixingModel
from simrec.llm.near_duplicates import find_near_duplicates
from simrec.llm.neighbours import VectorIndex
from simrec.llm.scratch import materialize
from simrec.llm.shingles import MinHash
from simrec.llm.text_scores import with_scores
from simrec.llm.toxicity import ToxicityModel
from simrec.llm.unigram import UnigramModel
from simrec.llm.url_filter import Rule, filter_urls
from simrec.operators.skew import repartition_if_small
from simrec.sources.tables import table_path

NUM_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
# One in every N documents is held out for model evaluation.
TOXICITY_HOLDOUT = 5
LANGUAGE_MODEL_HOLDOUT = 10
# Vectors whose id is a multiple of this value are used as queries.
QUERY_STRIDE = 20
URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def default_tokenizer_path() -> str:
    """Return the local tokenizer file's URI, based on the TOKENIZER_DIR environment variable."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).resolve()}"


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    labels_df = read(spark, data_dir, "labels").where(~is_held_out(TOXICITY_HOLDOUT))
    return ToxicityModel.fit(read(spark, data_dir, "documents"), labels_df)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask, and base and current policy results."""
    docs_df = repartition_if_small(read(spark, data_dir, "documents"))
    ledger_df = materialize(quality.build_ledger(docs_df))
    evaluated_df = quality.apply_policy(ledger_df).withColumn(
        "base_failed", quality.BASE_POLICY.violations(col("failures")) != 0
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return _move_columns_first(
        evaluated_df, "doc_id", *metric_cols, "base_failed", "kept"
    )


QUALITY_LEDGER_SQL = r"""WITH split AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT n, place, word || ' ' || lead(word) OVER doc || ' ' || lead(word, 2) OVER doc AS phrase
    FROM (SELECT n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW doc AS (PARTITION BY n ORDER BY place) QUALIFY phrase IS NOT NULL),
repeats AS (
    SELECT n, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY n, phrase) > 1), range(3) steps(step)
    GROUP BY n),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words, len(lines) AS n_lines,
        coalesce(length(array_to_string(lines, ''))
            - length(array_to_string(list_distinct(lines), '')), 0) AS dup_line_chars,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS n_non_letters
    FROM split LEFT JOIN repeats USING (n)),
ledger AS (
    SELECT *, (n_words < 50)::BIGINT + 2 * (2 * n_repeat_words > n_words)::INT
        + 4 * (4 * n_symbols > n_words)::INT
        + 8 * (10 * n_dup_lines > 3 * n_lines AND 10 * dup_line_chars > 3 * word_chars)::INT
        + 16 * (5 * n_capitals > 3 * word_chars)::INT + 32 * (2 * n_non_letters > word_chars)::INT
        + 64 * (word_chars < 2 * n_words)::INT + 128 * (word_chars > 20 * n_words)::INT AS failures
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failures & 3 > 0 AS base_failed, failures = 0 AS kept,
    n_lines, dup_line_chars, n_capitals, n_non_letters, failures, 2 AS policy_version
FROM ledger"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by the longest matching rule, falling back to the model."""
    pages_df = read(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages_df, URL_RULES).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    docs_df = repartition_if_small(read(spark, data_dir, "documents"))
    pieces_df = packing.tokenize_into_pieces(
        docs_df, tokenizer or default_tokenizer_path()
    )
    return packing.pack(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing and unigram models."""
    docs_df = repartition_if_small(read(spark, data_dir, "documents"))
    docs_df = docs_df.select(
        "doc_id", is_held_out(LANGUAGE_MODEL_HOLDOUT).alias("held_out"), "text"
    )
    train_df = docs_df.where("NOT held_out")
    unigram = UnigramModel.fit(train_df)
    scored_df = with_scores(docs_df, ContextMixingModel.fit(train_df), unigram)
    scored_df = scored_df.withColumn("train_tokens", lit(unigram.tokens).cast("bigint"))
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return _move_columns_first(
        scored_df, "doc_id", "held_out", *count_cols, "base_score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 80% Jaccard similarity of two-word shingles."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs_df = repartition_if_small(read(spark, data_dir, "documents"))
    scored_df = fit_toxicity(spark, data_dir).score(docs_df)
    held_out = is_held_out(TOXICITY_HOLDOUT).alias("held_out")
    return scored_df.select("doc_id", held_out, "score", "predicted")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    pages_df = read(spark, data_dir, "pages")
    extracted_df = BlockLabeller.fit(pages_df).extract(repartition_if_small(pages_df))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    embeddings_df = read(spark, data_dir, "embeddings")
    queries_df = embeddings_df.where(col("vec_id") % QUERY_STRIDE == 0)
    return VectorIndex.build(embeddings_df).nearest(queries_df)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 contiguous, byte-balanced shards, with a checksum per document."""
    sizes_df = read(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
    )
    manifest_df = sharding.assign_shards(sizes_df, NUM_SHARDS).withColumns(
        {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    )
    return _move_columns_first(
        manifest_df,
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a corpus-sized source mix."""
    plan_df = mixing.plan_mix(read(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return _move_columns_first(
        plan_df, "doc_id", "size", "source_size", "target", "taken"
    )


def _move_columns_first(df: DataFrame, *leading_cols: str) -> DataFrame:
    return df.select(
        *leading_cols, *(name for name in df.columns if name not in leading_cols)
    )
