"""Pack tokenized documents into as few fixed-length training sequences as possible.

`tokenize_into_pieces` tokenizes documents and splits only those longer than a sequence. `pack`
builds a small histogram of piece lengths, passes it to `packing_plan`, and assigns each piece a
slot by its rank among pieces of the same length. `assemble_sequences` concatenates the token IDs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from simrec.llm.columns import unique_column_name
from simrec.llm.joins import broadcast_if_small
from simrec.llm.packing_plan import Pattern, plan_sequences
from simrec.llm.prefix_sums import with_prefix_sums
from simrec.llm.scratch import materialize
from simrec.llm.text_arrays import Ragged, concat_ranges, slice_batches
from simrec.llm.tokenizing import Encoder
from simrec.sources.filesystem import HadoopPath

SEQUENCE_CAPACITY = 2048
# Tokenization needs many times the text's size in memory, so use smaller slices than most steps.
SLICE_BYTES = 2**19
PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
RUN_FIELDS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split into pieces of at most `capacity` tokens.

    `tokenizer_path` is a `tokenizers` JSON file on any file system Spark can read; executors do not
    need access to it. Only a document's first piece can be shorter than `capacity`. Returns
    `doc_id`, the 0-based `piece` index, its token offset `start`, its `length`, and the token `ids`
    as little-endian uint32 values. Null or empty text yields one piece containing only the EOS
    token. Duplicate rows and rows with null IDs each get their own pieces. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        HadoopPath(spark, tokenizer_path).read_text()
    )
    # Each Python worker deserializes a broadcast once, so its tasks share the encoder cached here.
    encoder_cache = spark.sparkContext.broadcast([])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=SLICE_BYTES):
            if not encoder_cache.value:
                encoder_cache.value.append(Encoder(tokenizer_json.value))
            token_ids = (
                encoder_cache.value[0].encode(batch["text"]).ended_by(eos_token_id)
            )
            yield _split_into_pieces(batch["doc_id"], token_ids, capacity)

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` (consecutive from 0) and an `offset` within that sequence.

    `pieces` must have `doc_id`, `piece` and a `length` between 1 and `capacity`. Other columns pass
    through, except that existing `sequence_id` and `offset` columns are replaced. Pieces of equal
    length are assigned in hash order to spread out adjacent documents; duplicate rows each get
    their own slot. Ranks are computed with prefix sums so that a very common length does not skew
    a single task, and the token IDs are excluded from that sort.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "row")
    indexed_pieces = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    histogram = dict(indexed_pieces.groupBy("length").count().collect())
    # The plan's size depends on the capacity, not on the number of pieces.
    runs = pieces.sparkSession.createDataFrame(
        _plan_to_runs(plan_sequences(histogram, capacity))
    )

    sort_keys = indexed_pieces.select(
        "length", xxhash64("doc_id", "piece").alias("draw"), row_id_col
    )
    assignments = (
        with_prefix_sums(sort_keys, sort_keys.columns, rank=lit(1))
        .join(broadcast(runs), "length")
        .withColumn("place", col("rank") - col("first_rank"))
        .where("place >= 0 AND place < pieces")
        .selectExpr(
            row_id_col,
            "first_sequence + place div per_sequence AS sequence_id",
            "offset + place % per_sequence * length AS offset",
        )
    )
    return indexed_pieces.join(
        broadcast_if_small(assignments, sum(histogram.values())), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: Ragged, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_ids.lengths // capacity)
    doc_idx = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    stop = (
        token_ids.lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    )
    start = np.maximum(stop - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": Ragged.of_lengths(token_ids.values, stop - start).as_binaries(),
        }
    )


def _plan_to_runs(plan: list[Pattern]) -> pa.Table:
    """Map each part of each pattern to a range of piece ranks, ordered by ascending length."""
    runs, sequence_id = [], 0
    for pattern in plan:
        offset = 0
        for length, count in pattern.parts:
            runs.append((length, count * pattern.repeats, count, sequence_id, offset))
            offset += length * count
        sequence_id += pattern.repeats
    length, piece_counts, *other_columns = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    return pa.table(
        [length, np.cumsum(piece_counts) - piece_counts, piece_counts, *other_columns],
        names=RUN_FIELDS,
    )
