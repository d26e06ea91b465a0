"""A unigram word model with additive smoothing, used as a baseline for stronger language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, floor, log10, log2

from simrec.llm.counting import count_keys
from simrec.llm.text_arrays import (
    Ragged,
    distinct,
    look_up,
    to_lowercase_bytes,
    slice_batches,
    hash_words,
)
from simrec.llm.text_scores import with_scores

SMOOTHING = 0.1
END_TOKEN = 0


@dataclass(frozen=True)
class UnigramModel:
    """Token counts, split into a `frequent` broadcast lookup and a `rare` table that is joined."""

    frequent: Broadcast
    rare: DataFrame
    tokens: int
    vocabulary: int

    @classmethod
    def fit(cls, docs: DataFrame, max_broadcast_words: int = 2**20) -> "UnigramModel":
        """Count the ASCII-lowercased words of all texts, plus one end token per text.

        `max_broadcast_words` does not affect results. It keeps frequent words out of the join,
        where they would be hot keys.
        """
        counts = count_keys(docs, lambda texts: _tokenize(texts).values)
        magnitude = floor(log2("count")).alias("magnitude")
        histogram = counts.groupBy(magnitude).agg(count("*"), F.sum("count")).collect()
        num_tokens, vocab_size, min_magnitude = 0, 0, 64
        for bucket, num_words, occurrences in sorted(histogram, reverse=True):
            num_tokens = num_tokens + occurrences
            vocab_size = vocab_size + num_words
            min_magnitude = (
                bucket if vocab_size <= max_broadcast_words else min_magnitude
            )
        frequent_counts = (
            counts.where(magnitude >= min_magnitude).toArrow().sort_by("key")
        )
        lookup = frequent_counts["key"].to_numpy(), frequent_counts["count"].to_numpy()
        broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)
        return cls(
            broadcast_lookup,
            counts.where(magnitude < min_magnitude),
            num_tokens,
            vocab_size,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with `n_tokens`, `n_known` and its log10 probability `base_score`.

        A null text is treated as empty and has only the end token. Duplicate rows are each scored.
        Other columns pass through, unless an output column with the same name overwrites them.
        """
        return with_scores(docs, self)

    def frequent_part(self) -> Column:
        """Return a struct of statistics for the frequent tokens in `text`, plus the other tokens."""
        frequent = self.frequent

        def score_frequent_tokens(texts: pa.Array) -> pa.StructArray:
            tokens = _tokenize(texts)
            keys, inverse = distinct(tokens.values.view(np.int64))
            counts = look_up(*frequent.value, keys, 0)
            is_frequent = (counts > 0)[inverse]
            fields = {
                "tokens": tokens.lengths,
                "known": tokens.sums(is_frequent, np.int64),
                "gain": tokens.sums(np.log10(1 + counts / SMOOTHING)[inverse]),
                "others": Ragged(keys[inverse], tokens.offsets)
                .where(~is_frequent)
                .as_lists(),
            }
            return pa.record_batch(fields).to_struct_array()

        @arrow_udf("tokens BIGINT, known BIGINT, gain DOUBLE, others ARRAY<BIGINT>")
        def frequent_part(texts: pa.Array) -> pa.Array:
            chunks = slice_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [score_frequent_tokens(chunk["text"]) for chunk in chunks]
            )

        return frequent_part("text")

    def finish(self, partial_scores: DataFrame) -> DataFrame:
        """Combine `part` with rare-token counts into `n_tokens`, `n_known` and `base_score` per `row`."""
        remaining_tokens = partial_scores.selectExpr(
            "row", "explode(part.others) AS key"
        )
        rare_scores = remaining_tokens.join(self.rare, "key").groupBy("row")
        rare_scores = rare_scores.agg(
            count("*").alias("known"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("gain"),
        )
        unseen_log_prob = float(
            np.log10(SMOOTHING / (self.tokens + SMOOTHING * (self.vocabulary + 1)))
        )
        scores = {
            "n_tokens": col("part.tokens"),
            "n_known": expr("part.known + coalesce(known, 0)"),
            "base_score": expr("part.gain + coalesce(gain, 0)")
            + col("part.tokens") * unseen_log_prob,
        }
        joined = partial_scores.join(rare_scores, "row", "left")
        return joined.select(
            "row", *(value.alias(name) for name, value in scores.items())
        )


def _tokenize(texts: pa.Array) -> Ragged:
    return hash_words(to_lowercase_bytes(texts)).ended_by(END_TOKEN)
