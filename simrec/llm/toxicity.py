"""Toxicity classification using the likelihood ratio of toxic and non-toxic Kneser-Ney models.

The models are fitted on a bounded sample of labelled documents and broadcast. Scoring is a single
pass over full texts with no shuffle, and uses only the document text.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, explode, lit

from simrec.llm import kneser_ney
from simrec.llm.calibration import Calibration
from simrec.llm.sampling import sample_rows, limit_by_bytes
from simrec.llm.text_arrays import (
    NOT_PUNCTUATION,
    SLICE_BYTES,
    Ragged,
    to_lowercase_bytes,
    slice_batches,
    hash_words,
)
from simrec.settings import get_task_count

THRESHOLD = 0.5
CALIBRATION_FOLDS = 3
# Feature views: whole words (None) and stems truncated to the given number of bytes. Stems let the
# model generalize to other forms of a word.
VIEWS = (None, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """One model pair per view, with a calibration from their mean log ratio to a probability."""

    models: Broadcast
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_docs_per_class: int = 3000,
        max_bytes_per_class: int = 6 * 2**20,
    ) -> "ToxicityModel":
        """Fit on `labels` (`doc_id`, `toxic`) joined to the full texts in `docs`.

        The per-class limits bound the sample size and therefore the broadcast size. Labels that
        are null or have no text are skipped, and an id with conflicting labels is treated as toxic.
        If either class has no examples, every text gets the same score.
        """
        labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
        labels = labels.agg(F.max(col("toxic").cast("int") != 0).alias("toxic"))
        class_counts = dict(labels.groupBy("toxic").count().collect())

        def sample_class(toxic: bool) -> DataFrame:
            ids = sample_rows(
                labels.where(col("toxic") == toxic), "doc_id", max_docs_per_class
            )
            texts = docs.select("doc_id", "text").join(broadcast(ids), "doc_id")
            texts = texts.select("text", "toxic").where("text != ''").distinct()
            return limit_by_bytes(texts, "text", "text", max_bytes_per_class)

        models, log_ratios, is_toxic = _cross_fit_distributed(
            sample_class(False).union(sample_class(True))
        )
        label_counts = np.where(
            is_toxic, class_counts.get(True, 0), class_counts.get(False, 0)
        )
        sample_counts = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
        calibration = Calibration.fit(
            _signed_sqrt(log_ratios), is_toxic, label_counts / sample_counts
        )
        return cls(docs.sparkSession.sparkContext.broadcast(models), calibration)

    def probability(self, text: Column) -> Column:
        """Return the probability that a text of any length is toxic, or 0 if it is null or empty."""
        models = self.models
        calibration = self.calibration

        def score_batch(texts: Ragged) -> np.ndarray:
            log_ratios = [
                _baseline_adjusted_log_ratios(
                    model_pair, _extract_events(texts, stem_length), len(texts)
                )
                for model_pair, stem_length in zip(models.value, VIEWS)
            ]
            return np.where(
                texts.lengths > 0,
                calibration(_signed_sqrt(np.mean(log_ratios, axis=0))),
                0.0,
            )

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                chunks = slice_batches([pa.record_batch({"text": batch})])
                yield pa.array(
                    np.concatenate(
                        [
                            score_batch(to_lowercase_bytes(chunk["text"]))
                            for chunk in chunks
                        ]
                    )
                )

        return toxicity(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` and `predicted` (0 or 1), overwriting existing columns with those names."""
        scored = docs.withColumn("score", self.probability(col("text")))
        return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))

    def keep_harmless(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, preserving duplicates and all columns."""
        return docs.where(self.probability(col("text")) < THRESHOLD)


def _extract_events(texts: Ragged, stem_length: int | None) -> kneser_ney.Events:
    """Extract n-gram events. Hashing is chunked, as it needs many times the text size in memory."""
    chunks = texts.split(max(len(texts.values) // SLICE_BYTES, 1))
    word_hashes = [hash_words(chunk, NOT_PUNCTUATION, stem_length) for chunk in chunks]
    return kneser_ney.Events.of(Ragged.joined(word_hashes))


def _baseline_adjusted_log_ratios(
    models: list[kneser_ney.Model], events: kneser_ney.Events, num_texts: int
) -> np.ndarray:
    """Return per-word log ratios minus the unseen-word baseline, so that fits are comparable."""
    baseline = np.log(models[1]["unseen"] / models[0]["unseen"])
    has_words = np.bincount(events.text, minlength=num_texts) > 0
    return np.where(
        has_words, kneser_ney.log_ratios(models, events, num_texts) - baseline, 0.0
    )


def _signed_sqrt(log_ratios: np.ndarray) -> np.ndarray:
    """Apply a signed square root to stabilize the variance across the two classes.

    Non-toxic scores cluster near zero, while toxic scores vary widely. A calibration fitted to raw
    scores is dominated by the most abusive texts and misses milder ones when labels are scarce.
    """
    return np.sign(log_ratios) * np.sqrt(np.abs(log_ratios))


def _cross_fit_distributed(sample: DataFrame) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the models for each view, plus the out-of-fold log ratio and label of each text.

    Each view runs one task per held-out fold and one task that fits on the full sample.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        view, fold = divmod(group["fit"][0].as_py(), CALIBRATION_FOLDS + 1)
        sorted_group = group.sort_by([("toxic", "ascending"), ("text", "ascending")])
        fitted = _fit_fold(sorted_group, view, fold)
        return pa.table(
            {"view": [view], "fold": [fold], "fitted": [pickle.dumps(fitted)]}
        )

    fit_ids = explode(lit(list(range(len(VIEWS) * (CALIBRATION_FOLDS + 1)))))
    replicated = sample.withColumn("fit", fit_ids).repartition(
        get_task_count(sample.sparkSession), "fit"
    )
    rows = (
        replicated.groupBy("fit")
        .applyInArrow(fit_group, "view LONG, fold LONG, fitted BINARY")
        .collect()
    )
    if not rows:
        models, log_ratios, is_toxic = _fit_fold(
            sample.limit(0).toArrow(), 0, CALIBRATION_FOLDS
        )
        return [models] * len(VIEWS), log_ratios, is_toxic
    models, log_ratios, labels = zip(
        *(pickle.loads(row.fitted) for row in sorted(rows))
    )
    return list(filter(None, models)), sum(log_ratios) / len(VIEWS), labels[0]


def _fit_fold(
    sample: pa.Table, view: int, fold: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Fit on the other folds and score `fold`. Only the extra, empty fold returns its models."""
    is_toxic = sample["toxic"].to_numpy()
    events = _extract_events(to_lowercase_bytes(sample["text"]), VIEWS[view])
    toxic_mask = is_toxic[events.text]
    held_out_mask = events.text % CALIBRATION_FOLDS == fold
    models = kneser_ney.fit(
        events.where(~held_out_mask & ~toxic_mask),
        events.where(~held_out_mask & toxic_mask),
    )
    log_ratios = _baseline_adjusted_log_ratios(
        models, events.where(held_out_mask), len(sample)
    )
    return models if fold == CALIBRATION_FOLDS else [], log_ratios, is_toxic
