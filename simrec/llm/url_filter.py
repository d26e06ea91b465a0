"""URL filtering with explicit rules, falling back to a character-level likelihood ratio.

Two Markov models are fitted, one on allowed URLs and one on blocked URLs. The difference between a
URL's per-character log-likelihoods is calibrated to the probability of the blocked class.
Classification is a single pass with no shuffle, so hot hosts cause no skew.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    exp,
    lit,
    regexp_extract,
    split,
    when,
)

from simrec.llm import markov
from simrec.llm.calibration import Calibration
from simrec.llm.columns import ascii_lower, null_to_empty
from simrec.llm.sampling import sample_rows, limit_by_bytes
from simrec.llm.scratch import materialize
from simrec.llm.text_arrays import Ragged, mix64, slice_batches

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NUM_FOLDS = 4
SLICE_BYTES = 2**19
# Words in the host names of gambling, adult, pharmacy, spam and advertising sites.
SUSPECT_TERMS = (
    "casino poker bet bets betting slots lottery adult porn xxx escort pills viagra cialis "
    "spam scam warez phishing malware ads adserver clickbait"
).split()


@dataclass(frozen=True)
class Rule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse `url` into `host` and `path`, and add the longest matching `rule` and its `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, and is lowercased. The path
    follows, up to `?` or `#`. Both are empty if the URL is null or has no `://`. If no rule matches,
    `rule` and `verdict` are null; ties in length go to the first rule listed. Duplicate rows are
    preserved, and existing columns with any of the four names are overwritten.
    """
    url_parts = [
        regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    ]
    parsed = pages.withColumns(
        {"host": ascii_lower(url_parts[0]), "path": url_parts[1]}
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))

    def select_first_match(values: list[str]) -> Column:
        conditions = (rule.fits(col("host"), col("path")) for rule in sorted_rules)
        return coalesce(*map(when, conditions, values), lit(None).cast("string"))

    return parsed.withColumns(
        {
            "rule": select_first_match([str(rule) for rule in sorted_rules]),
            "verdict": select_first_match([rule.verdict for rule in sorted_rules]),
        }
    )


@dataclass(frozen=True)
class UrlModel:
    """Markov models of allowed and blocked addresses, with a calibration of their log ratio.

    Addresses are assigned to folds by hash, and each fold is scored by a model pair fitted on the
    other folds. This prevents leakage: no model scores an address that it was trained on.
    """

    models: Broadcast
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_urls_per_class: int = 10_000,
        max_bytes_per_class: int = 2**20,
    ) -> "UrlModel":
        """Fit on the distinct `host` and `path` values of rows with a non-null `verdict`.

        The per-class limits bound the sample size and therefore the broadcast size. Calibration
        weights both classes equally. If either class has no examples, the model blocks nothing.
        """
        examples = examples.dropna(subset="verdict")
        examples = materialize(examples.select("verdict", _address()).distinct())

        def sample_class(verdict: str) -> pa.Array:
            df = examples.where(col("verdict") == verdict)
            df = sample_rows(df, "address", max_urls_per_class)
            df = limit_by_bytes(df, "address", "address", max_bytes_per_class)
            return df.toArrow()["address"].combine_chunks()

        allowed = sample_class("allow")
        blocked = sample_class("block")
        addresses = markov.to_code_points(pa.concat_arrays([allowed, blocked]))
        is_blocked = np.arange(len(addresses)) >= len(allowed)
        folds = _assign_folds(addresses)

        def fit_fold(fold: int, class_mask: np.ndarray) -> markov.Model:
            return markov.fit(
                addresses.take(np.flatnonzero(class_mask & (folds != fold)))
            )

        models = [
            [fit_fold(fold, ~is_blocked), fit_fold(fold, is_blocked)]
            for fold in range(NUM_FOLDS)
        ]
        class_sizes = np.where(is_blocked, len(blocked), len(allowed))
        weights = min(len(allowed), len(blocked)) / class_sizes
        calibration = Calibration.fit(
            _log_ratios(models, addresses), is_blocked, weights
        )
        return cls(examples.sparkSession.sparkContext.broadcast(models), calibration)

    def judge(self, rule_results: DataFrame, min_probability: float = 0.8) -> DataFrame:
        """Add `log_ratio` and `block_probability` to `apply_rules` output, and fill null verdicts.

        The model blocks a URL only at or above `min_probability`, since it is better to keep URLs
        that resemble neither class.
        """
        models = self.models

        @arrow_udf("double")
        def url_log_ratio(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                chunks = slice_batches(
                    [pa.record_batch({"text": batch})], size=SLICE_BYTES
                )
                addresses = (markov.to_code_points(chunk["text"]) for chunk in chunks)
                yield pa.array(
                    np.concatenate([_log_ratios(models.value, a) for a in addresses])
                )

        log_odds = (
            col("log_ratio") * self.calibration.slope + self.calibration.intercept
        )
        predicted_verdict = when(
            col("block_probability") >= min_probability, "block"
        ).otherwise("allow")
        return (
            rule_results.withColumn("log_ratio", url_log_ratio(_address()))
            .withColumn("block_probability", 1 / (1 + exp(-log_odds)))
            .withColumn("verdict", coalesce("verdict", predicted_verdict))
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    suspect_terms: Sequence[str] = SUSPECT_TERMS,
) -> DataFrame:
    """Assign each row the verdict of its longest matching rule, falling back to the model.

    The model is trained on the crawl itself. A URL is labelled as blocked if a rule blocks it, or
    if no rule matches and a word in its host name is a suspect term. All others are labelled as
    allowed: using only explicitly allowed URLs could get an entire top-level domain blocked.
    """
    rule_results = apply_rules(pages, rules)
    terms = lit(list(suspect_terms)).cast("array<string>")
    is_suspect = arrays_overlap(split("host", "[^a-z]+"), terms)
    training_label = coalesce("verdict", when(is_suspect, "block").otherwise("allow"))
    return UrlModel.fit(rule_results.withColumn("verdict", training_label)).judge(
        rule_results
    )


def _address() -> Column:
    return concat("host", "path").alias("address")


def _assign_folds(addresses: Ragged) -> np.ndarray:
    return mix64(addresses.sums(mix64(addresses.values), np.uint64)) % np.uint64(
        NUM_FOLDS
    )


def _log_ratios(models: list[list[markov.Model]], addresses: Ragged) -> np.ndarray:
    ratios = np.zeros(len(addresses))
    folds = _assign_folds(addresses)
    for fold, model_pair in enumerate(models):
        indices = np.flatnonzero(folds == fold)
        allowed_loglik, blocked_loglik = markov.mean_log_likelihoods(
            model_pair, addresses.take(indices)
        )
        ratios[indices] = blocked_loglik - allowed_loglik
    return ratios
