"""Document quality rules, with results stored in a ledger table of failure bitmasks.

Scanning the text is the expensive step, so it happens once: `build_ledger` computes each document's
metrics and records each rule's result as one bit. A policy is a mask over those bits, so applying
another policy version or running a rule ablation only reads the ledger.

All logic uses native Spark expressions, and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from simrec.llm.columns import WORD_PATTERN, let, null_to_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# Each rule's failure condition, as a SQL predicate over the metrics. A rule's position determines
# its bit, so stored ledgers stay valid as long as new rules are only appended.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 30 * word_chars",
    "mostly_capitals": "100 * n_capitals > 60 * word_chars",
    "few_letters": "100 * n_non_letters > 50 * word_chars",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self, failures: Column) -> Column:
        """Return the failure bits for the rules this policy enforces."""
        return failures.bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "mostly_capitals",
        "few_letters",
        "short_words",
        "long_words",
    ),
)


def build_ledger(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id`, the text metrics and the `failures` bitmask for each input row.

    Persist the result and apply policies to the stored table. Null text is treated as empty: all
    its metrics are 0 and it fails `too_few_words`. Text is never truncated. Duplicate rows and rows
    with null ids are preserved, and other columns are ignored.
    """
    metrics_df = docs_df.select(
        "doc_id", inline(array(_compute_text_metrics(null_to_empty("text"))))
    )
    return metrics_df.withColumn("failures", _build_failure_mask())


def apply_policy(
    ledger_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the `kept` flag and the `policy_version` used to compute it."""
    return ledger_df.withColumns(
        {
            "kept": policy.violations(col("failures")) == 0,
            "policy_version": lit(policy.version),
        }
    )


def filter_by_quality(
    docs_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, preserving all input columns regardless of name."""
    metrics_df = docs_df.select(
        struct("*").alias("row"),
        inline(array(_compute_text_metrics(null_to_empty("text")))),
    )
    evaluated_df = apply_policy(
        metrics_df.withColumn("failures", _build_failure_mask()), policy
    )
    return evaluated_df.where("kept").select("row.*")


def ablate_rules(
    ledger_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Report each rule's impact under a policy: one row per rule, or none for an empty ledger.

    `failed_docs` counts the documents that fail the rule. `decided_docs` and `decided_words` cover
    those that fail no other rule in the policy: they would be kept if the rule is `enforced` and
    were removed, or rejected if it is not and were added. `co_failures` is the bitmask of rules
    that fail together with this one at least once, and `implied_failures` of those that always do.
    """
    rules = [
        struct(lit(name).alias("rule"), lit(RULE_BITS[name]).alias("bit"))
        for name in RULE_BITS
    ]
    failures, bit = col("failures"), col("bit")
    fails_rule = failures.bitwiseAND(bit) != 0
    is_only_failure = fails_rule & (
        policy.violations(failures).bitwiseAND(bitwise_not(bit)) == 0
    )
    return (
        _count_by_failure_mask(ledger_df)
        .select("*", inline(array(*rules)))
        .groupBy("rule", "bit", (policy.violations(bit) != 0).alias("enforced"))
        .agg(
            _sum_if(fails_rule, "docs").alias("failed_docs"),
            _sum_if(is_only_failure, "docs").alias("decided_docs"),
            _sum_if(is_only_failure, "words").alias("decided_words"),
            bit_or(when(fails_rule, failures)).alias("co_failures"),
            bit_and(when(fails_rule, failures)).alias("implied_failures"),
        )
    )


def compare_policies(
    ledger_df: DataFrame, policies: Sequence[QualityPolicy]
) -> DataFrame:
    """Count the documents and words kept and rejected by each policy version."""
    policy_results = [
        struct(
            lit(policy.version).alias("policy_version"),
            (policy.violations(col("failures")) == 0).alias("kept"),
        )
        for policy in policies
    ]
    return (
        _count_by_failure_mask(ledger_df)
        .select("docs", "words", inline(array(*policy_results)))
        .groupBy("policy_version", "kept")
        .agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))
    )


def _count_by_failure_mask(ledger_df: DataFrame) -> DataFrame:
    """Count documents and words per failure mask. The result is bounded for any ledger size."""
    return ledger_df.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def _build_failure_mask() -> Column:
    bits = (
        when(expr(predicate), RULE_BITS[name]).otherwise(0)
        for name, predicate in RULES.items()
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits).cast("bigint")


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column, distinct_lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": _total_length(words),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": size(lines),
            "dup_line_chars": _total_length(lines) - _total_length(distinct_lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        non_blank_lines,
        lambda lines: let(
            array_distinct(lines),
            lambda distinct: let(
                all_words, lambda words: build_metrics(words, lines, distinct)
            ),
        ),
    )


def _total_length(strings: Column) -> Column:
    return length(concat_ws("", strings))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text, in O(n log n).

    Each n-gram is encoded as a string of its words followed by its position. Sorting these strings
    makes equal n-grams adjacent, so no hashing is needed and the count is exact.
    """

    def encode_ngram(_: Column, start: Column) -> Column:
        ngram = (words[start + offset] for offset in range(WINDOW_WORDS))
        return concat_ws(" ", *ngram, start.cast("string"))

    def find_duplicates(entries: Column) -> Column:
        return let(
            transform(entries, lambda entry: substring_index(entry, " ", WINDOW_WORDS)),
            lambda ngrams: F.filter(
                entries,
                lambda _, idx: (ngrams[idx] == get(ngrams, idx - 1))
                | (ngrams[idx] == get(ngrams, idx + 1)),
            ),
        )

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, idx: least(get(starts, idx + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(word_counts, lit(0), lambda total, count: total + count)

    first_words = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    duplicates = let(sort_array(transform(first_words, encode_ngram)), find_duplicates)
    positions = transform(
        duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    return let(sort_array(positions), count_covered_words)
