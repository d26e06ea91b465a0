"""Test the quality ledger against plain Python and SQL references. All texts are synthetic."""

from collections import Counter
from random import Random

import duckdb
import pytest

from simrec.llm import quality, queries
from simrec.llm.quality import BASE_POLICY, RULE_BITS, CURRENT_POLICY, QualityPolicy
from simrec.workspace import materialize
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal, make_df, collect_sorted

CLEAN_TEXT = prose(Random(1), 200)
LOW_QUALITY_TEXTS = {
    "too_few_words": prose(Random(2), 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(" ", "$ "),
    "repeated_lines": "\nsubscribe-today\n".join(
        prose(Random(n), 4) for n in range(40)
    ),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(100, 200))),
    "short_words": " ".join(Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=80)),
    "long_words": " ".join(word * 4 for word in CLEAN_TEXT.split()),
}


def measure(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [
        CLEAN_TEXT,
        *LOW_QUALITY_TEXTS.values(),
        *EDGE_CASE_TEXTS,
        LOW_QUALITY_TEXTS["many_symbols"].upper(),
    ]
    return materialize(quality.build_ledger(make_documents_df(spark, texts)))


def test_metrics_match_reference_on_edge_case_repetitive_and_long_texts(spark):
    rng = Random(4)
    random_texts = [
        "".join(rng.choices("a1 \n", k=rng.randint(0, 80))) for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, LONG_TEXT, "again " * 100_000]
    rows = sorted(quality.build_ledger(make_documents_df(spark, texts)).collect())
    assert [row[1:6] for row in rows] == list(map(measure, texts))


def test_each_low_quality_text_sets_only_its_rule_bit(ledger):
    failure_masks = [row.failures for row in sorted(ledger.collect())]
    assert failure_masks[: len(LOW_QUALITY_TEXTS) + 1] == [
        0,
        *(RULE_BITS[rule] for rule in LOW_QUALITY_TEXTS),
    ]
    assert failure_masks[len(LOW_QUALITY_TEXTS) + 1] == RULE_BITS["too_few_words"]


@pytest.mark.parametrize("policy", [BASE_POLICY, CURRENT_POLICY])
def test_ablation_matches_toggling_each_rule(ledger, policy):
    failure_masks = [row.failures for row in ledger.collect()]
    report = quality.ablate_rules(ledger, policy).collect()
    assert {row.rule for row in report} == set(RULE_BITS)
    for row in report:
        toggled_policy = QualityPolicy(0, tuple(set(policy.rules) ^ {row.rule}))
        num_flipped = sum(
            bool(mask & policy.mask) != bool(mask & toggled_policy.mask)
            for mask in failure_masks
        )
        matching_masks = [mask for mask in failure_masks if mask & row.bit]
        assert (row.failed_docs, row.decided_docs) == (len(matching_masks), num_flipped)
        assert row.enforced == (row.rule in policy.rules)
        assert all(
            mask & row.co_failures == mask == mask | row.implied_failures
            for mask in matching_masks
        )


def test_compares_policy_versions_using_only_the_ledger(ledger):
    accepted_df = quality.compare_policies(ledger, [BASE_POLICY, CURRENT_POLICY]).where(
        "kept"
    )
    assert collect_sorted(accepted_df.select("policy_version", "docs")) == [
        (1, 8),
        (2, 1),
    ]


def test_filter_preserves_duplicates_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, CLEAN_TEXT),
        (2, None),
        (3, "short"),
    ]
    docs_df = materialize(
        with_conflicting_columns(
            make_df(spark, rows, DOCS_SCHEMA), "row", "kept", "n_words", "failures"
        )
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert collect_sorted(filtered_df) == collect_sorted(
        docs_df.where("length(text) > 5")
    ) and not uses_python_workers(filtered_df)
    assert quality.build_ledger(docs_df).count() == len(rows)


def test_empty_input_returns_empty_results(spark):
    ledger_df = quality.build_ledger(make_documents_df(spark, []))
    assert ledger_df.isEmpty() and quality.ablate_rules(ledger_df).isEmpty()


def test_query_matches_reference_sql_and_quality_labels(spark, small_data):
    result_df = queries.quality_ledger(spark, small_data)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_data}/documents.parquet'"
        )
        assert_tables_equal(
            result_df, connection.sql(queries.QUALITY_LEDGER_SQL).to_arrow_table()
        )
    labelled_df = result_df.join(queries.read(spark, small_data, "labels"), "doc_id")
    assert labelled_df.where("n_words >= 50 AND kept != (quality = 1)").isEmpty()
