"""Tests for exact unigram scores, and for context-mixing probabilities and generalization."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import PandasCogroupedOps

from simrec.llm import context_mixing, lm_scoring, queries
from simrec.llm.context_counts import ContextCounts, hash_contexts
from simrec.llm.context_mixing import CostCache, Mixer, encode_byte_events
from simrec.llm.lm_scoring import ContextMixingModel
from simrec.llm.text_arrays import to_lowercase_bytes
from simrec.llm.unigram import UnigramModel
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df

TRAINING_TEXTS = [*EDGE_CASE_TEXTS, *(prose(Random(n), 100) for n in range(150))]


def events(texts):
    return encode_byte_events(to_lowercase_bytes(pa.array(texts, pa.string())))


def tokens(text: str | None) -> list:
    return [*split_words(lower(text)), None]


def expected_unigram_stats(counts: Counter, text: str | None) -> tuple:
    freqs = [counts[token] for token in tokens(text)]
    total = counts.total() + 0.1 * (len(counts) + 1)
    return (
        len(freqs),
        sum(map(bool, freqs)),
        sum(math.log10((c + 0.1) / total) for c in freqs),
    )


def build_context_counts(texts) -> ContextCounts:
    byte_events = events(texts).values
    keys = (hash_contexts(byte_events) | byte_events & 255).ravel()
    return ContextCounts.summed(keys, np.ones(len(keys), np.int64))


def bits_in_context(text: str | None):
    """Yield ((context, bit prefix), next bit) for each byte, predictor and bit position."""
    data = b"\xff" * 32 + lower(text).encode() + b"\xff"
    for pos in range(32, len(data)):
        word = re.split(rb"[\s\xff]", data[pos - 32 : pos])[-1]
        contexts = [
            *(data[pos - order : pos] for order in range(5)),
            (word, data[pos - 1]),
        ]
        bits = f"{data[pos]:08b}"
        yield from (
            ((context, bits[:n]), bits[n]) for context in contexts for n in range(8)
        )


@pytest.fixture(scope="module")
def table():
    return build_context_counts(TRAINING_TEXTS)


@pytest.fixture(scope="module")
def model(spark):
    return ContextMixingModel.fit(make_documents_df(spark, TRAINING_TEXTS))


@pytest.mark.parametrize("broadcast_words", [0, 100])
def test_unigram_scores_are_exact_regardless_of_broadcast_size(spark, broadcast_words):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    texts = [*EDGE_CASE_TEXTS, "never seen", LONG_TEXT]
    docs_df = with_conflicting_columns(
        make_df(spark, [*enumerate(texts), (3, texts[3])], DOCS_SCHEMA),
        "row",
        "n_known",
    )
    rows = (
        UnigramModel.fit(make_documents_df(spark, TRAINING_TEXTS), broadcast_words)
        .score(docs_df)
        .collect()
    )
    assert [row.row for row in rows] == ["mine"] * (len(texts) + 1)
    for row in rows:
        expected = expected_unigram_stats(counts, texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-10
        )


def test_events_are_independent_of_adjacent_texts_and_chunk_size(monkeypatch):
    texts = [*EDGE_CASE_TEXTS, "x" * 70, "a", "ab", "abc", TRAINING_TEXTS[-1]]
    per_text_events = np.concatenate([events([text]).values for text in texts])
    monkeypatch.setattr(context_mixing, "STRETCH_BYTES", 7)
    assert events(texts).values.tolist() == per_text_events.tolist()
    first, second = (
        events(["one abcdefg", "two abcdefg", "xbcdefg"]).values[[10, 22]] >> 40
    )
    assert first == second != events(["xbcdefg"]).values[6] >> 40


def test_bit_counts_match_reference_counts(table):
    counts = Counter(pair for text in TRAINING_TEXTS for pair in bits_in_context(text))
    for text in [*TRAINING_TEXTS, "never seen"]:
        bit_counts, indices = table.bit_counts(events([text]).values)
        expected = [
            counts[context, bit] for context, _ in bits_in_context(text) for bit in "01"
        ]
        assert bit_counts[indices.T].ravel().tolist() == expected


@pytest.mark.parametrize("broadcast_events, crowd", [(0, 3), (500, 40)])
def test_sharded_scores_match_unsharded_scores(
    spark, table, monkeypatch, broadcast_events, crowd
):
    monkeypatch.setattr(lm_scoring, "EVENTS_PER_MIXER", 1_000)
    monkeypatch.setattr(lm_scoring, "ASKED_PER_TASK", 5_000)
    monkeypatch.setattr(lm_scoring, "CROWD_EVENTS", crowd)
    model = ContextMixingModel.fit(
        make_documents_df(spark, TRAINING_TEXTS), broadcast_events
    )
    assert (
        model.layout.value[0].shards > 1
        and len(model.frequent.value.events) <= broadcast_events
    )
    texts = [
        *TRAINING_TEXTS,
        "never seen",
        prose(Random(-1), 500).replace(" ", "\t", 200),
    ]
    rows = model.score(make_documents_df(spark, texts)).collect()
    encoded = events([row.text for row in rows])
    bits = encoded.sums(Mixer(table, model.parameters).cost(encoded.values))
    assert len(rows) == len(texts)
    assert [row.bits_per_byte for row in rows] == pytest.approx(
        bits / encoded.lengths, abs=1e-6
    )


def test_millions_of_contexts_remain_distinguishable(spark):
    # Each random text appears four times, so a model that keeps contexts distinct can memorize it.
    rng = Random(0)
    texts = [
        "".join(map(chr, rng.choices(range(33, 127), k=1_000))) for _ in range(1_000)
    ]
    model = ContextMixingModel.fit(make_documents_df(spark, texts * 4))
    rows = model.score(make_documents_df(spark, texts[:20])).collect()
    assert max(row.bits_per_byte for row in rows) < 0.2


def test_next_byte_probabilities_sum_to_one(model, table):
    mixer = Mixer(table, model.parameters)
    for event in events(["kalomi unseen"]).values:
        candidates = (event >> 8 << 8) | np.arange(256, dtype=np.uint64)
        assert np.exp2(-mixer.cost(candidates)).sum() == pytest.approx(1, abs=1e-4)


def test_trained_mixer_outperforms_averaging_on_unseen_text(model, table):
    unseen_events = events([prose(Random(-999), 2_000)]).values
    mixer = Mixer(table, model.parameters)
    assert (
        mixer.cost(unseen_events).mean() < 0.9 * Mixer(table).cost(unseen_events).mean()
    )


@pytest.mark.parametrize("known", [0, 1, 5_000])
def test_cost_cache_returns_hits_and_reports_misses(known):
    keys = np.append(
        np.random.default_rng(0).integers(1, 2**64, 9_999, np.uint64), np.uint64(0)
    )
    costs, misses = CostCache(keys[:known], np.arange(1, known + 1)).look_up(keys)
    assert costs.tolist() == [*range(1, known + 1), *[0] * (len(keys) - known)]
    assert misses.tolist() == list(range(known, len(keys)))


def test_training_does_not_depend_on_order_or_partitioning(cramped_spark, model):
    retrained = ContextMixingModel.fit(
        make_documents_df(cramped_spark, TRAINING_TEXTS[::-1]).repartition(5)
    )
    assert (retrained.parameters == model.parameters).all()


def test_noise_scores_worse_than_prose_and_identical_texts_score_equally(spark, model):
    clean_text = prose(Random(1_000), 100)
    shuffled_text = "".join(Random(1).sample(clean_text, len(clean_text)))
    texts = [clean_text, shuffled_text, LONG_TEXT, *EDGE_CASE_TEXTS, clean_text]
    scored_df = model.score(
        with_conflicting_columns(make_documents_df(spark, texts), "score")
    )
    rows = sorted(scored_df.select("doc_id", "score", "bits_per_byte").collect())
    assert (
        max(rows[0].bits_per_byte, rows[2].bits_per_byte)
        < 1.5
        < 4
        < rows[1].bits_per_byte
    )
    assert rows[0].score == rows[-1].score and rows[3].score == rows[4].score
    assert all(-math.inf < row.score < 0 for row in rows)


def test_models_fitted_on_empty_input_are_uniform(spark):
    empty_df = make_documents_df(spark, [])
    doc_df = make_documents_df(spark, ["any text"])
    assert ContextMixingModel.fit(empty_df).score(
        doc_df
    ).first().bits_per_byte == pytest.approx(8)
    unigram = UnigramModel.fit(empty_df)
    assert (
        unigram.score(doc_df).first()[1:] == (3, 0, 0)
        and unigram.score(empty_df).isEmpty()
    )


def test_query_excludes_held_out_documents_from_training(spark, small_data):
    texts = dict(
        queries.read(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    rows = queries.language_model_scores(spark, small_data).collect()
    counts = Counter(
        t for row in rows if not row.held_out for t in tokens(texts[row.doc_id])
    )
    assert (
        len(rows) == len(texts)
        and 0 < sum(row.held_out for row in rows) < len(rows) / 5
    )
    for row in rows:
        expected = (*expected_unigram_stats(counts, texts[row.doc_id]), counts.total())
        actual = row.n_tokens, row.n_known, row.base_score, row.train_tokens
        assert actual == pytest.approx(expected)


def test_shard_output_row_count_is_independent_of_document_count(
    spark, model, monkeypatch
):
    output_dfs = []
    original_apply = PandasCogroupedOps.applyInArrow

    def capture_output(*args):
        output_dfs.append(original_apply(*args))
        return output_dfs[-1]

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", capture_output)
    scored_df = model.score(
        make_documents_df(spark, [f"never seen {n}" for n in range(300)])
    )
    assert len(scored_df.collect()) == 300
    assert [df.count() for df in output_dfs] == [model.layout.value[0].shards ** 2]
