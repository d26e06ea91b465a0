"""Test the toxicity model's held-out accuracy. The "insults" are placeholders for real ones."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from simrec.llm import kneser_ney, queries
from simrec.llm.text_arrays import (
    combine_hashes,
    look_up,
    to_lowercase_bytes,
    hash_words,
)
from simrec.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

INSULTS = ["grawlix", "Quimp!", "you jarn"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def insert_insults(rng: Random, text: str) -> str:
    words = text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labelled_texts(seed: int, num_texts: int) -> list[str]:
    """Generate texts in which every fifth one, starting at index 0, is toxic."""
    rng = Random(seed)
    texts = [prose(rng, rng.randint(20, 200)) for _ in range(num_texts)]
    return [
        text if n % 5 else insert_insults(rng, text) for n, text in enumerate(texts)
    ]


def events(texts: list[str]) -> kneser_ney.Events:
    return kneser_ney.Events.of(hash_words(to_lowercase_bytes(pa.array(texts))))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (None, 1),
        (7, None),
        (9_999, 1),
        (0, 1),
    ]
    return ToxicityModel.fit(
        make_documents_df(spark, labelled_texts(1, 600)),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def test_probabilities_sum_to_one_and_duplicates_do_not_affect_fit():
    texts = labelled_texts(2, 300)
    clean_texts = [text for n, text in enumerate(texts) if n % 5]
    toxic_texts = texts[::5]
    models = kneser_ney.fit(events(clean_texts), events(toxic_texts))
    assert len(models[1]["pairs"][0]) > 0
    for model in models:
        word_hashes, unigram_probs = model["words"]
        for context_hash in [*model["contexts"][0], 1]:
            context = np.array([context_hash], np.uint64)
            bigram_mass = look_up(
                *model["pairs"], combine_hashes(context, word_hashes), 0
            ).sum()
            backoff_mass = look_up(*model["contexts"], context, 1) * (
                unigram_probs.sum() + model["unseen"]
            )
            assert bigram_mass + backoff_mass == pytest.approx(1)
    models_with_duplicates = kneser_ney.fit(
        events(clean_texts), events(toxic_texts + toxic_texts[:1] * 500)
    )
    log_ratios = [
        kneser_ney.log_ratios(pair, events(texts), 300)
        for pair in (models, models_with_duplicates)
    ]
    assert log_ratios[0] == pytest.approx(log_ratios[1])


def test_classifies_unseen_texts_correctly(spark, model):
    rows = model.score(make_documents_df(spark, labelled_texts(3, 300))).collect()
    assert all(
        row.predicted == (row.doc_id % 5 == 0) == (row.score >= 0.5) for row in rows
    )


def test_detects_insults_inserted_into_clean_training_text_and_long_text(spark, model):
    clean_texts = [labelled_texts(1, 600)[1], LONG_TEXT]
    texts = [*clean_texts, *(insert_insults(Random(4), text) for text in clean_texts)]
    scored_df = model.score(make_documents_df(spark, texts)).select(
        "doc_id", "predicted"
    )
    assert collect_sorted(scored_df) == [(0, 0), (1, 0), (2, 1), (3, 1)]


def test_filter_preserves_edge_cases_duplicates_and_conflicting_columns(spark, model):
    clean_rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs_df = make_df(spark, [*clean_rows, (1, "GRAWLIX, quimp")], DOCS_SCHEMA)
    docs_df = with_conflicting_columns(docs_df, "score", "predicted")
    assert collect_sorted(model.keep_harmless(docs_df)) == collect_sorted(
        docs_df.where("doc_id IS NULL")
    )
    scores = {row.text: row.score for row in model.score(docs_df).collect()}
    assert scores[None] == scores[""] == 0 and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "one class"]
)
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    docs_df = make_documents_df(spark, labelled_texts(5, 10))
    model = ToxicityModel.fit(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert (
        model.keep_harmless(docs_df).count() == 10
        and model.score(docs_df.limit(0)).isEmpty()
    )


def test_query_is_accurate_on_held_out_labels(spark, medium_data):
    labels_df = queries.read(spark, medium_data, "labels")
    held_out_df = queries.toxicity_scores(spark, medium_data).where("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.95


def test_small_training_set_gives_high_recall_and_few_false_positives(
    spark, sample_data
):
    data_dir = f"{sample_data}/sf0.1"
    docs_df, labels_df = (
        queries.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = ToxicityModel.fit(docs_df, labels_df.where("doc_id % 10 = 0"))
    scored_df = model.score(docs_df.join(labels_df.where("doc_id % 10 > 0"), "doc_id"))
    positive_rate_by_label = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] >= 0.8 and positive_rate_by_label[0] <= 0.005
