"""Test token ids against the reference tokenizer, and packing by round trip and lower bound."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from simrec.llm import packing, queries
from simrec.llm.packing_plan import best_fit, plan_sequences
from simrec.llm.tokenizing import Encoder
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    NO_BROADCAST_CONFIG,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import configured, make_df, collect_sorted

FRAGMENTS = [*"aZ9 \t\n\r'.,-é×ßЖ中\u00a0\u0085\u2003\x1c", "'s", "'ll", "  ", "the"]
FRAGMENTS += ["<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none()
)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        queries.default_tokenizer_path().removeprefix("file://")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@deterministic_settings
@given(texts=TEXTS)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [token_ids[i].tolist() for i in range(len(token_ids))] == expected


@deterministic_settings
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_each_piece_once_within_capacity(histogram):
    for planner in (plan_sequences, best_fit):
        assigned_counts = Counter()
        for parts, repeats in planner(histogram, 30):
            assert (
                repeats > 0 and 0 < sum(length * count for length, count in parts) <= 30
            )
            for length, count in parts:
                assigned_counts[length] += count * repeats
        assert assigned_counts == histogram


def test_exact_complements_use_fewer_sequences_than_best_fit():
    histogram = {51: 6, 27: 6, 26: 6, 23: 12}
    assert sum(pattern.repeats for pattern in best_fit(histogram, 100)) == 11
    assert sum(pattern.repeats for pattern in plan_sequences(histogram, 100)) == 9


def test_documents_round_trip_through_packed_sequences(cramped_spark, ids_of):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT[:200_000],
        " a" * 63,
        " a" * 64,
        *["the same"] * 300,
    ]
    texts += [prose(rng, rng.randint(1, 40)) for _ in range(200)]
    pieces_df = packing.tokenize_into_pieces(
        make_documents_df(cramped_spark, texts), queries.default_tokenizer_path(), 64
    )
    packed_df = packing.pack(pieces_df, 64)
    sequence_rows = packing.assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64

    restored_ids = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == len(restored_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored_ids[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert list(restored_ids.values()) == list(map(ids_of, texts))
    assert len(sequences) <= 1.01 * sum(map(len, restored_ids.values())) / 64


def test_packing_is_identical_with_and_without_broadcast(spark):
    rows = [(n, 0, 1 + n * n % 64) for n in range(500)]
    pieces_df = make_df(spark, rows, "doc_id BIGINT, piece INT, length BIGINT")
    with configured(spark, NO_BROADCAST_CONFIG):
        no_broadcast_rows = collect_sorted(packing.pack(pieces_df.repartition(5), 64))
    assert no_broadcast_rows == collect_sorted(packing.pack(pieces_df, 64)) and len(
        no_broadcast_rows
    ) == len(rows)


def test_packing_handles_duplicates_null_ids_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, [(1, "a")] * 3 + [(None, None)] * 2, DOCS_SCHEMA),
        "ids",
        "length",
    )
    pieces_df = packing.tokenize_into_pieces(docs_df, queries.default_tokenizer_path())
    packed_df = packing.pack(
        with_conflicting_columns(pieces_df, "row", "rank", "run", "offset")
    )
    rows = packed_df.orderBy("offset").collect()
    assert [row.offset for row in rows] == [
        0,
        *accumulate(row.length for row in rows[:-1]),
    ]
    assert len(rows) == 5 and {(row.row, row.rank, row.run) for row in rows} == {
        ("mine",) * 3
    }


def test_empty_input_returns_no_pieces_and_oversized_piece_raises(spark):
    pieces_df = packing.tokenize_into_pieces(
        make_documents_df(spark, []), queries.default_tokenizer_path()
    )
    assert packing.pack(pieces_df).isEmpty()
    with pytest.raises(ValueError):
        plan_sequences({11: 1}, 10)


def test_query_has_correct_checksums_and_at_most_one_extra_sequence(
    spark, small_data, ids_of
):
    doc_rows = queries.read(spark, small_data, "documents").collect()
    token_ids_by_doc = {
        row.doc_id: np.array(ids_of(row.text), "<u4") for row in doc_rows
    }
    rows = queries.packed_pieces(spark, small_data).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            token_ids_by_doc[row.doc_id][row.start :][: row.length]
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert (
        len({row.sequence_id for row in rows})
        <= math.ceil(total_tokens / packing.SEQUENCE_CAPACITY) + 1
    )
