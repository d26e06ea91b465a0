"""End-to-end pipeline tests on a synthetic corpus with a known outcome for every document."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from simrec.workspace import materialize
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
CLEAN = range(200)
TOXIC = range(200, 260)
JUNK = range(260, 280)
COPIES = range(280, 320)


def write_tables(data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    pq.write_table(
        make_arrow_table(docs, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id BIGINT, toxic INT"),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    rng = Random(1)
    texts = [prose(rng, 100) for _ in CLEAN[1:]] + [LONG_TEXT[:100_000]]
    # "grawlix" is a placeholder for a toxic term.
    texts += [" grawlix ".join(prose(rng, 30) for _ in range(4)) for _ in TOXIC]
    texts += [*EDGE_CASE_TEXTS, *(prose(rng, 100).upper() for _ in range(10))]
    texts += [texts[i] + " more" * (i % 2) for i in range(len(COPIES))]
    rows = [
        (i, text, None, ["a", "b", None][i % 3], None) for i, text in enumerate(texts)
    ]
    rows += [rows[50], (None, prose(rng, 100), None, "a", None)]
    labels = [(i, int(i in TOXIC)) for i in range(TOXIC.stop)]
    data_dir = write_tables(tmp_path_factory.mktemp("corpus"), rows, labels)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {
        "input": with_conflicting_columns(
            docs_df, "score", "kept", "row", "size", "length"
        )
    }
    docs_df = results["input"]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, data_dir))
    return results


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows.select("doc_id").collect())


def test_each_filter_removes_only_expected_documents(stages):
    input_ids, non_toxic_ids, high_quality_ids, deduped_ids = map(
        ids, list(stages.values())[:4]
    )
    assert input_ids - non_toxic_ids == Counter(TOXIC)
    assert non_toxic_ids - high_quality_ids == Counter(JUNK)
    assert deduped_ids == Counter(CLEAN)


def test_stages_before_packing_preserve_input_columns(stages):
    assert {tuple(df.columns) for df in list(stages.values())[:-1]} == {
        tuple(stages["input"].columns)
    }


def test_packing_includes_every_row_from_source_mixing(stages):
    sampled_counts = ids(stages["source_mixing"])
    assert set(sampled_counts) < set(CLEAN) and 1 < max(sampled_counts.values()) <= 3
    assert ids(stages["packing"].where("piece = 0")) == sampled_counts
    assert stages["packing"].where("octet_length(ids) != 4 * length").isEmpty()


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).isEmpty()
