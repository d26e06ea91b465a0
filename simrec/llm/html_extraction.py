"""Extract the main text of web pages by sequence labelling of their leaf blocks.

A bidirectional LSTM classifies each block using the whole page as context. No manual labels are
needed: it trains on a bounded sample of pages whose markup identifies the article, and on synthetic
pages built from the sample's paragraphs. Extraction is then a single pass over whole pages, with no
shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from simrec.llm import bilstm
from simrec.llm.html_blocks import Block, extract_text_blocks
from simrec.llm.html_features import featurize_blocks
from simrec.llm.html_layouts import generate_synthetic_page
from simrec.llm.sampling import sample_rows, limit_by_bytes
from simrec.llm.text_arrays import Ragged, slice_batches

MADE_UP_PAGES = 2500
TRAINING_STEPS = 500
SLICE_BYTES = 2**20
# Fallback paragraph for synthetic pages when the sample contains no prose.
FILLER_TEXT = "This sentence stands in for a paragraph of an article, and has about the usual length."


@dataclass(frozen=True)
class BlockLabeller:
    weights: bilstm.Weights

    @classmethod
    def fit(
        cls,
        pages_df: DataFrame,
        max_pages: int = 200,
        max_bytes: int = 2**23,
        max_blocks: int = 150,
    ) -> "BlockLabeller":
        """Train on a sample of at most `max_pages` pages and `max_bytes` of `html` in total.

        To keep training fast, pages with over `max_blocks` blocks contribute only their paragraphs.
        """
        sample_df = sample_rows(pages_df.select("html").dropna(), "html", max_pages)
        sample_df = limit_by_bytes(sample_df, "html", "html", max_bytes)
        parsed_pages = [extract_text_blocks(row.html) for row in sample_df.collect()]
        examples = [
            _label_blocks_from_markup(page)
            for page in parsed_pages
            if len(page) <= max_blocks and _has_article_element(page)
        ]
        paragraphs = [
            block.text
            for page in parsed_pages
            for block in page
            if _is_prose(block.text)
        ]
        rng = Random(0)
        examples += [
            generate_synthetic_page(paragraphs or [FILLER_TEXT], rng)
            for _ in range(MADE_UP_PAGES)
        ]
        blocks, labels = zip(*examples)
        return cls(
            bilstm.train(
                featurize_blocks(blocks), np.concatenate(labels), TRAINING_STEPS
            )
        )

    def main_texts(self, pages: Sequence[str | None]) -> list[str]:
        parsed_pages = [extract_text_blocks(page) for page in pages]
        features = featurize_blocks(parsed_pages)
        is_main = Ragged(
            bilstm.predict(self.weights, features) >= 0.5, features.offsets
        )
        return [
            "\n\n".join(block.text for block in compress(blocks, is_main[page_idx]))
            for page_idx, blocks in enumerate(parsed_pages)
        ]

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add a `text` column with each page's article blocks in order, separated by blank lines.

        HTML entities are decoded and whitespace within a block is collapsed. Pages are never
        truncated. The text is empty if `html` is null, is empty or has no article.
        Duplicate rows are preserved, and an existing `text` column is overwritten.
        """

        @arrow_udf("string")
        def extract_main_text(html_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for html_batch in html_batches:
                chunks = slice_batches(
                    [pa.record_batch({"html": html_batch})], "html", SLICE_BYTES
                )
                texts = (
                    pa.array(self.main_texts(chunk["html"].to_pylist()))
                    for chunk in chunks
                )
                yield pa.concat_arrays(texts)

        return pages_df.withColumn("text", extract_main_text("html"))


def _label_blocks_from_markup(blocks: list[Block]) -> tuple[list[Block], list[bool]]:
    """Use `marked_main` as the label and mask it in the input blocks to prevent label leakage."""
    masked_blocks = [replace(block, marked_main=None) for block in blocks]
    return masked_blocks, [block.marked_main for block in blocks]


def _has_article_element(blocks: list[Block]) -> bool:
    """Return whether the main content is marked by an <article> element.

    Other landmarks often include comments and sidebars, so they are too noisy for training labels.
    """
    return {block.element.landmark for block in blocks if block.marked_main} == {2}


def _is_prose(text: str) -> bool:
    return text.count(" ") >= 5
