"""Leaf block features for the block labeller: tag path, hashed words and shape."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from simrec.llm.html_blocks import PATH_BUCKETS, Block, hash_bucket
from simrec.llm.text_arrays import (
    NOT_PUNCTUATION,
    Ragged,
    to_lowercase_bytes,
    hash_words,
)

TAG_BUCKETS = 32
WORD_BUCKETS = 128
NUM_SHAPE_FEATURES = 19
# Markup features are outnumbered by hashed features; scale them up so the model learns them first.
MARKUP_FEATURE_SCALE = 3.0


def featurize_blocks(pages: list[list[Block]]) -> Ragged:
    """Return one sequence of block feature vectors per page."""
    blocks = [block for page in pages for block in page]
    shapes = np.array([row for page in pages for row in _shape_features(page)]).reshape(
        -1, NUM_SHAPE_FEATURES
    )
    features = np.hstack(
        [_tag_path_features(blocks) / 2, _hashed_word_features(blocks), shapes],
        dtype=np.float32,
    )
    return Ragged.of_lengths(
        features, np.array([len(page) for page in pages], np.int64)
    )


def _tag_path_features(blocks: list[Block]) -> np.ndarray:
    num_bits = PATH_BUCKETS + TAG_BUCKETS
    elements = (block.element for block in blocks)
    masks = (
        element.path | 1 << (PATH_BUCKETS + hash_bucket(element.tag, TAG_BUCKETS))
        for element in elements
    )
    packed = b"".join(mask.to_bytes(num_bits // 8) for mask in masks)
    return (
        np.unpackbits(np.frombuffer(packed, np.uint8))
        .reshape(-1, num_bits)
        .astype(np.float32)
    )


def _hashed_word_features(blocks: list[Block]) -> np.ndarray:
    """Return each block's hashed term frequencies, normalized by its word count."""
    texts = pa.array([block.text for block in blocks], pa.large_string())
    words = hash_words(to_lowercase_bytes(texts), NOT_PUNCTUATION)
    flat_idx = words.rows * WORD_BUCKETS + (
        words.values % np.uint64(WORD_BUCKETS)
    ).astype(np.int64)
    counts = np.bincount(flat_idx, minlength=len(blocks) * WORD_BUCKETS).astype(
        np.float32
    )
    totals = np.maximum(words.lengths, 1).astype(np.float32)
    return counts.reshape(-1, WORD_BUCKETS) / totals[:, None]


def _shape_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    total_prose = max(
        sum(len(block.text) * (1 - block.link_share) for block in blocks), 1
    )
    containers = [block.container for block in blocks]
    non_main_sections = {block.section for block in blocks} - _find_main_sections(
        blocks
    )
    has_headline = any(block.element.under_headline for block in blocks)
    adjacent_containers = [None, *containers], [*containers[1:], None]
    return [
        (
            MARKUP_FEATURE_SCALE * block.element.in_furniture,
            MARKUP_FEATURE_SCALE * (block.marked_main is True),
            MARKUP_FEATURE_SCALE * (block.marked_main is False),
            MARKUP_FEATURE_SCALE
            * (block.marked_main is True and block.element.landmark == 2),
            2 * block.element.in_densest,
            2 * block.element.under_headline,
            2
            * (
                has_headline
                and not (block.element.under_headline or block.element.in_densest)
            ),
            2 * (block.section in non_main_sections),
            min(math.log(len(block.text)), 7) / 2 - 2,
            2 * block.link_share,
            block.text[-1] in ".!?",
            "©" in block.text,
            block.element.tag == "h1",
            container.has_title,
            container.tag in ("html", "body"),
            2 * min(container.prose / total_prose, 1),
            min((container.parent or container).prose / total_prose, 1),
            container is prev_container,
            container is next_container,
        )
        for block, container, prev_container, next_container in zip(
            blocks, containers, *adjacent_containers
        )
    ]


def _find_main_sections(blocks: list[Block]) -> set[int]:
    """Return the range of <hr>-delimited sections spanning every <h1> and the longest section."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.section] += len(block.text)
    endpoints = [section for section, _ in char_counts.most_common(1)]
    endpoints += [block.section for block in blocks if block.element.tag == "h1"]
    return set(range(min(endpoints, default=0), max(endpoints, default=0) + 1))
