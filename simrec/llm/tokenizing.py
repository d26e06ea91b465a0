"""Batch tokenization that encodes each distinct word only once.

Byte-level BPE pre-tokenizes text with a fixed regex and never merges across the resulting
boundaries. A text can therefore be split into segments wherever the regex is guaranteed to split,
and their token ids concatenated. Other tokenizer types receive unsplit texts.
"""

import codecs
import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from simrec.llm.text_arrays import Ragged, distinct, look_up, hash_spans

ID_TYPE = np.dtype("<u4")
# Maximum number of token ids in an encoder's segment cache. A full cache takes about 40 MB.
MAX_CACHED_IDS = 2**22

# An optional space followed by Latin, Greek or Cyrillic letters, which forms a single pre-token.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"


def _build_byte_mask(members: str | range) -> np.ndarray:
    return np.isin(
        np.arange(256), list(members.encode() if isinstance(members, str) else members)
    )


def _build_byte_alphabet() -> str:
    """Build the byte-level BPE alphabet, mapping non-printable bytes to code points from 256 up."""
    non_printable = [
        byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
    ]
    return "".join(
        chr(256 + non_printable.index(b) if b in non_printable else b)
        for b in range(256)
    )


def _build_split_table() -> np.ndarray:
    """Flag the byte pairs that the pre-tokenizer always splits, indexed by byte * 256 + next byte."""
    alphanumeric = _build_byte_mask(string.ascii_letters + string.digits)
    printable = _build_byte_mask(range(33, 127))
    whitespace = _build_byte_mask(string.whitespace)
    punctuation = _build_byte_mask(string.punctuation)
    return (
        np.outer(printable, whitespace) | np.outer(alphanumeric, punctuation)
    ).ravel()


class Encoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    Token ids are cached per segment, keyed by the segment's 64-bit hash.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)
        self._ids = Ragged.of_lengths(np.zeros(0, ID_TYPE), [])
        self._symbols = _build_byte_alphabet()
        self._splits = _build_split_table()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._special = [token["content"] for token in config["added_tokens"]]
        self._splits_by_pattern = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. A null text yields an empty sequence."""
        text_bytes = Ragged.of_bytes(texts)
        segments = Ragged(text_bytes.values, self._cuts(texts, text_bytes))
        hashes, inverse = distinct(
            hash_spans(segments.values, segments.offsets[:-1], segments.lengths)
        )
        cache_rows = look_up(self._hashes, self._rows, hashes, -1)
        misses = np.flatnonzero(cache_rows < 0)
        misses = misses[np.argsort(hashes[misses])]
        cache_rows[misses] = len(self._ids) + np.arange(len(misses))
        segment_indices = np.empty(len(hashes), np.int64)
        segment_indices[inverse] = np.arange(len(inverse))
        new_segments = (
            segments.take(segment_indices[misses]).as_binaries().cast(pa.string())
        )
        updated_cache = Ragged.joined([self._ids, self._encode_new(new_segments)])
        if len(updated_cache.values) <= MAX_CACHED_IDS:
            insert_positions = np.searchsorted(self._hashes, hashes[misses])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
            self._rows, self._ids = (
                np.insert(self._rows, insert_positions, cache_rows[misses]),
                updated_cache,
            )
        ids = updated_cache.take(cache_rows).take(inverse)
        return Ragged(
            ids.values,
            ids.offsets[np.searchsorted(segments.offsets, text_bytes.offsets)],
        )

    def _cuts(self, texts: pa.Array, text_bytes: Ragged) -> np.ndarray:
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        if self._splits_by_pattern:
            values = text_bytes.values
            is_boundary[1:-1] = self._splits.take(
                (values[:-1].astype(np.uint16) << 8) | values[1:]
            )
            # Apply the same split rule after an accented Latin letter as after an ASCII letter.
            accents = np.flatnonzero(values[:-2] == 0xC3)
            accents = accents[~np.isin(values[accents + 1], list("×÷".encode()))]
            is_boundary[accents + 2] = self._splits[ord("a") << 8 :].take(
                values[accents + 2]
            )
            # A single newline between two printable characters is its own segment.
            newlines = np.flatnonzero(values[:-1] == ord("\n"))
            is_boundary[newlines + 1] = (
                is_boundary[newlines]
                & (values[newlines + 1] > 32)
                & (values[newlines + 1] < 127)
            )
            for token in self._special:
                for row in np.flatnonzero(
                    pc.match_substring(texts, token).fill_null(False)
                ):
                    is_boundary[
                        text_bytes.offsets[row] : text_bytes.offsets[row + 1]
                    ] = False
        is_boundary[text_bytes.offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_new(self, strings: pa.Array) -> Ragged:
        """Encode uncached segments. Plain words skip pre-tokenization and go straight to BPE."""
        segments = strings.to_numpy(zero_copy_only=False)
        is_word = np.zeros(len(strings), bool)
        if self._splits_by_pattern:
            is_word = np.array(pc.match_substring_regex(strings, _SINGLE_WORD_PATTERN))
            for token in self._special:
                is_word &= ~np.array(pc.match_substring(strings, token))
        tokenize_word = self._tokenizer.model.tokenize
        symbols = self._symbols
        mapped_text, _ = codecs.charmap_decode(
            "\n".join(segments[is_word]).encode(), "strict", symbols
        )
        words = mapped_text.split(symbols[ord("\n")]) if mapped_text else []
        non_words = segments[~is_word].tolist()
        non_words = self._tokenizer.encode_batch_fast(
            non_words, add_special_tokens=False
        )
        ids = [[token.id for token in tokenize_word(word)] for word in words] + [
            encoding.ids for encoding in non_words
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE)
        words_first = Ragged.of_lengths(flat_ids, list(map(len, ids)))
        return words_first.take(np.argsort(np.argsort(~is_word, kind="stable")))
