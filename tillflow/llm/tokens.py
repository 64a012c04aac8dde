"""Tokenize documents and split the token ids into pieces that fit a context window."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillflow.llm.batches import (
    concat_bytes,
    chunk_by_bytes,
    concat_ranges,
    split_bytes,
)
from tillflow.llm.tables import select_docs_with_id

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

CHUNK_BYTES = 8 << 20
WORD_CACHE_SIZE = 500_000
WORDS_PER_CALL = 200


def tokenize_documents(
    docs: DataFrame, context_length: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode each `text`, append the EOS token `end_id`, and split into pieces of at most `context_length` tokens.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids`
    (little-endian uint32). A null or empty text produces only `end_id`. Duplicate rows are each encoded, rows
    without a `doc_id` are dropped, and other columns are ignored.

    The tokenizer is a `tokenizers` JSON file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`. Only the driver needs
    the file.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in chunk_by_bytes(batches, "text", CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            yield _split_into_pieces(
                batch["doc_id"], *encoder.encode(batch["text"]), context_length, end_id
            )

    return select_docs_with_id(docs).mapInArrow(tokenize_partition, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    context_length: int,
    end_id: int,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    piece_counts = -(-doc_tokens // context_length)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * context_length
    lengths = np.minimum(doc_tokens[doc_indices] - starts, context_length)
    piece_tokens = split_bytes(
        token_ids.view(np.uint8),
        np.cumulative_sum(lengths, include_initial=True) * ID_TYPE.itemsize,
    )
    columns = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": piece_tokens.cast(pa.binary()),
    }
    return pa.record_batch({"doc_id": doc_ids.take(doc_indices), **columns})


class Encoder:
    """Tokenizer wrapper that produces identical token ids, without adding special tokens.

    Plain byte-level BPE never merges across word boundaries, so each distinct word is encoded once and cached,
    which is several times faster than encoding whole texts. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _respects_word_boundaries(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = self._word_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        if not self._by_words:
            return self._encode_whole(texts)
        data, offsets = concat_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = split_bytes(data, boundaries).dictionary_encode()
        id_bytes, word_offsets = concat_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        cache_indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = cache_indices < 0
        new_words = distinct_words.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self._word_ids, self._encode_words(new_words)])
        if len(self._words) < WORD_CACHE_SIZE:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Batch adjacent words that cannot merge into one tokenizer call, then split the ids by token byte length."""
        data, offsets = concat_bytes(words)
        is_batch_start = ~_is_word_boundary(data)[offsets]
        is_batch_start[::WORDS_PER_CALL] = is_batch_start[-1] = True
        token_ids, _ = self._encode_whole(split_bytes(data, offsets[is_batch_start]))
        token_byte_offsets = np.cumulative_sum(
            self._token_bytes[token_ids], include_initial=True
        )
        return split_bytes(
            token_ids.view(np.uint8),
            np.searchsorted(token_byte_offsets, offsets) * ID_TYPE.itemsize,
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        token_ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.fromiter(chain.from_iterable(token_ids), ID_TYPE), np.cumsum(
            [0, *map(len, token_ids)]
        )


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether tokens map directly to the bytes of the text and never span a word boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    byte_level_settings = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    return (
        byte_level_settings.items() <= pre_tokenizer.items()
        and config["normalizer"] is None
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(map(_is_within_word, config["added_tokens"]))
    )


def _is_within_word(token: dict) -> bool:
    is_context_dependent = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        token["content"].isascii()
        and not is_context_dependent
        and set(token["content"]).isdisjoint(" \n,.")
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = _is_word_boundary(data)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets at which byte-level BPE always splits, regardless of the surrounding context.

    These are before a space or newline that follows a visible character, and before a comma or period that
    follows a lowercase letter. Visible characters are recognised in ASCII and from U+00C0 to U+07FF.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= (
        (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
        & ((next_bytes == ord(",")) | (next_bytes == ord(".")))
    )
    return is_boundary
