"""Tokenize documents and split them into pieces that fit the training sequence length."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sqlassay.errors import require
from sqlassay.llm.arrays import sizes_to_offsets, owners, concat_ranges
from sqlassay.llm.documents import deduplicate_by_id, select_texts
from sqlassay.llm.tasks import (
    Columns,
    to_binary_array,
    map_batches,
    iter_text_chunks,
    utf8_buffers,
)

_CHUNK_BYTES = 4 << 20
_MAX_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 256

_ASCII_SPACE = b" \t\n\v\f\r"
# In UTF-8, every character that a regex may treat as whitespace starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = _ASCII_SPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


def default_tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into pieces of at most ``max_length``.

    Only documents longer than ``max_length`` are split, and only the first piece may be shorter. The result has
    ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian
    uint32). A null or empty text yields only ``end_id``. Null and duplicate document ids are handled by
    ``deduplicate_by_id``. The tokenizer file only needs to exist on the driver. Each text is encoded whole in a single
    task, regardless of its length.
    """
    require(max_length > 0, "max_length must be positive.")
    # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            ids, offsets = broadcast_state.value["encoder"].encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            doc_idx = owners(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
            )
            lengths = np.minimum(ends, max_length)
            yield chunk["doc_id"].take(
                doc_idx
            ), piece_idx, ends - lengths, lengths, to_binary_array(
                ids, sizes_to_offsets(lengths)
            )

    return map_batches(
        select_texts(deduplicate_by_id(docs)),
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word when doing so cannot change the output.

    A plain byte-level BPE never merges a word with trailing punctuation or with more than one leading space, so texts
    can be split at those boundaries. Any other tokenizer encodes whole texts without caching.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.large_binary())

        config = json.loads(definition)
        self._by_word = _is_plain_byte_level(config)
        if self._by_word:
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            id_to_token = {
                token_id: token for token, token_id in config["model"]["vocab"].items()
            } | added_tokens
            self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
            self._token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))
            self._is_space = _byte_lookup_table(_ASCII_SPACE)
            self._is_letter = _byte_lookup_table(string.ascii_letters.encode())
            self._is_mark = _byte_lookup_table(
                string.punctuation.encode()
            ) & ~_byte_lookup_table(b"".join(added_tokens.values()))
            self._starts_word = ~_byte_lookup_table(
                _WHITESPACE_LEAD_BYTES
                + bytes(token[0] for token in added_tokens.values())
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
            return np.concatenate(ids), sizes_to_offsets(
                np.array([len(text_ids) for text_ids in ids])
            )

        data, offsets = utf8_buffers(texts)
        split_points = self._cuts(data, offsets)
        words = to_binary_array(data, split_points).dictionary_encode()
        ids, word_offsets = utf8_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            word_offsets[np.searchsorted(split_points, offsets)] // 4,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self._is_space.take(data[:-1]) & self._starts_word.take(
            data[1:]
        )
        is_boundary[offsets - 1] = False
        # A plain space is the only whitespace character that attaches to the following word.
        is_boundary[1:] |= is_boundary[:-1] & (data != ord(" "))
        is_boundary[1:-1] |= self._is_letter.take(data[:-1]) & self._is_mark.take(
            data[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding any cache misses.

        When the cache is full the newer half is evicted, since frequent words tend to appear early.
        """
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        new_ids = (
            self._ids_of(misses.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_idx)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Encode words in one call. Tokens match the input byte for byte, so their lengths give the word boundaries."""
        word_list = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [word_list], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        return to_binary_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), utf8_buffers(words)[1]
            ),
        )


def _byte_lookup_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )
