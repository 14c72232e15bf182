"""Tokenize a corpus, using dictionary encoding so each distinct word in a task is encoded once."""

import json
import os
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roadlake.errors import MissingInputError
from roadlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    from_binary_array,
)
from roadlake.llm.texts import rebatch_by_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text that share one dictionary of pieces, and number of pieces per tokenizer call.
DICTIONARY_BYTES = 32 << 20
PIECES_PER_CALL = 1000


class DictionaryEncodedBatch(NamedTuple):
    """Rows with their texts encoded as dictionary ``indices``; ``bounds`` holds the row offsets."""

    rows: pa.Table
    indices: np.ndarray
    bounds: np.ndarray


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``.

    Only the calling process reads the file, so executors do not need a copy.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError("name a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text("utf-8")


def _cut(column: pa.ChunkedArray, marks: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts at positions where the byte-level pre-tokenizer regex always ends a match.

    Splits fall before whitespace that follows non-whitespace, and before any of the punctuation
    ``marks`` that follows a letter. The regex has no lookbehind, so a piece splits the same way
    alone as in its full text. Returns the pieces and the offset of each text's first piece.
    """
    data, lengths = from_binary_array(column, np.uint8)
    letters = string.ascii_letters.encode()
    end_lookup = bytes((32 < byte < 127) + 2 * (byte in letters) for byte in range(256))
    start_lookup = bytes((byte in b" \n") + 2 * (byte in marks) for byte in range(256))
    end_flags, start_flags = (
        np.frombuffer(data.tobytes().translate(t), np.uint8)
        for t in (end_lookup, start_lookup)
    )

    split_mask = np.zeros(len(data) + 1, bool)
    text_offsets = lengths_to_offsets(lengths)
    split_mask[1:-1] = end_flags[:-1] & start_flags[1:]
    # No character from U+00C0 to U+07FF is whitespace.
    split_mask[2:-1] |= (
        (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF) & (start_flags[2:] == 1)
    )
    split_mask[text_offsets] = True
    split_offsets = np.flatnonzero(split_mask)
    return to_binary_array(data, np.diff(split_offsets)), np.searchsorted(
        split_offsets, text_offsets
    )


def _dictionary_encode(
    rows: pa.Table, marks: bytes
) -> tuple[pa.Array, list[DictionaryEncodedBatch]]:
    """Split and dictionary-encode one batch at a time, then merge into a shared dictionary."""
    dictionaries, encoded_batches = [], []
    for table in rebatch_by_size(rows.to_batches()):
        pieces, bounds = _cut(table["text"], marks)
        encoded = pieces.dictionary_encode()
        dictionaries.append(encoded.dictionary)
        encoded_batches.append(
            DictionaryEncodedBatch(table, encoded.indices.to_numpy().copy(), bounds)
        )
    merged = pa.concat_arrays(dictionaries).dictionary_encode()
    for offset, (_, indices, _) in zip(
        lengths_to_offsets([len(d) for d in dictionaries]), encoded_batches
    ):
        indices[:] = merged.indices.to_numpy()[offset:][indices]
    return merged.dictionary.view(pa.string()), encoded_batches


def dictionary_encode_batches(
    batches: Iterable[pa.RecordBatch], no_split_chars: str = ""
) -> Iterator[tuple[pa.Array, list[DictionaryEncodedBatch]]]:
    """Yield dictionaries of distinct word-sized pieces of ``text``, each with its encoded batches.

    Texts are never split before a punctuation mark in ``no_split_chars``.
    """
    marks = "".join(set(string.punctuation) - set(no_split_chars)).encode()
    for table in rebatch_by_size(batches, DICTIONARY_BYTES):
        dictionary, encoded_batches = _dictionary_encode(table, marks)
        # Release hash table memory, which Arrow would otherwise hold while the worker is reused.
        pa.default_memory_pool().release_unused()
        yield dictionary, encoded_batches


def _supports_piecewise_encoding(definition: dict) -> bool:
    """Return whether a tokenizer is byte-level and encodes a piece the same alone as in context."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
            or set(" \n") & set(token["content"])
            for token in definition["added_tokens"]
        )
    )


@lru_cache(maxsize=4)
def _load_tokenizer(
    definition: str, special_as_text: bool
) -> tuple[Tokenizer, np.ndarray | None]:
    """Load a tokenizer and, if it supports piecewise encoding, the byte length of each token.

    The result is shared by all tasks in a Python worker. A tokenizer's word cache is not freed with
    the tokenizer, so creating one per task would leak megabytes of worker memory each time.
    """
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text
    if not _supports_piecewise_encoding(config):
        return tokenizer, None

    added_tokens = {token["id"]: token["content"] for token in config["added_tokens"]}
    token_lengths = np.zeros(tokenizer.get_vocab_size(), np.int32)
    for token, token_id in config["model"]["vocab"].items():
        token_lengths[token_id] = len(token)
    token_lengths[list(added_tokens)] = [
        len(content.encode()) for content in added_tokens.values()
    ]
    return tokenizer, token_lengths


def encode_texts(
    batches: Iterable[pa.RecordBatch], definition: str, special_as_text: bool = False
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Tokenize ``text``, yielding row batches with their flattened token ids and per-row counts.

    The ids match those from encoding each full text with the tokenizer in ``definition``. With
    ``special_as_text``, special token strings in a text are encoded as ordinary text.
    """
    tokenizer, token_lengths = _load_tokenizer(definition, special_as_text)

    def encode_pieces(pieces: list[str]) -> np.ndarray:
        (encoded,) = tokenizer.encode_batch_fast(
            [pieces], True, add_special_tokens=False
        )
        return np.array(encoded.ids, np.int32)

    if token_lengths is None:
        for rows in rebatch_by_size(batches):
            ids = [encode_pieces([text]) for text in rows["text"].to_pylist()]
            yield rows, np.concatenate(ids), np.array(
                [len(text_ids) for text_ids in ids]
            )
        return

    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    for dictionary, encoded_batches in dictionary_encode_batches(
        batches, added_token_chars
    ):
        offsets = range(0, len(dictionary) + 1, PIECES_PER_CALL)
        piece_batches = (
            dictionary.slice(offset, PIECES_PER_CALL).to_pylist() for offset in offsets
        )
        ids = np.concatenate([encode_pieces(pieces) for pieces in piece_batches])
        # Tokens cover their pieces byte for byte, so byte offsets locate each piece's first token.
        piece_byte_offsets = lengths_to_offsets(
            from_binary_array(dictionary, np.uint8)[1]
        )
        offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]), piece_byte_offsets
        )
        tokens_per_piece = np.diff(offsets)
        for rows, indices, bounds in encoded_batches:
            counts = tokens_per_piece[indices]
            yield rows, ids[concat_ranges(offsets[indices], counts)], segment_sums(
                counts, bounds
            )
