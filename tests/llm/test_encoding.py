"""Tests that worker memory does not grow with the number of tasks or with repeated text."""

import json
from unittest.mock import Mock

import pyarrow as pa
from tokenizers import Tokenizer

from roadlake.llm import encoding
from roadlake.llm.encoding import (
    encode_texts,
    read_tokenizer,
    dictionary_encode_batches,
)
from tests.llm.corpus import generate_text, tokenizer_file


def encode_text(text: str, definition: str, special_as_text: bool) -> list[int]:
    ((_, ids, _),) = encode_texts(
        [pa.record_batch({"text": [text]})], definition, special_as_text
    )
    return ids.tolist()


def test_tasks_reuse_one_cached_tokenizer_per_config(monkeypatch):
    config = json.loads(read_tokenizer(tokenizer_file()))
    config["model"]["merges"] = config["model"]["merges"][:500]
    reference = Tokenizer.from_str(json.dumps(config))
    tokenizer_spy = Mock(wraps=Tokenizer)
    monkeypatch.setattr(encoding, "Tokenizer", tokenizer_spy)
    for task, special_as_text in enumerate([False, True] * 3):
        text, reference.encode_special_tokens = (
            f"{generate_text(task, 30)}<|endoftext|>",
            special_as_text,
        )
        expected = reference.encode(text, add_special_tokens=False).ids
        assert encode_text(text, json.dumps(config), special_as_text) == expected
    assert tokenizer_spy.from_str.call_count == 2


def test_dictionary_encoding_round_trips_many_batches_with_bounded_memory(monkeypatch):
    shared_text = generate_text("common", 2000)
    texts = [
        "",
        *(f"{generate_text(n, 5)} é{n}, {shared_text}" for n in range(900)),
        "",
    ]
    batches = pa.table({"text": texts}).to_batches(70)
    original_cut = encoding._cut
    allocated_bytes = []

    def record_memory_and_cut(column: pa.ChunkedArray, marks: bytes) -> tuple:
        allocated_bytes.append(pa.total_allocated_bytes())
        return original_cut(column, marks)

    monkeypatch.setattr(encoding, "_cut", record_memory_and_cut)
    ((dictionary, encoded_batches),) = dictionary_encode_batches(batches)
    assert len(encoded_batches) > 4 and len(dictionary.unique()) == len(dictionary)
    assert texts == [
        "".join(dictionary.take(indices[start:end]).to_pylist())
        for _, indices, offsets in encoded_batches
        for start, end in zip(offsets, offsets[1:])
    ]
    assert max(allocated_bytes) - allocated_bytes[0] < sum(map(len, texts)) / 2
