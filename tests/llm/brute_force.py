"""Brute-force reference implementations of the operators."""

import hashlib
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from itertools import groupby

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def secret_spans(docs: list[tuple]) -> list[dict]:
    key_names = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            rf"""(?ai)({key_names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    rows = []
    for doc_id, text in docs:
        spans = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = Counter(kind for _, _, kind, _ in spans)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts_by_kind = {f"n_{rule[0]}": counts[rule[0]] for rule in rules}
        rows.append(
            {"doc_id": doc_id, **counts_by_kind, "base_sha256": sha256(serialized)}
        )
    return rows


def exact_repeats(docs: list[tuple], length: int = 50) -> list[dict]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_seen = {}
    for doc_id, data in sorted(encoded, key=lambda doc: rank(doc[0])):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], rank(doc_id))
    rows = []
    for doc_id, data in encoded:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < rank(doc_id):
                removed_mask[start : start + length] = b"\1" * length
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "n_removed": sum(removed_mask),
                "n_spans": sum(flag for flag, _ in groupby(removed_mask)),
                "kept_sha256": sha256(
                    bytes(b for b, flag in zip(data, removed_mask) if not flag)
                ),
            }
        )
    return rows


def benchmark_overlap(
    docs: list[tuple], items: list[tuple], width: int = 10
) -> list[dict]:
    def extract_words(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)
            )
        )

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := extract_words(text):
            for start in range(max(len(words) - width + 1, 1)):
                items_by_ngram[words[start : start + width]].add(item_id)
    lengths = {len(ngram) for ngram in items_by_ngram}
    rows = []
    for doc_id, text in docs:
        words = extract_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[ngram] - {None}
        rows.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_hit": len(hit_positions),
                "n_items": len(matched_ids),
                "items_sha256": sha256(",".join(sorted(map(str, matched_ids)))),
                "contaminated": bool(hit_positions),
            }
        )
    return rows


def tokenize_on_whitespace(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)))


def shingle_set(words: tuple[str, ...], width: int) -> frozenset:
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(words[start : start + width] for start in starts)


def jaccard_components(
    docs: list, width: int, min_percent: int, count_links: bool
) -> list[dict]:
    shingles = [shingle_set(tokenize_on_whitespace(text), width) for _, text in docs]
    ids = [doc_id for doc_id, _ in docs]
    parent = {doc_id: doc_id for doc_id in ids}
    link_counts = Counter()

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for i in range(len(docs)):
        for j in range(i):
            overlap = len(shingles[i] & shingles[j])
            union = len(shingles[i]) + len(shingles[j]) - overlap
            if (
                overlap
                and 100 * overlap >= min_percent * union
                and None not in (ids[i], ids[j])
            ):
                link_counts.update([i, j])
                low, high = sorted([find_root(ids[i]), find_root(ids[j])])
                parent[high] = low
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[i]),
            "component_id": find_root(doc_id),
        }
        | ({"n_links": link_counts[i]} if count_links else {})
        for i, doc_id in enumerate(ids)
    ]


def pieces(docs: list[tuple], tokenizer, capacity: int) -> list[dict]:
    rows = []
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            crc = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            span = {"piece": piece, "start": start, "length": end - start}
            rows.append({"doc_id": doc_id, **span, "ids_crc32": crc})
    return rows
