"""Document fingerprints that support addition and subtraction (a homomorphic multiset hash).

Each paragraph (non-empty line) is hashed to a wide vector of 16-bit lanes, and a text's fingerprint
is the sum of these vectors modulo 2**16. The fingerprint therefore ignores paragraph order but not
multiplicity, and an edit only requires rehashing the affected paragraphs.

The identity lanes come from SHAKE-128 of the paragraph's bytes and determine equality. Each word
trigram in the paragraph adds +1 or -1 to a similarity lane, so the cosine of those lanes estimates
text similarity. The width protects against accidental collisions, not adversarial ones.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.arrays import lists, segment_ids, find_runs
from roadlake.llm.texts import (
    TextBuffer,
    hash_shingles,
    rebatch_by_size,
    split_lines,
    split_words,
    to_text_buffer,
)

IDENTITY_LANES = 64
SIMILARITY_LANES = 256
LANES = IDENTITY_LANES + SIMILARITY_LANES
SHINGLE_WORDS = 3
PARAGRAPHS_PER_STEP = 1 << 15


def hash_texts(texts: TextBuffer) -> np.ndarray:
    """Compute fingerprints as a matrix with one row of lanes per text."""
    paragraphs, counts = split_lines(texts)
    rows = segment_ids(counts)
    buffer = memoryview(texts.data)
    lanes = np.zeros((len(counts), LANES), np.int16)
    for offset in range(0, len(rows), PARAGRAPHS_PER_STEP):
        batch = slice(offset, offset + PARAGRAPHS_PER_STEP)
        spans = zip(paragraphs.starts[batch].tolist(), paragraphs.ends[batch].tolist())
        digests = (
            hashlib.shake_128(buffer[start:end]).digest(2 * IDENTITY_LANES)
            for start, end in spans
        )
        vectors = np.frombuffer(b"".join(digests), "<i2").reshape(-1, IDENTITY_LANES)
        run_starts, _ = find_runs(rows[batch])
        totals = np.add.reduceat(vectors, run_starts, dtype=np.int16)
        lanes[rows[batch][run_starts], :IDENTITY_LANES] += totals

    hashes, n_shingles = hash_shingles(split_words(paragraphs), SHINGLE_WORDS)
    flat_indices = (
        np.repeat(rows, n_shingles) * SIMILARITY_LANES
        + hashes.view(np.int64) % SIMILARITY_LANES
    )
    sums = np.bincount(
        flat_indices, (hashes.view(np.int64) >> 63) | 1, len(counts) * SIMILARITY_LANES
    )
    lanes[:, IDENTITY_LANES:] = sums.astype(np.int64).reshape(-1, SIMILARITY_LANES)
    return lanes


def _hash_column(texts: pa.Array) -> pa.Array:
    batches = rebatch_by_size([pa.record_batch({"text": texts})])
    lanes = [hash_texts(to_text_buffer(batch["text"])).ravel() for batch in batches]
    return lists(
        np.concatenate([np.empty(0, np.int16), *lanes]), np.full(len(texts), LANES)
    )


def fingerprint(text: Column | str) -> Column:
    """Compute a text's fingerprint as an ``array<smallint>``. Null and empty texts give zeros."""
    return F.arrow_udf(_hash_column, "array<smallint>")(text)


def _wrap_to_int16(lane: Column) -> Column:
    return (F.pmod(lane + 2**15, F.lit(2**16)) - 2**15).cast("smallint")


def add(base: Column | str, delta: Column | str) -> Column:
    """Return the fingerprint after inserting the paragraphs whose fingerprint is ``delta``."""
    return F.zip_with(base, delta, lambda x, y: _wrap_to_int16(x.cast("int") + y))


def subtract(base: Column | str, delta: Column | str) -> Column:
    """Return the fingerprint after deleting the paragraphs whose fingerprint is ``delta``."""
    return F.zip_with(base, delta, lambda x, y: _wrap_to_int16(x.cast("int") - y))


def estimate_similarity(first: Column, second: Column) -> Column:
    """Estimate similarity from 0 (unrelated texts) to 1 (equal fingerprints), within about 0.06."""

    def dot(left: Column, right: Column) -> Column:
        vectors = (
            F.slice(lanes, IDENTITY_LANES + 1, SIMILARITY_LANES)
            for lanes in (left, right)
        )
        products = F.zip_with(*vectors, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    cosine = F.try_divide(
        dot(first, second), F.sqrt(dot(first, first) * dot(second, second))
    )
    return F.when(first == second, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(lanes: Column | str) -> Column:
    """Format a fingerprint as a hex string with four digits per lane."""
    digits = F.transform(
        lanes, lambda lane: F.lpad(F.hex(lane.bitwiseAND(0xFFFF)), 4, "0")
    )
    return F.lower(F.array_join(digits, ""))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, without a shuffle."""
    return docs.select(
        "doc_id", fingerprint(F.col("text").cast("string")).alias("fingerprint")
    )


def fingerprint_groups(docs: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys``, including nulls, and compute one ``fingerprint`` per group's paragraphs.

    The result does not depend on row order or on how paragraphs are split across rows. Tasks
    pre-aggregate their own rows, so a very large group does not become a hot key.
    """
    lanes = docs.select(
        F.struct(*keys).alias("group"),
        F.posexplode(fingerprint(F.col("text").cast("string"))),
    )
    sums = lanes.groupBy("group", "pos").agg(_wrap_to_int16(F.sum("col")).alias("lane"))
    ordered_lanes = F.array_sort(F.collect_list(F.struct("pos", "lane")))["lane"]
    return (
        sums.groupBy("group")
        .agg(ordered_lanes.alias("fingerprint"))
        .select("group.*", "fingerprint")
    )
