"""Benchmark decontamination with a positional inverted index, using only the DataFrame API.

The index has one posting per word in the corpus. Each window (n-gram) of a benchmark item is looked
up by its rarest term: subtracting that term's offset from its positions gives all candidate starts.
The second-rarest term's posting list prunes the candidates, and the remaining terms are read only
for candidate documents. Posting lists are joined on row ID and position, so common words, common
passages and duplicate rows do not create hot keys.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.tables import (
    SCRATCH_OPTIONS,
    document_key,
    stored,
    text_or_empty,
    exclude_documents,
)
from roadlake.operators.joins import attach
from roadlake.session import spread

# Any non-alphanumeric ASCII character is a word separator.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Delta-encode positions and dictionary-encode terms, with a page sized for a row group's vocabulary.
POSTING_OPTIONS = SCRATCH_OPTIONS | {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary#position": "false",
    "parquet.dictionary.page.size": str(4 << 20),
}


class PositionalIndex(NamedTuple):
    """An inverted index of ``doc`` (input row ID), zero-based ``position`` and ``term``.

    Each document's first posting also has a ``header`` with its ``key`` and ``n_words``. A document
    with no words has a single header-only posting.
    """

    postings: DataFrame

    def documents(self) -> DataFrame:
        """Return ``doc``, ``key`` and ``n_words`` for every indexed row."""
        return self.postings.filter(F.col("header").isNotNull()).select(
            "doc", "header.*"
        )

    def lists(self, terms: DataFrame, max_terms: int) -> DataFrame:
        """Return postings for ``terms``, which has up to ``max_terms`` distinct ``term`` values."""
        distinct_terms = terms.select("term").distinct()
        return attach(
            self.postings.drop("header"),
            distinct_terms,
            ["term"],
            "left_semi",
            max_terms,
        )

    def within(self, docs: DataFrame) -> "PositionalIndex":
        """Return the index filtered to the row IDs in the ``doc`` column of ``docs``."""
        docs = stored(docs.select("doc").distinct())
        return PositionalIndex(
            attach(self.postings, docs, ["doc"], "left_semi", docs.count())
        )


def extract_words(text: Column) -> Column:
    """Split text into words, preserving case."""
    return F.array_remove(F.split(text, SEPARATOR_PATTERN), "")


def term_of(word: Column) -> Column:
    """Hash a word to a 64-bit index term, lowercasing only ASCII letters. Nulls are preserved."""
    # For ASCII input, ``lower`` is equivalent to ``translate`` and several times faster.
    lowered = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        lowered
    )
    return F.when(word.isNotNull(), F.xxhash64(lowered))


def build_index(docs: DataFrame) -> PositionalIndex:
    """Build postings for all documents and write them to shared storage, without a shuffle."""
    # The inner explode stops Catalyst from re-evaluating the split for every reference to "words".
    tokenized = docs.select(
        document_key().alias("key"),
        F.explode(F.array(extract_words(text_or_empty()))).alias("words"),
    )
    with_ids = tokenized.select(
        F.monotonically_increasing_id().alias("doc"),
        F.struct("key", F.size("words").cast("long").alias("n_words")).alias("header"),
        "words",
    )
    exploded_words = F.posexplode_outer("words").alias("position", "word")
    postings = with_ids.select("doc", "header", exploded_words).select(
        "doc",
        "position",
        term_of(F.col("word")).alias("term"),
        F.when(F.zeroifnull("position") == 0, F.col("header")).alias("header"),
    )
    return PositionalIndex(stored(postings, POSTING_OPTIONS))


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct sliding windows as ``item_id`` and ``terms``. A short item is one window."""
    items = benchmark.select(
        "item_id",
        F.explode(F.array(F.transform(extract_words(text_or_empty()), term_of))).alias(
            "all"
        ),
    ).filter(F.size("all") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("all") - window_words + 1, F.lit(1))
    )
    windows = F.transform(starts, lambda start: F.slice("all", start, window_words))
    return items.select("item_id", F.explode(windows).alias("terms")).distinct()


def _plan_window_lookups(
    index: PositionalIndex, windows: DataFrame, n_terms: int
) -> DataFrame:
    """Assign an ID and two lookup terms to each window whose terms all occur in the index.

    ``lead`` holds the ``rarest`` term, the ``second`` rarest and the ``gap`` between them.
    ``anchor`` is the offset of the rarest term. A single-word window uses the same term for both.
    """
    window_terms = windows.select("terms").distinct()
    window_terms = window_terms.select(
        "terms", F.posexplode("terms").alias("offset", "term")
    )
    frequencies = (
        index.lists(window_terms, n_terms)
        .groupBy("term")
        .agg(F.count("*").alias("frequency"))
    )
    rarest = F.get("steps", 0)
    second_rarest = F.coalesce(F.get("steps", 1), F.get("steps", 0))
    lead = F.struct(
        rarest["term"].alias("rarest"),
        second_rarest["term"].alias("second"),
        (second_rarest["offset"] - rarest["offset"]).alias("gap"),
    )
    return stored(
        attach(window_terms, frequencies, ["term"], "inner", n_terms)
        .groupBy("terms")
        .agg(
            F.array_sort(F.collect_list(F.struct("frequency", "offset", "term"))).alias(
                "steps"
            )
        )
        .filter(F.size("steps") == F.size("terms"))
        .select("terms", lead.alias("lead"), rarest["offset"].alias("anchor"))
        .withColumn("window", F.monotonically_increasing_id())
    )


def _match_postings(starts: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Join each row to postings of its ``term`` within ``slop`` positions of ``start + offset``.

    Returns one row per matching ``shift``.
    """
    shifts = F.array(*map(F.lit, range(-slop, slop + 1)))
    probes = starts.withColumn("shift", F.explode(shifts)).withColumn(
        "position", F.col("start") + F.col("offset") + F.col("shift")
    )
    return probes.join(postings, ["doc", "position", "term"])


def _find_candidates(
    index: PositionalIndex, plans: DataFrame, n_windows: int, slop: int
) -> DataFrame:
    """Return each ``doc`` and ``start`` where both ``lead`` terms of a ``window`` match.

    Overlapping windows usually share a ``lead``, whose two posting lists are intersected only once.
    """
    leads = plans.select("lead", F.col("lead.rarest").alias("term")).distinct()
    probes = attach(index.postings, leads, ["term"], "inner", n_windows).select(
        "doc",
        "lead.rarest",
        F.col("position").alias("start"),
        F.col("lead.second").alias("term"),
        F.col("lead.gap").alias("offset"),
    )
    second_postings = index.lists(
        plans.select(F.col("lead.second").alias("term")), n_windows
    )
    lead = F.struct(
        "rarest", F.col("term").alias("second"), F.col("offset").alias("gap")
    )
    lead_matches = (
        _match_postings(probes, second_postings, slop)
        .select("doc", "start", lead.alias("lead"))
        .distinct()
    )
    return attach(lead_matches, plans, ["lead"], "inner", n_windows).select(
        "doc", "window", (F.col("start") - F.col("anchor")).alias("start")
    )


def find_matches(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Find the windows of ``benchmark`` (``item_id``, ``text``) in the indexed documents.

    Returns the matches (``doc``, ``window``, ``start``, ``length``, ``exact``) and a mapping from
    ``window`` to ``item_id``. In a proximity match, every word is within ``slop`` of its expected
    position relative to the window's rarest word, which tolerates an insertion or a transposition.
    In an ``exact`` match, every word is at its expected position.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("a window needs a word, and slop cannot be negative")
    windows = stored(build_benchmark_windows(benchmark, window_words))
    n_windows = windows.count()
    n_terms = n_windows * window_words
    plans = _plan_window_lookups(index, windows, n_terms)
    candidates = stored(_find_candidates(index, plans, n_windows, slop))

    window_terms = plans.select(
        "window",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    probes = attach(
        spread(candidates, "doc", "start"), window_terms, ["window"], "inner", n_terms
    )
    exact_offset = F.when(F.col("shift") == 0, F.col("offset"))
    matches = (
        _match_postings(
            probes, index.within(candidates).lists(window_terms, n_terms), slop
        )
        .groupBy("doc", "window", "start", "length")
        .agg(
            F.size(F.collect_set("offset")).alias("n_near"),
            (F.count(exact_offset) == F.col("length")).alias("exact"),
        )
        .filter(F.col("n_near") == F.col("length"))
        .drop("n_near")
    )
    return matches, windows.join(plans, "terms").select("window", "item_id")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 1
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    Returns, per input row, ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact match),
    the sorted ``item_ids`` with an exact match, and ``near_item_ids`` with only a proximity match.
    Items with no words never match. Items with a null ID count towards ``n_hit`` but are not listed.
    """
    index = build_index(docs)
    matches, window_items = find_matches(index, benchmark, window_words, slop)
    matches = stored(matches)
    covered_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hit_counts = (
        matches.filter("exact")
        .select("doc", F.explode(covered_positions).alias("position"))
        .groupBy("doc")
        .agg(F.count_distinct("position").alias("n_hit"))
    )
    items_by_doc = (
        attach(matches, window_items, ["window"])
        .groupBy("doc")
        .agg(
            F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("exact"),
            F.collect_set("item_id").alias("near"),
        )
    )
    empty_array = F.array().cast(items_by_doc.schema["near"].dataType)
    exact_ids = F.coalesce("exact", empty_array)
    near_ids = F.coalesce("near", empty_array)
    return attach(
        index.documents(), items_by_doc.join(hit_counts, "doc", "left"), ["doc"], "left"
    ).select(
        "key.doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.array_sort(exact_ids).alias("item_ids"),
        F.array_sort(F.array_except(near_ids, exact_ids)).alias("near_item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    index = build_index(docs)
    matches, _ = find_matches(index, benchmark, window_words, slop=0)
    contaminated = attach(
        index.documents(), matches.select("doc").distinct(), ["doc"], "left_semi"
    )
    return exclude_documents(
        docs, document_key(), contaminated.select("key").distinct()
    )
