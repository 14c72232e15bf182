"""Queries that run each operator on a directory of corpus tables with production settings.

Long outputs are reported as digests so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.decontamination import measure_contamination
from roadlake.llm.exact_repeats import remove_exact_repeats
from roadlake.llm.jaccard import jaccard_join
from roadlake.llm.packing import tokenize_and_split, pack_pieces
from roadlake.llm.passages import remove_repeated_passages
from roadlake.llm.quality import fit_quality, held_out, score_quality
from roadlake.llm.secret_scan import HIGH_CONFIDENCE_KINDS, scan_secrets
from roadlake.llm.tables import read_corpus
from roadlake.llm.token_counts import count_tokens


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that are near-duplicates of an earlier passage."""
    return remove_repeated_passages(read_corpus(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``.

    Also reports counts and a digest of the high-confidence findings. Each source is treated as an
    owner, and each of its documents as a repository.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_join("secrets.verdict", ",").alias("verdicts"),
    )


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_exact_repeats(read_corpus(spark, data_dir), repeat_bytes=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    return pack_pieces(
        tokenize_and_split(read_corpus(spark, data_dir), capacity=2048), capacity=2048
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively at 0.85 Jaccard similarity over four-word shingles."""
    return jaccard_join(read_corpus(spark, data_dir), shingle_words=4, threshold=0.85)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model of the default vocabulary."""
    return count_tokens(read_corpus(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    docs = read_corpus(spark, data_dir)
    model = fit_quality(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out())
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("lines", lambda good_prob: good_prob < 0.5)).alias(
            "n_bad_lines"
        ),
    )
