"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. All stages
but the last return the ``documents`` schema: missing columns are filled with nulls and extra ones
are dropped. Empty input yields empty output. See each operator for how it handles malformed rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.decontamination import drop_contaminated
from roadlake.llm.jaccard import drop_near_duplicates
from roadlake.llm.packing import tokenize_and_split, pack_pieces
from roadlake.llm.quality import fit_quality, held_out, filter_by_quality
from roadlake.llm.secret_scan import redact_secrets
from roadlake.llm.tables import to_document_schema, read_corpus, stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or fail the quality classifier trained on ``labels``."""
    train_labels = read_corpus(spark, sf_dir, "labels").filter(~held_out())
    return filter_by_quality(
        to_document_schema(docs), fit_quality(read_corpus(spark, sf_dir), train_labels)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and near-duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(
        to_document_schema(docs), shingle_words=5, threshold=0.8
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(
        to_document_schema(docs), read_corpus(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(to_document_schema(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 2,048-token sequences."""
    return pack_pieces(tokenize_and_split(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
