"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df

DOCS_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "doc",
    "key",
    "row",
    "position",
    "score",
    "secrets",
    "length",
    "n_words",
)

SYLLABLES = "ba co dé fu gi ha jo ka lu mi nö pa qui ro su ta vi wo xe zu ß ñ".split()


def generate_text(seed: object, n_words: int, words_per_line: int = 0) -> str:
    """Generate random words, formatted as one sentence per line if ``words_per_line`` is set."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    if not words_per_line:
        return " ".join(words)
    lines = [
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    ]
    return "\n".join(f"{line.capitalize()}." for line in lines)


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        word = f"new{rng.randrange(10**6)}"
        words[pos : pos + 1] = rng.choice(
            [[word], [word, words[pos]], [] if pos else [word]]
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Mix ordinary rows with nulls, blanks, duplicate texts and IDs, and periodic or long texts."""
    passage = generate_text("passage", 80)
    long_text = generate_text("long", 30_000, 40)
    return [
        (0, None),
        (1, ""),
        (2, " \t\n\r\x0b\x0c "),
        (3, "one"),
        (4, "ONE"),
        (5, "Two words"),
        (6, "two\twords\n"),
        (-7, f"{generate_text(1, 40)} {passage} {generate_text(2, 40)}"),
        (8, f"{passage}\n{generate_text(3, 200, 12)}"),
        (8, f"{passage}\n{generate_text(3, 200, 12)}"),
        (9, generate_text(4, 120)),
        (9, generate_text(5, 120)),
        (None, generate_text(4, 120)),
        (None, generate_text(6, 70)),
        (None, None),
        (10, "a" * 5000),
        (11, "a" * 60),
        (12, "ab " * 900),
        (13, "ab " * 70),
        (14, "nul\0byte \0\0\0\0\0\0\0\0\0 " * 20),
        (15, "\0" * 200),
        (16, "😀 İstanbul ǅ\u00a0ﬁ K 漢字\u2003 かな\u3000 \u0085 x " * 12),
        (17, long_text),
        (18, apply_random_edits(long_text, "long", 150)),
        (2**62, passage.upper()),
        *[
            (100 + n, apply_random_edits(generate_text("group", 150), n, n % 7))
            for n in range(14)
        ],
    ]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, plus ``source`` and columns to test name collisions."""
    extra_columns = {
        name: F.lit("unrelated") for name in ("source", *CONFLICTING_COLUMNS)
    }
    return (
        make_df(spark, DOCS_SCHEMA, rows)
        .withColumns(extra_columns)
        .repartition(n_partitions)
    )


def write_corpus(data_dir: Path, docs: list[tuple] = (), **tables: list[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    tables["documents"] = [
        (
            doc_id,
            text,
            None,
            f"src{n % 4}" if n % 9 else None,
            text and len(text) or None,
        )
        for n, (doc_id, text) in enumerate(docs)
    ]
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def pairs(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read the first two columns of a table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table[1].to_pylist()))


def tokenizer_file() -> str:
    """Return the path to the byte-level BPE tokenizer used in tests."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
