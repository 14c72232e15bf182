"""Chat formatting for turns made of typed content parts.

A turn is rendered as ``<|im_start|>role``, a newline, its content, ``<|im_end|>`` and a newline.
A visitor flattens the parts in order: text is escaped, and each image, audio or document part
becomes a placeholder, with an attachment that records its reference and expanded token count.

Every special token starts with ``<|``. Escaping inserts a backslash after each ``<`` followed by a
pipe or backslash. This prevents special token injection and lets ``parse_turns`` recover the
original text exactly.
"""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadlake.llm.encoding import encode_texts, read_tokenizer
from roadlake.llm.texts import BATCH_BYTES

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Per-turn token overhead: the start and end markers, the role and two newlines.
FRAME_TOKENS = 5

ATTACHMENT_TYPE = "struct<type: string, ref: string, start: bigint, n_tokens: bigint>"
TURNS_SCHEMA = (
    "conv_id bigint, turn bigint, role string, formatted string,"
    f" loss array<struct<start: bigint, end: bigint>>, attachments array<{ATTACHMENT_TYPE}>,"
    " n_tokens bigint"
)


class AttachmentTokenConfig(NamedTuple):
    """Settings for how many tokens a model's encoders produce per attachment."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    unknown_size_tokens: int = 256


def escape(text: str) -> str:
    """Escape text so that it contains no special tokens."""
    return re.sub(r"<(?=[|\\])", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape``, returning the original text."""
    return text.replace("<\\", "<")


def _is_text(part: dict) -> bool:
    return part.get("type") in ("text", None)


def _are_valid_sizes(*sizes: float | None) -> bool:
    return all(size is not None and 0 < size < 2**31 for size in sizes)


class PartVisitor:
    """Flattens one turn's parts into content ``pieces``, starting at offset ``position``."""

    def __init__(self, expansion: AttachmentTokenConfig, position: int) -> None:
        self.expansion = expansion
        self.position = position
        self.pieces = []
        self.texts = []
        self.text_spans = []
        self.attachments = []

    def visit(self, parts: list[dict | None] | None) -> None:
        """Visit parts in order, merging adjacent text so that split special tokens are escaped."""
        handlers = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        for is_text, group in groupby(filter(None, parts or []), _is_text):
            if is_text:
                self.visit_text("".join(part.get("text") or "" for part in group))
            else:
                for part in group:
                    handlers.get(part["type"], self.visit_unknown)(part)

    def visit_text(self, text: str) -> None:
        """Write text and record its span as eligible for the training loss."""
        if text:
            start = self.position
            self._write_text(text)
            self.text_spans.append({"start": start, "end": self.position})

    def visit_image(self, part: dict) -> None:
        """Add an image attachment with one token per patch, including partial patches."""
        dims = (part.get("width"), part.get("height"))
        patch_size = self.expansion.patch_pixels
        n_patches = (
            math.prod(math.ceil(dim / patch_size) for dim in dims)
            if _are_valid_sizes(*dims)
            else None
        )
        self._attach(part, "<|image|>", n_patches)

    def visit_audio(self, part: dict) -> None:
        """Add an audio attachment with a token count based on its duration."""
        seconds = part.get("seconds")
        rate = self.expansion.tokens_per_second
        self._attach(
            part,
            "<|audio|>",
            math.ceil(seconds * rate) if _are_valid_sizes(seconds) else None,
        )

    def visit_document(self, part: dict) -> None:
        """Add a document attachment with a token count based on its page count.

        Any extracted text follows the placeholder and is excluded from the loss.
        """
        pages = part.get("pages")
        rate = self.expansion.tokens_per_page
        self._attach(
            part, "<|document|>", pages * rate if _are_valid_sizes(pages) else None
        )
        if part.get("text"):
            self._write_text(part["text"])
            self._write("<|document_end|>")
            self.attachments[-1]["n_tokens"] += 1

    def visit_unknown(self, part: dict) -> None:
        """Add a part of unknown type as a single-token attachment."""
        self._attach(part, "<|attachment|>", 1)

    def _attach(self, part: dict, placeholder: str, n_tokens: int | None) -> None:
        metadata = {
            "start": self.position,
            "n_tokens": n_tokens or self.expansion.unknown_size_tokens,
        }
        self.attachments.append(
            {"type": part["type"], "ref": part.get("ref"), **metadata}
        )
        self._write(placeholder)

    def _write_text(self, text: str) -> None:
        self.texts.append(escape(text))
        self._write(self.texts[-1])

    def _write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.position += len(piece)


def text_parts(text: Column) -> Column:
    """Wrap a plain text column in a single-element array of content parts."""
    valid_text = F.make_valid_utf8(text.cast("string"))
    return F.array(F.struct(F.lit("text").alias("type"), valid_text.alias("text")))


def format_turns(
    messages: DataFrame,
    tokenizer_file: str | None = None,
    expansion: AttachmentTokenConfig = AttachmentTokenConfig(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Format each row of ``conv_id``, ``turn``, ``role`` and ``parts``, without a shuffle.

    A part is a struct with a ``type`` and, as needed, ``text``, ``ref``, ``width``, ``height``,
    ``seconds`` and ``pages``. The result adds ``formatted``, ``loss`` spans covering the text of
    ``loss_role``, ``attachments``, and ``n_tokens`` with all placeholders expanded. Span and
    attachment offsets are in code points. Null roles, parts and text are treated as empty, and a
    null type defaults to text.
    """
    tokenizer_broadcast = messages.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(f"{TURNS_SCHEMA}, text string"))

    def format_row(row: dict) -> dict:
        header = f"{TURN_START}{quote(row['role'])}\n"
        visitor = PartVisitor(expansion, len(header))
        visitor.visit(row["parts"])
        return row | {
            "formatted": "".join([header, *visitor.pieces, TURN_END, "\n"]),
            "loss": visitor.text_spans if row["role"] == loss_role else [],
            "attachments": visitor.attachments,
            "n_tokens": FRAME_TOKENS
            + sum(attachment["n_tokens"] for attachment in visitor.attachments),
            "text": "".join(visitor.texts),
        }

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatted_batches = (
            pa.RecordBatch.from_pylist(
                [format_row(row) for row in batch.to_pylist()], arrow_schema
            )
            for batch in batches
        )
        for rows, _, token_counts in encode_texts(
            formatted_batches, tokenizer_broadcast.value, special_as_text=True
        ):
            total_tokens = pa.array(rows["n_tokens"].to_numpy() + token_counts)
            rows = rows.drop_columns(["n_tokens", "text"]).append_column(
                "n_tokens", total_tokens
            )
            yield from rows.to_batches()

    role = F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit("")))
    id_cols = [F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")]
    return messages.select(*id_cols, role.alias("role"), "parts").mapInArrow(
        format_partition, TURNS_SCHEMA
    )


def _concat_turns(turns: list[dict]) -> dict:
    """Concatenate consecutive turns into one sample, shifting span and attachment offsets."""
    loss_spans, attachments, offset = [], [], 0
    for turn in turns:
        loss_spans += [
            {key: offset + position for key, position in span.items()}
            for span in turn["loss"]
        ]
        attachments += [
            attachment | {"start": offset + attachment["start"]}
            for attachment in turn["attachments"]
        ]
        offset += len(turn["formatted"])
    return {
        "conv_id": turns[0]["conv_id"],
        "first_turn": turns[0]["turn"],
        "n_turns": len(turns),
        "formatted": "".join(turn["formatted"] for turn in turns),
        "loss": loss_spans,
        "attachments": attachments,
        "n_tokens": sum(turn["n_tokens"] for turn in turns),
    }


def _chunk_by_chars(rows: Iterable[dict], max_chars: int) -> Iterator[list[dict]]:
    """Chunk rows by up to ``max_chars`` of formatted text. An oversized row gets its own chunk."""
    chunk, n_chars = [], 0
    for row in rows:
        if chunk and n_chars + len(row["formatted"]) > max_chars:
            yield chunk
            chunk, n_chars = [], 0
        chunk.append(row)
        n_chars += len(row["formatted"])
    if chunk:
        yield chunk


def assemble_samples(
    turns: DataFrame, sample_chars: int = 1 << 20, section_turns: int | None = 4096
) -> DataFrame:
    """Concatenate formatted turns into samples (``conv_id``, ``first_turn``, ``n_turns``, etc.).

    Each conversation becomes one sample unless it exceeds ``sample_chars`` or its turn numbers
    cross a multiple of ``section_turns``, which distributes very long conversations across tasks.
    Without ``section_turns``, a conversation's samples are consecutive within one partition. They
    are streamed from an external sort, so the full conversation need not fit in memory.

    Null turn numbers sort last in the first section, and ties are broken by formatted text. Rows
    with a null conversation ID are treated as a single conversation.
    """
    schema = TURNS_SCHEMA.replace(
        "turn bigint, role string", "first_turn bigint, n_turns bigint"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        sections = groupby(rows, itemgetter("conv_id", "section"))
        samples = (
            _concat_turns(chunk)
            for _, section in sections
            for chunk in _chunk_by_chars(section, sample_chars)
        )
        for sample_batch in _chunk_by_chars(samples, BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(sample_batch, arrow_schema)

    section = (
        F.expr(f"coalesce(turn, 0) DIV {section_turns:d}")
        if section_turns
        else F.lit(0)
    )
    sort_keys = (
        "conv_id",
        "section",
        F.col("turn").asc_nulls_last(),
        "formatted",
        "attachments",
    )
    partitioned = turns.withColumn("section", section).repartition("conv_id", "section")
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        assemble_partition, schema
    )


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in a formatted string."""
    for turn in formatted.split(TURN_START)[1:]:
        role, _, content = turn.removesuffix(f"{TURN_END}\n").partition("\n")
        yield unquote(role), unescape(content)
