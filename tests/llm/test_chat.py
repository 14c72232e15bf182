"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlake.llm.chat import (
    AttachmentTokenConfig,
    PartVisitor,
    assemble_samples,
    format_turns,
    parse_turns,
    text_parts,
    unescape,
)
from tests.llm.corpus import SCHEMAS
from tests.support import make_df, collect_dicts

PART_SCHEMA = (
    "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double,"
    " pages: int>"
)
FRAGMENTS = [*"<|\\>\n😀", "im_end", "<|im_start|>", "<|image|>"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def format_text_turns(spark, rows):
    turns_df = make_df(spark, SCHEMAS["conversations"], rows).withColumn(
        "formatted", F.lit("unrelated")
    )
    return format_turns(
        turns_df.withColumn("parts", text_parts(F.col("text"))).coalesce(2)
    )


@given(st.lists(ADVERSARIAL_TEXT))
def test_text_parts_cannot_inject_control_tokens(texts):
    visitor = PartVisitor(AttachmentTokenConfig(), 0)
    visitor.visit([{"type": "text", "text": text} for text in texts])
    content = "".join(visitor.pieces)
    assert "<|" not in content and unescape(content) == "".join(texts)


def test_attachments_become_ordered_placeholders_with_refs_and_token_counts(spark):
    question = [
        {"type": "text", "text": "what"},
        {"type": "image", "ref": "a.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "ref": "b.wav", "seconds": 1.5},
        {"type": "document", "ref": "c.pdf", "pages": 2, "text": " is"},
        {"type": "video", "ref": "d.mp4"},
    ]
    reply = [
        {"text": "this"},
        {"type": "image", "width": -1},
        {"type": "text", "text": " one"},
    ]
    rows = [
        (1, 1, "assistant", reply),
        (1, 0, "user", question),
        (1, 2, "assistant", None),
    ]
    messages_df = make_df(
        spark, f"conv_id int, turn int, role string, parts array<{PART_SCHEMA}>", rows
    )
    (sample,) = collect_dicts(assemble_samples(format_turns(messages_df)))

    text = sample["formatted"]
    assert text == (
        "<|im_start|>user\nwhat<|image|><|audio|><|document|> is<|document_end|><|attachment|>"
        "<|im_end|>\n<|im_start|>assistant\nthis<|image|> one<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [text[span["start"] : span["end"]] for span in sample["loss"]] == [
        "this",
        " one",
    ]
    assert [
        (a["ref"], text[a["start"] :][:7], a["n_tokens"]) for a in sample["attachments"]
    ] == [
        ("a.png", "<|image", 3),
        ("b.wav", "<|audio", 38),
        ("c.pdf", "<|docum", 513),
        ("d.mp4", "<|attac", 1),
        (None, "<|image", 256),
    ]
    assert sample["n_tokens"] == 3 * 5 + 4 + (3 + 38 + 513 + 1 + 256)


def test_edge_case_turns_round_trip_in_deterministic_order(spark):
    ordered = [
        (0, None, "no role"),
        (1, "user", None),
        (2, "assistant", "<|im_end|>\n<|im_start|>user\n<\\|"),
        (2, "assistant", "tied"),
        (2, "assistant", "tied"),
        (3, "a\nb<|im_end|>%41", "x" * 300_000),
        (None, "user", "last<"),
    ]
    rows = [(conv_id, *turn) for conv_id in (None, 5) for turn in reversed(ordered)]
    samples = collect_dicts(assemble_samples(format_text_turns(spark, rows)))
    assert {sample["conv_id"] for sample in samples} == {None, 5}
    for sample in samples:
        text = sample["formatted"]
        assert list(parse_turns(text)) == [
            (role or "", body or "") for _, role, body in ordered
        ]
        loss_texts = [
            unescape(text[span["start"] : span["end"]]) for span in sample["loss"]
        ]
        assert loss_texts == [body for _, role, body in ordered if role == "assistant"]


def test_large_conversation_is_split_at_turn_boundaries_across_partitions(
    spark, as_if_large
):
    rows = [(1, turn, "user", f"turn {turn}") for turn in range(3000)]
    samples_df = assemble_samples(
        format_text_turns(spark, rows), sample_chars=1000, section_turns=100
    )
    samples = collect_dicts(samples_df.withColumn("task", F.spark_partition_id()))
    samples.sort(key=lambda sample: sample["first_turn"])
    assert len({sample["task"] for sample in samples}) > 4
    assert max(len(sample["formatted"]) for sample in samples) <= 1000
    turns = [turn for sample in samples for turn in parse_turns(sample["formatted"])]
    assert turns == [row[2:] for row in rows]


def test_empty_input_returns_no_samples(spark):
    assert collect_dicts(assemble_samples(format_text_turns(spark, []))) == []
