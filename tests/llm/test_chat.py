"""Tests for chat formatting and round-trip parsing. All turns and attachments are synthetic."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from brocante.llm import chat
from brocante.llm.queries import compute_conversation_digests
from tests.builders import table
from tests.llm.corpus import get_physical_plan, with_conflicting_columns

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = (
    *("</s>", "<s>[user]", "[INST]", "<image:0>", "&", "amp;", "&lt;", "&#93;"),
    *("\n", "\\", "$1", "%s", "😀", "\ufeff", "\x00", "é", " "),
)


def turns(spark, *rows):
    schema = f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_TYPE}>"
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def text(content):
    return {"type": "text", "text": content}


def sha256(content):
    return hashlib.sha256(content.encode()).hexdigest()


def test_formats_attachments_as_numbered_placeholders_with_references_and_token_counts(
    spark,
):
    image_part = {"type": "image", "uri": "lamp.png", "width": 57, "height": 28}
    audio_part = {"type": "audio", "uri": "hum.wav", "seconds": 1.01}
    document_part = {"type": "document", "uri": "manual.pdf", "pages": 2}
    turns_df = turns(
        spark,
        (1, 1, "assistant", [text("See "), document_part, text("<3")]),
        (1, 0, "user", [image_part, text("😀?"), audio_part]),
    )
    formatted_df = chat.format_conversations(turns_df)
    (actual,) = formatted_df.collect()
    assert (
        actual.formatted
        == "<s>[user]<image:0>😀?<audio:1></s><s>[assistant]See <document:2>&lt;3</s>"
    )
    assert actual.attachments == [
        (0, "image", "lamp.png", 9, 3),
        (1, "audio", "hum.wav", 20, 26),
        (2, "document", "manual.pdf", 51, 512),
    ]
    assert [
        actual.formatted[start:][:length] for start, length in actual.loss_spans
    ] == ["See ", "&lt;3"]
    assert actual.expanded_tokens == 3 + 2 + 26 + 1 + 512 + 1


def test_handles_missing_and_malformed_parts(spark):
    invalid_size_parts = [
        {"type": "image", "width": -50, "height": -50},
        {"type": "audio", "seconds": math.inf},
    ]
    turns_df = turns(
        spark,
        (1, 0, None, None),
        (1, 1, "assistant", []),
        (
            1,
            2,
            "tool",
            [
                None,
                {"type": "video", "text": "x"},
                *invalid_size_parts,
                {"type": "document"},
            ],
        ),
    )
    (actual,) = chat.format_conversations(turns_df).collect()
    assert (
        actual.formatted
        == "<s>[]</s><s>[assistant]</s><s>[tool]x<image:0><audio:1><document:2></s>"
    )
    assert (actual.loss_spans, actual.expanded_tokens) == ([], 4)


def test_segments_long_conversation_with_one_shuffle_and_no_python_udf(spark):
    turns_df = chat.to_text_turns(
        table(spark, MESSAGE_SCHEMA, [(1, n, "user", "hi") for n in range(25)])
    )
    segments_df = chat.format_conversations(turns_df, segment_turns=10)
    assert get_physical_plan(segments_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(segments_df)
    sizes_df = segments_df.select(
        "segment", F.size(chat.parse_turns(F.col("formatted")))
    )
    assert sorted(sizes_df.collect()) == [(0, 10), (1, 10), (2, 5)]


def test_adversarial_texts_and_edge_case_rows_round_trip(spark):
    rng = random.Random(0)

    def generate_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (
                turn,
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for turn in range(5)
        ]
        for conv_id in range(200)
    }
    conversations[None] = [
        (0, "assistant", None),
        (1, "a", "x"),
        (1, "a", "x"),
        (1, "b", ""),
        (None, None, "z"),
    ]
    conversations[-1] = [(turn, "assistant", f"{turn}é" * 200) for turn in range(2500)]
    conversations[-2] = [(0, "assistant", "<long>" * 400_000)]
    rows = [
        (conv_id, *turn)
        for conv_id, messages in conversations.items()
        for turn in messages
    ]
    rng.shuffle(rows)
    actual = {
        row.conv_id: row[1:5]
        for row in compute_conversation_digests(
            table(spark, MESSAGE_SCHEMA, rows)
        ).collect()
    }
    for conv_id, messages in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{content or ''}\n" for _, role, content in messages
        )
        loss_text = "".join(
            content or "" for _, role, content in messages if role == "assistant"
        )
        assert actual[conv_id] == (
            len(messages),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


def test_handles_empty_input(spark):
    assert compute_conversation_digests(table(spark, MESSAGE_SCHEMA, [])).isEmpty()
