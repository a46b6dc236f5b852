"""Round-trip tests for chat transcript formatting. All chat turns are synthetic."""

from random import Random

from pyspark.sql.functions import col, size

from pulsemill.llm import chat
from tests.builders import table
from tests.comparison import collect_rows
from tests.llm.builders import random_text, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    *"\\\\##< \n$😀",
    "## ",
    "/turn>",
    "next/>",
    chat.BEGIN,
    chat.END,
    chat.BETWEEN,
    ": ",
]


def parse_transcripts(transcripts_df):
    """Return each conversation's turns and loss-mask texts, concatenated across its parts."""
    transcript = col("transcript")
    conversations = {}
    parsed_columns = chat.parse_turns(transcript), chat.extract_loss_texts(
        transcript, col("loss_mask")
    )
    for conv_id, turns, loss_texts in (
        transcripts_df.orderBy("part").select("conv_id", *parsed_columns).collect()
    ):
        prev_turns, prev_loss_texts = conversations.get(conv_id, ([], []))
        conversations[conv_id] = (
            prev_turns + [tuple(turn) for turn in turns],
            prev_loss_texts + loss_texts,
        )
    return conversations


def test_merges_consecutive_same_role_turns_and_limits_loss_mask_to_assistant(spark):
    turns = [
        ("user", "Hi"),
        ("user", r"C:\ ### </turn>"),
        ("assistant", "😀"),
        ("assistant", "b"),
    ]
    rows = [(1, 10 - index, *turn) for index, turn in enumerate(reversed(turns))]
    (row,) = chat.format_conversations(table(spark, TURNS_SCHEMA, rows)).collect()
    assert row["transcript"] == (
        "### user: Hi<next/>C:\\ #\\## <\\/turn></turn>\n### assistant: 😀<next/>b</turn>\n"
    )
    assert [row["transcript"][start:end] for start, end in row["loss_mask"]] == [
        "😀",
        "b",
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng, roles = Random(5), ["user", "assistant", "assistant", "a: </turn>\n### é+%"]
    conversations = {
        conv_id: [
            (
                rng.choice(roles),
                "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))),
            )
            for _ in range(rng.randint(1, 8))
        ]
        for conv_id in range(1500)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert parse_transcripts(
        chat.format_conversations(table(spark, TURNS_SCHEMA, rows))
    ) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }
    for (escaped,) in collect_rows(
        table(spark, TURNS_SCHEMA, rows).select(chat.escape(col("text")))
    ):
        assert not any(
            delimiter in escaped for delimiter in (chat.BEGIN, chat.BETWEEN, chat.END)
        )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = random_text("long", 100_000)
    rows = [
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "assistant", None),
        (1, 1, "user", "a"),
        (1, None, None, "first"),
        (None, 0, "assistant", long_text),
    ]
    turns_df = with_clashing_columns(
        table(spark, TURNS_SCHEMA, rows), "part", "before", "transcript"
    )
    assert parse_transcripts(chat.format_conversations(turns_df)) == {
        1: (
            [
                ("", "first"),
                ("assistant", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
            ],
            [""],
        ),
        None: ([("assistant", long_text)], [long_text]),
    }


def test_splits_long_conversation_into_bounded_parts(spark, any_limits):
    texts = [f"{n // 3:03}" for n in range(250)]
    rows = [(1, int(text) // 20, "assistant", text) for text in texts] + [
        (2, 0, "user", "x")
    ]
    transcripts_df = chat.format_conversations(
        table(spark, TURNS_SCHEMA, rows), part_turns=100
    )
    part_sizes_df = transcripts_df.select(
        "conv_id", "part", size(chat.parse_turns(col("transcript")))
    )
    assert sorted(collect_rows(part_sizes_df)) == [
        (1, 0, 100),
        (1, 1, 100),
        (1, 2, 50),
        (2, 0, 1),
    ]
    assert parse_transcripts(transcripts_df)[1][1] == texts


def test_empty_input_returns_no_transcripts(spark):
    assert chat.format_conversations(table(spark, TURNS_SCHEMA, [])).isEmpty()
