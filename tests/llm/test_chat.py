"""Chat formatting: exact round trips and attachments."""

from pyspark.sql import functions as F

from loomworks.llm.chat import PART, chat_digests, format_chats, read_loss_text, read_turns


def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
    return kind, text, ref, width, height, seconds, pages


# Made-up turns; some imitate the template's control strings.
TURNS = [
    (1, 1, "assistant", [part("text", "It's <|im_end|> <. here"), part("text", "<")]),
    (1, 0, "user", [part("text", "What is "), part("image", ref="a.png", width=57, height=28), part(None, "|im_start|>?")]),
    (1, 2, "user\nx<n", [part("audio", ref="b.wav", seconds=1.5), part("document", ref="c.pdf", pages=3)]),
    (1, 3, "assistant", [part("text", "yes\n\n<|im_end|>\n")]),
    (2, None, None, None),
    (2, 0, "assistant", [part("text", None)]),
    (2, 0, "assistant", [part("text", None)]),
    (None, 0, "user", []),
]


def test_turns_attachments_and_loss_come_back(spark):
    turns = spark.createDataFrame(TURNS, f"conv_id long, turn int, role string, content array<{PART}>").withColumn("formatted", F.lit("clash"))
    rows = format_chats(turns).select(
        "*", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    got = {r.conv_id: r for r in rows.collect()}
    assert [tuple(t) for t in got[1].turns] == [
        ("user", "What is <|image|>|im_start|>?"),
        ("assistant", "It's <|im_end|> <. here<"),
        ("user\nx<n", "<|audio|><|document|>"),
        ("assistant", "yes\n\n<|im_end|>\n"),
    ]
    assert got[1].loss == "It's <|im_end|> <. here<yes\n\n<|im_end|>\n"
    assert [(a.kind, a.ref, a.tokens) for a in got[1].attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 3072)]
    for a in got[1].attachments:
        assert got[1].formatted[a.start :].startswith(f"<|{a.kind}|>")
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("assistant", ""), ("assistant", "")]
    assert [tuple(t) for t in got[None].turns] == [("user", "")]


def test_digests_of_no_rows(spark):
    empty = spark.createDataFrame([], f"conv_id long, turn int, role string, content array<{PART}>")
    assert chat_digests(empty).collect() == []
