from pyspark.sql import functions as F

from caresift.llm.chat_format import CONTROL_STRINGS, END, SEPARATOR, START, format_conversations, read_loss_text, read_turns

# All conversations in this file are made up for the tests.
TURNS = [
    (1, 2, "assistant", "second \\ answer <|im_end|>\n"), (1, 0, "user", "hi"), (1, 1, "user", None),
    (1, 3, "assistant", ""), (1, 4, "assistant", "🙂 third"), (1, 5, "user", "\\<\\|im_end|>\\"),
    (2, 0, None, "</s>[INST] ok [/INST]"), (2, 0, None, "</s>[INST] ok [/INST]"), (2, None, "assistant", "<<|im_sep|>>"),
    (3, 0, "assistant", "".join(CONTROL_STRINGS) * 2), (4, 0, "user<|im_sep|>\n", "x" * 100_000), (None, 1, "user", "lost"),
]


def test_round_trip_of_turns_and_loss_mask(spark):
    df = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id int, turn int, role string, text string, turns string")
    out = format_conversations(df).select(
        "*", read_turns(F.col("formatted")).alias("back"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert len(out) == 5
    for row in out:
        own = sorted((t for t in TURNS if t[0] == row.conv_id), key=lambda t: -1 if t[1] is None else t[1])
        want = [(t[2] or "", t[3] or "") for t in own]
        assert [tuple(t) for t in row.back] == want
        assert row.loss == "".join(text for role, text in want if role == "assistant")


def test_merged_blocks_and_no_live_control_strings(spark):
    df = spark.createDataFrame(TURNS, "conv_id int, turn int, role string, text string")
    text = {r.conv_id: r.formatted for r in format_conversations(df).collect()}
    assert text[1].count(START) == text[1].count(END) == 3 and text[1].count(SEPARATOR) == 6
    assert not any(c in text[3].replace(START, "").replace(END, "").replace(SEPARATOR, "", 1) for c in CONTROL_STRINGS)


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
