"""Render conversations as training text, with Spark expressions only.

A conversation's turns are collected and sorted. Adjacent turns of one role
merge into one block, and the blocks are joined. Control strings inside texts
are broken up by a backslash, which reading back removes again, so that no text
can pose as the end of a turn or as another speaker.

A block looks like ``<|im_start|>role<|im_sep|>text<|im_end|>``, followed by a
line break. Merged turns stay apart within their block by ``<|im_sep|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Those of this template and of other common ones, which a tokenizer may know.
CONTROL_STRINGS = (START, SEPARATOR, END, "<|endoftext|>", "<|eot_id|>", "<s>", "</s>", "[INST]", "[/INST]",
                   "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Double every backslash and put one behind the first character of every control string."""
    control = "|".join(rf"\Q{c}\E" for c in CONTROL_STRINGS)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"(?=(?:{control}))(.)", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``loss_spans`` holds the start (from 0) and length, in characters of
    ``formatted``, of every text of ``trained_role``: what a model should learn
    to write. A null text or role is empty. Rows that repeat a turn number all
    count, in order of role and text; a turn without number comes first. Rows
    without conv_id form one
    conversation. An empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    escaped(F.coalesce("text", F.lit(""))).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    role = lambda i: F.get("turns", i)["role"]
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    located = collected.withColumn("starts", starts)
    block = lambda first, k: F.struct(
        role(first).alias("role"),
        F.transform(F.slice("turns", first + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - first),
                    lambda t: t["text"]).alias("texts"))
    merged = located.select("conv_id", F.transform("starts", block).alias("blocks"))
    head = lambda b: F.concat(F.lit(START), escaped(b["role"]), F.lit(SEPARATOR))
    formatted = F.array_join(F.transform("blocks", lambda b: F.concat(
        head(b), F.array_join(b["texts"], SEPARATOR), F.lit(END + "\n"))), "")

    def spans_of(acc: Column, b: Column) -> Column:
        first = acc["at"] + F.length(head(b))
        inner = F.aggregate(b["texts"], F.struct(first.alias("at"), acc["spans"].alias("spans")), lambda a, t: F.struct(
            (a["at"] + F.length(t) + len(SEPARATOR)).alias("at"),
            F.when(b["role"] == trained_role, F.concat(a["spans"], F.array(
                F.struct(a["at"].alias("start"), F.length(t).alias("length"))))).otherwise(a["spans"]).alias("spans")))
        return F.struct((inner["at"] - len(SEPARATOR) + len(END) + 1).alias("at"), inner["spans"].alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return merged.select("conv_id", formatted.alias("formatted"),
                         F.aggregate("blocks", zero, spans_of, lambda acc: acc["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    blocks = F.filter(F.split(formatted, rf"\Q{END}\E\n"), lambda b: b != "")
    parts = lambda b: F.split(F.substring(b, len(START) + 1, F.length(b)), rf"\Q{SEPARATOR}\E")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.slice(parts(b), 2, F.size(parts(b)) - 1),
        lambda t: F.struct(unescaped(F.get(parts(b), 0)).alias("role"), unescaped(t).alias("text")))))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping, without anything in between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")
