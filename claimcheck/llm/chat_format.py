"""Conversations as training windows: turn-aligned, within a token budget, each target learned once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<s>", "</s>\n"
BUDGET, HISTORY = 2048, 256
# Strings that mark turns in this template or in the common instruction template. Inside a text
# a backslash is put after their first character; one that already holds backslashes gets one more.
_CONTROL = r"(?=/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    """Break every control string of a text, so that it cannot be read as a turn mark."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2")


def count_tokens(text: Column) -> Column:
    """Words, numbers and single signs, and the marks around a turn."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + 4


def chat_windows(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", budget: int = BUDGET, history: int = HISTORY,
                 tokens=count_tokens) -> DataFrame:
    """Format conversations as windows of whole turns with a loss mask.

    Returns one row per window: the conversation, ``window`` (from 0), ``text``, ``n_repeated``
    (turns at its start that an earlier window has too) and ``loss``, the code point spans
    (start, stop) of the text to learn. ``unescape`` gives back a text's own words.

    Prefix sums of the turns' tokens choose the spans: a window takes turns while they fit into
    ``budget``. Later windows begin with the conversation's system turn and with as many of the
    last turns before them as fit into ``history`` tokens; repeated answers are not in ``loss``,
    so each assistant text is learned once. A single turn above the budget stays whole in a
    window of its own.

    Turns are in order of turn number, then role and text, nulls first; repeated rows stay repeated
    turns. Null roles and texts are empty. Other columns are ignored. A conversation is put
    together in one row, as the text of its windows needs.
    """
    text = F.coalesce(turns[text_col], F.lit(""))
    talks = turns.select(
        turns[conv_col].alias("conv"),
        F.struct(turns[turn_col].alias("turn"), F.coalesce(turns[role_col], F.lit("")).alias("role"), text.alias("text"),
                 tokens(text).cast("bigint").alias("tokens")).alias("said"),
    ).groupBy("conv").agg(F.array_sort(F.collect_list("said")).alias("said"))

    last = lambda a: F.element_at(a, -1)
    sums = F.aggregate("said", F.array(F.lit(0).cast("bigint")), lambda p, x: F.concat(p, F.array(last(p) + x["tokens"])))
    talks = talks.select("conv", "said", sums.alias("sums"),
                         (F.get("said", F.lit(0))["role"] == "system").cast("int").alias("system"))
    upto = lambda i: F.get("sums", i)
    room = lambda cuts: F.when(F.size(cuts) == 1, F.lit(budget)).otherwise(F.lit(budget - history)) - upto(F.col("system"))
    cuts = F.aggregate(
        F.transform("said", lambda _, i: i), F.array("system"),
        lambda c, i: F.when((i > last(c)) & (upto(i + 1) - upto(last(c)) > room(c)), F.concat(c, F.array(i))).otherwise(c))
    talks = talks.withColumn("cuts", cuts)
    # The first place from which the turns before a window fit into the repeated history.
    begin = lambda start: F.greatest(F.col("system"), F.size(F.filter("sums", lambda p: p < upto(start) - history)))
    windows = talks.select("conv", "said", "system", F.explode(F.transform("cuts", lambda start, k: F.struct(
        k.alias("window"), start.alias("start"), F.when(k == 0, start).otherwise(begin(start)).alias("begin"),
        F.coalesce(F.get("cuts", k + 1), F.size("said")).alias("stop")))).alias("w"))

    parts = F.concat(F.slice("said", F.lit(1), F.col("system")),
                     F.slice("said", F.col("w.begin") + 1, F.col("w.stop") - F.col("w.begin")))
    repeated = F.when(F.col("w.window") == 0, F.lit(0)).otherwise(F.col("system") + F.col("w.start") - F.col("w.begin"))
    windows = windows.select("conv", F.col("w.window").alias("window"), repeated.alias("n_repeated"), F.transform(
        parts, lambda x: F.struct((x["role"] == "assistant").alias("answer"), F.concat(
            F.lit(TURN_START), escape(x["role"]), F.lit("\n")).alias("head"), escape(x["text"]).alias("body"))).alias("parts"))

    spans = "array<struct<start:int,stop:int>>"
    body = lambda acc, x: acc["at"] + F.length(x["head"])
    learn = lambda acc, x: F.array(F.struct(
        body(acc, x).alias("start"), (body(acc, x) + F.length(x["body"])).alias("stop")))
    loss = F.aggregate(
        "parts", F.struct(F.lit(0).alias("at"), F.lit(0).alias("i"), F.array().cast(spans).alias("spans")),
        lambda acc, x: F.struct(
            (body(acc, x) + F.length(x["body"]) + len(TURN_END)).alias("at"), (acc["i"] + 1).alias("i"),
            F.when(x["answer"] & (acc["i"] >= F.col("n_repeated")), F.concat(acc["spans"], learn(acc, x))).otherwise(
                acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return windows.select(
        F.col("conv").alias(conv_col), "window",
        F.array_join(F.transform("parts", lambda x: F.concat(x["head"], x["body"], F.lit(TURN_END))), "").alias("text"),
        "n_repeated", loss.alias("loss"))


def window_turns(text: Column, n_repeated: Column) -> Column:
    """Read the turns that are new in a window back from its text: role, a line feed, and the turn's text."""
    turns = F.filter(F.split(text, TURN_END, -1), lambda x: x != "")
    return F.transform(F.slice(turns, n_repeated + 1, F.size(turns)),
                       lambda x: unescape(x.substr(F.lit(len(TURN_START) + 1), F.length(x))))


def loss_text(text: Column, loss: Column) -> Column:
    """The words under the loss mask of a window, as they were before escaping."""
    return F.array_join(F.transform(loss, lambda s: unescape(text.substr(s["start"] + 1, s["stop"] - s["start"]))), "")
