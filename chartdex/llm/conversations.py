"""Conversations rebuilt from their event logs and rendered as training text.

An event has a conversation, a message within it, a sequence number, a kind
and a text. Kinds: ``start`` names the message's role, ``delta`` adds text,
``edit`` replaces the text so far, ``regenerate`` discards it. Events may
arrive out of order and more than once.

A turn is rendered as ``### role``, a line feed, the text and ``</turn>`` with
a line feed. ``&``, ``<`` and ``#`` inside roles and texts become ``&amp;``,
``&lt;`` and ``&#35;``, and a line feed inside a role ``&#10;``, so no text can contain a turn mark, and reading back is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartdex.session import ship_package

OPEN, CLOSE = "### ", "</turn>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("#", "&#35;"))
#: Messages that are joined in one group before a conversation's groups are joined.
GROUP_MESSAGES = 256


def folded_messages(events: DataFrame) -> DataFrame:
    """One row per message with its final ``role`` and ``text``.

    Only the events from the last edit or regeneration on count. A null text
    adds nothing, a message without a role has the empty role, and an event
    delivered twice counts once.
    """
    log = F.array_sort(F.collect_set(F.struct(
        "seq", "kind", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    last = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    messages = events.groupBy("conv_id", "message").agg(log.alias("log"), F.coalesce(last, F.min("seq")).alias("since"))
    parts = F.filter("log", lambda e: (e["seq"] >= F.col("since")) & e["kind"].isin("delta", "edit"))
    return messages.select("conv_id", "message", F.array_max(F.transform("log", lambda e: e["role"])).alias("role"),
                           F.array_join(F.transform(parts, lambda e: e["text"]), "").alias("text"))


def _escaped(text: Column) -> Column:
    for sign, name in ESCAPES:
        text = F.replace(text, F.lit(sign), F.lit(name))
    return text


def _unescaped(text: str) -> str:
    for sign, name in (("\n", "&#10;"), *reversed(ESCAPES)):
        text = text.replace(name, sign)
    return text


def rendered(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text and its loss mask.

    ``loss_runs`` covers the text from the start: each entry skips some code
    points and then learns some. Messages are joined in groups first, so a very
    long conversation is not put together from single messages in one step.
    """
    role = F.replace(_escaped(F.col("role")), F.lit("\n"), F.lit("&#10;"))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    turns = messages.select("conv_id", "message", "role", head.alias("head"), _escaped(F.col("text")).alias("body"))
    learns = F.col("role") == learned_role
    skip = F.length("head") + F.when(learns, 0).otherwise(F.length("body") + len(CLOSE))
    runs = F.array(F.struct(skip.cast("long").alias("skip"), F.when(learns, F.length("body")).otherwise(0).cast("long").alias("learn")))
    after = F.array(F.struct(F.lit(len(CLOSE)).cast("long").alias("skip"), F.lit(0).cast("long").alias("learn")))
    turns = turns.select("conv_id", F.col("message").alias("at"), F.floor(F.col("message") / GROUP_MESSAGES).alias("part"),
                         F.concat("head", "body", F.lit(CLOSE)).alias("formatted"),
                         F.when(learns, F.concat(runs, after)).otherwise(runs).alias("runs"), F.lit(1).cast("long").alias("turns"))

    def joined(rows: DataFrame, keys: list[str], at: str) -> DataFrame:
        pieces = F.array_sort(F.collect_list(F.struct(F.col(at).alias("at"), "formatted", "runs")))
        grouped = rows.groupBy(*keys).agg(pieces.alias("pieces"), F.sum("turns").alias("turns"))
        return grouped.select(*keys, F.array_join(F.transform("pieces", lambda p: p["formatted"]), "").alias("formatted"),
                              F.flatten(F.transform("pieces", lambda p: p["runs"])).alias("runs"), "turns")

    whole = joined(joined(turns, ["conv_id", "part"], "at"), ["conv_id"], "part")
    return whole.select("conv_id", F.col("turns").alias("n_turns"), "formatted", F.col("runs").alias("loss_runs"))


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and the learned text of rendered conversations, taken from the rendered text alone."""
    ship_package(formatted.sparkSession)

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for conv, text, runs in zip(frame["conv_id"], frame["formatted"], frame["loss_runs"], strict=True):
                turns = [t[len(OPEN):].split("\n", 1) for t in text.split(CLOSE)[:-1]]
                at, learned = 0, []
                for run in runs:
                    at += run["skip"]
                    learned.append(_unescaped(text[at:at + run["learn"]]))
                    at += run["learn"]
                out.append((conv, [{"role": _unescaped(r), "text": _unescaped(t)} for r, t in turns], "".join(learned), len(text)))
            yield pd.DataFrame(out, columns=["conv_id", "turns", "learned", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_runs").mapInPandas(
        parse, "conv_id long, turns array<struct<role:string,text:string>>, learned string, formatted_chars long")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Fold and render the logs, then report each conversation as it reads back from the rendered text."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(rendered(folded_messages(events))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
