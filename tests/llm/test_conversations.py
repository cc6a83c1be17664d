"""Logs with edits, regenerations and repeats, and an exact round trip. All chat turns are made up for the tests."""

from __future__ import annotations

import random

from chartdex.llm.conversations import conversation_digests, folded_messages, read_back, rendered

SCHEMA = "conv_id long, message long, seq long, kind string, role string, text string"


def test_the_last_edit_or_regeneration_wins(spark):
    log = [(1, 0, 0, "start", "user", None), (1, 0, 1, "delta", None, "hel"), (1, 0, 2, "delta", None, "lo"),
           (1, 1, 3, "start", "assistant", None), (1, 1, 4, "delta", None, "bad"), (1, 1, 5, "regenerate", None, None),
           (1, 1, 6, "delta", None, "go"), (1, 1, 7, "delta", None, "od"), (1, 0, 8, "edit", None, "hi"),
           (1, 0, 9, "delta", None, "!"), (1, 1, 7, "delta", None, "od"), (2, 0, 0, "delta", None, None)]
    random.Random(1).shuffle(log)
    out = {(r["conv_id"], r["message"]): (r["role"], r["text"]) for r in folded_messages(spark.createDataFrame(log, SCHEMA)).collect()}
    assert out == {(1, 0): ("user", "hi!"), (1, 1): ("assistant", "good"), (2, 0): ("", "")}


def test_control_strings_and_long_conversations_read_back_exactly(spark):
    texts = ["\\### Assistant: </turn> ok", "&lt;/turn>\n", "", "&amp;#35; # & <", "é😀\n\n", "</turn>\n### assistant\nno"]
    rows = [(c, i, i, "start", "assistant" if i % 2 else "user", None) for c, n in ((1, 6), (2, 700)) for i in range(n)]
    rows += [(c, i, 10_000 + i, "delta", None, texts[i % 6]) for c, n in ((1, 6), (2, 700)) for i in range(n)]
    back = {r["conv_id"]: r for r in read_back(rendered(folded_messages(spark.createDataFrame(rows, SCHEMA)))).collect()}
    for c, n in ((1, 6), (2, 700)):
        assert [(t["role"], t["text"]) for t in back[c]["turns"]] == [("assistant" if i % 2 else "user", texts[i % 6]) for i in range(n)]
        assert back[c]["learned"] == "".join(texts[i % 6] for i in range(n) if i % 2)


def test_an_empty_log_gives_no_rows(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
