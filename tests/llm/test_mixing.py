"""Deviation from the target shares, whole results, and odd rows."""

from __future__ import annotations

from chartdex.llm.mixing import fair_slots, mixed_order, weight_parts


def test_schedule_stays_within_one_block_of_every_target():
    parts = {"a": 500, "b": 333, "c": 100, "d": 66, "e": 1}
    done = dict.fromkeys(parts, 0)
    for slot, (source, turn, at) in enumerate(sorted(fair_slots(parts), key=lambda x: x[2]), start=1):
        assert at == slot - 1 and turn == done[source]
        done[source] += 1
        assert all(abs(done[s] - slot * a / 1000) < 1 for s, a in parts.items())


def test_small_and_fine_weights_are_met():
    weights = {"a": 0.5005, "b": 0.4991, "c": 0.0004}
    parts = weight_parts(weights)
    assert parts == {"a": 5005, "b": 4991, "c": 4}
    assert weight_parts({"a": 3.0, "b": 1.0}) == {"a": 3, "b": 1}
    many = weight_parts({str(i): 1.0 + (i == 0) * 5000 for i in range(5000)})
    assert abs(many["0"] / sum(many.values()) - 5001 / 10000) < 0.001
    done = dict.fromkeys(parts, 0)
    for source, _, at in sorted(fair_slots(parts), key=lambda x: x[2]):
        done[source] += 1
        assert all(abs(done[s] - (at + 1) * w) < 1 for s, w in weights.items())


def test_every_row_is_kept_and_shares_follow_the_weights(spark):
    rows = [(i, "x" * 50, "big" if i % 3 else None, i) for i in range(3000)] + [(9000, None, "big", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_slot long")
    out = mixed_order(docs, {"big": 3.0, "": 1.0}, block_chars=500).collect()
    assert sorted(r["doc_id"] for r in out) == sorted(r[0] for r in rows)
    early = [r for r in out if r["mix_slot"] < 200]
    assert abs(sum(r["source"] == "big" for r in early) - 1500) <= 20
    assert len({r["mix_slot"] for r in early}) == 200


def test_an_empty_table_gives_no_rows(documents):
    assert mixed_order(documents([])).count() == 0
