"""Spans against a plain regular-expression search, checksums, redaction and odd texts."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import functions as F

from chartdex.llm.personal_data import personal_spans, redacted, span_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str, int]]:
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                out.append((m.start(), rank, kind, m.end()))
    return sorted(out)


# Made up for the tests: no address, number or secret below is real.
ODD = [
    None, "", " ", "a@b.cc_dd@e.ff x@y", "1.2.3.4.5.6.7.8 999.1.1.1 0255.1.1.1", "\u0001a@b.c\u0001 4111 1111-1111 1111",
    "+1 (702) 555-0742. +12 +1-555-555-5555-5555-55", "é😀 me@mail.example.com 4111111111111111 4111111111111112",
    "1 2 3 4 5 6 7 8 9 0 " * 2000, "9" * 5000, "a" * 20000 + "@", "+1" + " " * 3000,
]


def check(rows):
    for row in rows:
        spans = plain_spans(row["text"] or "")
        for kind in PATTERNS:
            assert row[f"n_{kind}"] == sum(s[2] == kind for s in spans), (row["doc_id"], kind)
        told = ",".join(f"{k}:{a}:{b}" for a, _, k, b in spans)
        assert row["base_sha256"] == hashlib.sha256(told.encode()).hexdigest(), (row["doc_id"], told, row["spans"])


def test_spans_equal_a_plain_search_on_odd_texts(documents):
    docs = documents(ODD)
    check(span_report(docs).join(docs, "doc_id").collect())


def test_spans_equal_a_plain_search_on_stored_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    check(span_report(docs).join(docs, "doc_id").collect())


def test_checksums_and_context(documents):
    docs = documents(["pay to GB82 WEST 1234 5698 7654 32 now", "GB83WEST12345698765432",
                      "visa card 4111111111111111", "value 4111111111111111", 'token = "58ed55e8cc700f5a"'])
    spans = [r[0] for r in docs.orderBy("doc_id").select(personal_spans(F.col("text"))).collect()]
    assert [[s["kind"] for s in row] for row in spans] == [["iban"], [], ["card"], ["card"], ["secret"]]
    assert spans[2][0]["score"] > spans[3][0]["score"]


def test_account_numbers_end_before_other_capitals_and_digits(documents):
    # Made up for the test: example numbers, no real accounts.
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    docs = documents([f"{german} BIC COBADEFFXXX", f"{british} EUR 500", f"é😀 {german} {british} {german}.", f"AB12 {british} 7",
                      f"{german}X", f"AB12 {'CD34 ' * 3000}"])
    out = docs.select("doc_id", redacted(F.col("text"), F.filter(personal_spans(F.col("text")), lambda s: s["kind"] == "iban")).alias("t"))
    found = [r["t"] for r in out.orderBy("doc_id").collect()]
    assert found[:5] == ["[iban] BIC COBADEFFXXX", "[iban] EUR 500", "é😀 [iban] [iban] [iban].", "AB12 [iban] 7", f"{german}X"]


def test_redaction_covers_every_span_once(documents):
    docs = documents(["call +1 (702) 555-0742 or me@x.org!", "clean", None, "+4111111111111111 end"])
    out = docs.select("doc_id", redacted(F.col("text"), personal_spans(F.col("text"))).alias("t"))
    assert [r["t"] for r in out.orderBy("doc_id").collect()] == ["call [phone] or [email]!", "clean", None, "+[card] end"]


def test_an_empty_table_gives_no_rows(documents):
    assert span_report(documents([])).count() == 0
