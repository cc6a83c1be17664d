"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

All spans come from column expressions. A pattern's matches are marked in the
text, the marked text is split, and running piece lengths give each match its
offsets in code points (end exclusive).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A control character that no pattern can match; one in a text is swapped for its neighbour of the same length.
MARK, OTHER = "\u0001", "\u0002"
#: Code points before a match that are searched for context words.
CONTEXT_CHARS = 48

SPAN_TYPE = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


@dataclass(frozen=True)
class Kind:
    """``needs`` is a cheap test that holds for every text with a match. Possessive runs keep matching
    linear in the text; ``\\G`` lets a match begin right after the previous one, inside a run. A run of
    digits too short for a card number is passed over whole."""

    name: str
    pattern: str
    needs: str
    score: float
    context: str


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", 0.9, r"mail|contact|write|kontakt|correo"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", ".", 0.6, r"\bip\b|address|host|server|login"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])(?=(?:[0-9][ -]?){13}[0-9])[0-9]++(?:[ -][0-9]++)*+", "", 0.8, r"card|visa|master|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.7, r"phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11})", "", 0.9,
         r"iban|account|bank|konto|cuenta"),
    Kind("secret", r"(?i)(?<![a-z0-9])(?:password|passwd|secret|token|api[_-]?key|access[_-]?key)"
                   r"\s{0,3}[=:]\s{0,3}\"?[A-Za-z0-9/+_-]{8,}\"?", "=:", 0.8, r"login|auth|secret|config"),
)
#: An account number with all the capitals and digits that may belong to it, and its greatest length with spaces.
ACCOUNT, ACCOUNT_CHARS = r"^[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", 64
#: Kinds that are always reported once their own check passes.
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans_of(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as (start, end, value), leftmost first."""
    marked = F.regexp_replace(F.translate(text, MARK, OTHER), f"({pattern})", f"{MARK}$1{MARK}")
    pieces = F.split(marked, MARK, -1)
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    begin = F.struct(F.lit(0).alias("at"), F.lit(False).alias("hit"), empty.alias("found"))

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        hit = F.struct(state["at"].alias("start"), end.alias("end"), piece.alias("value"))
        return F.struct(end.alias("at"), (~state["hit"]).alias("hit"),
                        F.when(state["hit"], F.concat(state["found"], F.array(hit)))
                        .otherwise(state["found"]).alias("found"))

    return F.aggregate(pieces, begin, step, lambda state: state["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """The Luhn checksum: every second digit from the right doubled, digit sums adding up to a multiple of ten."""
    parts = F.array_remove(F.split(F.reverse(digits), ""), "")
    each = F.transform(parts, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """The account-number check: first four characters moved to the end, letters as 10 to 35, remainder 1 by 97."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.array_remove(F.split(F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4)), ""), "")
    number = F.transform(moved, lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    rest = F.aggregate(number, F.lit(0), lambda a, n: F.when(n > 9, (a * 100 + n) % 97).otherwise((a * 10 + n) % 97))
    return rest == 1


def _account_numbers(text: Column, starts: Column) -> Column:
    """The account numbers that begin at ``starts``, the empty matches of their pattern.

    Words in capitals and other numbers may follow one after a space, so every
    end at a space is tried. The longest that passes the check counts, which
    leaves no part of a number out. Numbers may overlap.
    """
    def whole(m: Column) -> Column:
        run = F.regexp_extract(F.substring(text, m["start"] + 1, F.lit(ACCOUNT_CHARS + 1)), ACCOUNT, 0)
        parts = F.split(run, " ")
        tried = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), " "))
        value = F.try_element_at(F.filter(tried, lambda v: _confirmed("iban", v)), F.lit(-1))
        return F.struct(m["start"].alias("start"), (m["start"] + F.length(value)).alias("end"), value.alias("value"))

    return F.filter(F.transform(starts, whole), lambda m: m["value"].isNotNull())


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.split(value, r"\.")
        return F.forall(parts, lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3) & F.forall(
            parts, lambda p: F.coalesce(F.right(F.concat(F.lit("000"), p), F.lit(3)).cast("int"), F.lit(999)) <= 255)
    if kind == "card":
        digits = _digits(value)
        return F.length(digits).between(14, 19) & luhn_valid(F.substring(digits, 1, 19))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind == "iban":
        return F.length(F.replace(value, F.lit(" "), F.lit(""))).between(15, 34) & mod97_valid(value)
    return F.lit(True)


def personal_spans(text: Column) -> Column:
    """All confirmed spans of a text by start, then by the order of ``KINDS``.

    A context word shortly before a span raises its score. Null and empty
    texts give an empty array.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_kind_spans(text, rank, kind) for rank, kind in enumerate(KINDS)]))


def _kind_spans(text: Column, rank: int, kind: Kind) -> Column:
    if kind.needs:
        present = F.lit(False)
        for sign in kind.needs:
            present = present | F.contains(text, F.lit(sign))
    else:
        present = text.rlike("[0-9][0-9 -]*[0-9]") if kind.name == "card" else text.rlike("[A-Z]{2}[0-9]{2}")
    found = _spans_of(text, kind.pattern)
    hits = _account_numbers(text, found) if kind.name == "iban" else F.filter(found, lambda m: _confirmed(kind.name, m["value"]))

    def scored(m: Column) -> Column:
        first = F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.lower(F.substring(text, first + 1, m["start"] - first))
        score = F.lit(kind.score) + F.when(near.rlike(kind.context), 0.1).otherwise(0.0)
        return F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        m["end"].alias("end"), score.alias("score"))

    return F.when(present, F.transform(hits, scored)).otherwise(F.array().cast(SPAN_TYPE))


def with_personal_spans(docs: DataFrame, text: str = "text", out: str = "personal_spans") -> DataFrame:
    """Add the spans as an array column; all other columns stay as they are."""
    return docs.withColumn(out, personal_spans(F.col(text)))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans are covered once."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(before, F.concat(F.lit("["), span["kind"], F.lit("]"))))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], parts).otherwise(state["parts"]).alias("parts"))

    whole = F.aggregate(spans, begin, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many spans of each base kind, a digest of the base spans, and all spans as text."""
    found = docs.select(F.col(key), personal_spans(F.col(text)).alias("_spans"))
    base = F.filter("_spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in BASE_KINDS]
    return found.select(key, *counts, F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("_spans")).alias("spans"),
                        F.array_max(F.transform("_spans", lambda s: s["score"])).alias("top_score"))
