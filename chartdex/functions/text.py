"""Title normalisation into keyword tokens, and contiguous n-grams.

Everything is a native expression: lower-casing, regex blanking, splitting and
array lambdas, so tokenising runs inside the JVM for whole titles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-word release noise blanked from titles: upd / update with optional
# digits, versions such as v1.2, beta, alpha, test, testing. Word boundaries
# are ASCII letters, digits and underscore (an accented letter is a boundary).
RELEASE_NOISE = r"(?<![a-z0-9_])(upd[0-9]*|update[0-9]*|v[0-9]+(\.[0-9]+)*|beta|alpha|test(ing)?)(?![a-z0-9_])"

# Words that name no theme: filler, words for any game, release notes and calls to players.
STOPWORDS = (
    "the and for with from are this that game games experience roblox official play playing fun best ultimate world "
    "upd update updated updates beta alpha test testing new old ver version release patch hotfix fix fixed fixes event "
    "join like favorite favorites group follow free reward rewards codes code open openworld"
).split()

# Token synonyms applied before filtering.
SYNONYMS = {"sim": "simulator", "sims": "simulator", "tycoons": "tycoon", "upd": "update"}


def normalize_title(name: Column, min_len: int = 3) -> Column:
    """Keyword tokens of a title, order and repeats kept; null or blank gives []."""
    text = F.regexp_replace(F.lower(name), RELEASE_NOISE, " ")
    text = F.regexp_replace(text, r"[^a-z0-9\s]", " ")
    words = F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")
    synonyms = F.create_map(*[F.lit(x) for kv in SYNONYMS.items() for x in kv])
    mapped = F.transform(words, lambda w: F.coalesce(F.try_element_at(synonyms, w), w))
    stop = F.array(*[F.lit(w) for w in STOPWORDS])
    kept = F.filter(mapped, lambda w: (F.length(w) >= min_len) & ~F.array_contains(stop, w))
    empty = F.array().cast("array<string>")
    return F.when(name.isNull(), empty).otherwise(kept)


def ngrams(tokens: Column, n: int) -> Column:
    """Contiguous runs of n tokens joined by one space; none when there are fewer."""
    size = F.size(tokens)
    grams = F.transform(F.sequence(F.lit(0), size - n),
                        lambda i: F.array_join(F.slice(tokens, i + 1, n), " "))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


def ngrams_with_start(tokens: Column, n: int) -> Column:
    """Like ``ngrams`` but as structs (n, start, ngram) with the 0-based start index."""
    size = F.size(tokens)
    grams = F.transform(
        F.sequence(F.lit(0), size - n),
        lambda i: F.struct(F.lit(n).alias("n"), i.alias("start"),
                           F.array_join(F.slice(tokens, i + 1, n), " ").alias("ngram")))
    empty = F.array().cast("array<struct<n:int,start:int,ngram:string>>")
    return F.when(size >= n, grams).otherwise(empty)


def keyword_set(tokens: Column, min_n: int = 1, max_n: int = 3) -> Column:
    """Distinct 1..max_n-grams of a title: a keyword repeated in one title counts once."""
    return F.array_distinct(F.concat(*[ngrams(tokens, n) for n in range(min_n, max_n + 1)]))
