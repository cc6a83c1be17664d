"""Keyword statistics over titles: document frequency and mean audience.

Titles are exploded into their distinct keywords and aggregated; the partial
aggregate before the shuffle means a keyword found in a third of all titles
costs one row per task, not one row per title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartdex.functions.columns import round_half_up
from chartdex.functions.ranking import ordered_position
from chartdex.functions.text import keyword_set, ngrams_with_start, normalize_title
from chartdex.params import KeywordParams


def normalize_titles(titles: DataFrame) -> DataFrame:
    """One row per distinct non-null title with its tokens."""
    names = titles.select("name").where(F.col("name").isNotNull()).distinct()
    return names.select("name", normalize_title(F.col("name")).alias("tokens"))


def title_ngrams(tokenized: DataFrame, max_n: int = 3) -> DataFrame:
    """One row per (title, n, start) with the n-gram text."""
    grams = F.concat(*[ngrams_with_start(F.col("tokens"), n) for n in range(1, max_n + 1)])
    return tokenized.select("name", F.inline(grams)).select("name", "n", "start", "ngram")


def keyword_counts(titles: DataFrame, group_cols: list[str] = (), params: KeywordParams = KeywordParams(),
                   audience: str = "players") -> DataFrame:
    """Per keyword (and group): titles containing it and their mean audience.

    ``titles`` has one row per title with ``name`` and the audience column
    (null and non-finite values count 0). Keeps count >= min_count.
    """
    aud = F.col(audience).cast("double")
    aud = F.when(aud.isNull() | F.isnan(aud) | (F.abs(aud) == F.lit(float("inf"))), F.lit(0.0)).otherwise(aud)
    # A title mostly stays the same from day to day, so it is taken apart once, with its counts per group beside it.
    per_title = titles.where(F.col("name").isNotNull()).groupBy("name", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(aud).alias("_aud"))
    held = per_title.groupBy("name").agg(F.collect_list(F.struct(*group_cols, "_n", "_aud")).alias("_groups"))
    words = held.select("_groups", F.explode(keyword_set(normalize_title(F.col("name")), params.min_n, params.max_n)).alias("keyword"))
    stats = words.select("keyword", F.inline("_groups")).groupBy(*group_cols, "keyword").agg(
        F.sum("_n").alias("count"), F.sum("_aud").alias("_sum"))
    return stats.where(F.col("count") >= params.min_count).select(
        *group_cols, "keyword", "count",
        round_half_up(F.col("_sum") / F.col("count")).alias("avg_players"))


def suppress_dominated_unigrams(stats: DataFrame, params: KeywordParams = KeywordParams(),
                                group_cols: list[str] = ()) -> DataFrame:
    """Drop a single word when a phrase containing it has count >= min_phrase_count
    and phrase count / word count >= threshold, within each group. Phrases are kept."""
    phrases = stats.where(F.col("keyword").contains(" ") & (F.col("count") >= params.min_phrase_count))
    best = (phrases.select(*group_cols, F.explode(F.split("keyword", " ")).alias("word"), F.col("count").alias("_pc"))
            .groupBy(*group_cols, "word").agg(F.max("_pc").alias("_pc")))
    words = stats.where(~F.col("keyword").contains(" "))
    dominated = (words.join(best.withColumnRenamed("word", "keyword"), [*group_cols, "keyword"])
                 .where(F.col("_pc") / F.col("count") >= F.lit(params.threshold)).select(*group_cols, "keyword"))
    return stats.join(dominated, [*group_cols, "keyword"], "left_anti").select(*stats.columns)


def rank_keywords(stats: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """kind ('word' or 'phrase') and position within kind (and group): count
    desc, mean audience desc, keyword ascending by code point."""
    kinds = stats.withColumn("kind", F.when(F.col("keyword").contains(" "), "phrase").otherwise("word"))
    order = [F.col("count").desc(), F.col("avg_players").desc(), F.col("keyword").asc()]
    return ordered_position(kinds, [*group_cols, "kind"], order, "position").select(
        *group_cols, "kind", "position", "keyword", "count", "avg_players")
