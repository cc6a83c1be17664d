"""Keyword mining jobs over game titles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartdex.functions import text
from chartdex.operators import keywords, snapshots
from chartdex.params import KeywordParams
from chartdex.session import scratch_folder
from chartdex.sinks import writers
from chartdex.sources.tables import read_table


# Java's white space set, spelled out (RE2's \s leaves out the vertical tab).
_SPACE = r"[ \t\n\v\f\r]"
_SYNONYM_CASE = " ".join(f"when '{k}' then '{v}'" for k, v in text.SYNONYMS.items())
_STOP_LIST = ", ".join(f"'{w}'" for w in text.STOPWORDS)

# Keyword tokens of the column ``name``: release noise blanked as whole ASCII
# words, other characters to spaces, synonyms mapped, short and stop words dropped.
_TOKENS = rf"""
list_filter(
  list_transform(string_split(trim(regexp_replace(regexp_replace(regexp_replace(
                   lower(name),
                   '\b(upd[0-9]*|update[0-9]*|v[0-9]+(\.[0-9]+)*|beta|alpha|test(ing)?)\b', ' ', 'g'),
                   '[^a-z0-9 \t\n\v\f\r]', ' ', 'g'),
                   '{_SPACE}+', ' ', 'g'), ' '), ' '),
                 lambda w: case w {_SYNONYM_CASE} else w end),
  lambda w: length(w) >= 3 and not list_contains([{_STOP_LIST}], w))
"""

#: Each distinct title with its keyword tokens, order and repeats kept.
NORMALIZE_TITLES_SQL = f"""
select name, {_TOKENS} as tokens
from (select distinct name from game_days where name is not null)
"""

#: Every run of one to three consecutive tokens of each distinct title.
TITLE_NGRAMS_SQL = f"""
select name, cast(n as integer) as n, cast(start as integer) as start,
       array_to_string(tokens[start + 1 : start + n], ' ') as ngram
from (select name, n, unnest(range(0, len(tokens) - n + 1)) as start, tokens
      from ({NORMALIZE_TITLES_SQL}), (values (1), (2), (3)) v(n))
"""

def _keyword_counts_sql(days: str) -> str:
    """Per (snapshot_date, keyword) over the de-duplicated titles of the days
    matching ``days``: titles containing the keyword (once per title) and their
    mean players rounded half up; count >= 2."""
    return f"""
with day as (
  select * exclude (rn)
  from (select *, row_number() over (partition by snapshot_date, entity_id order by landed_at desc) as rn
        from game_days where {days})
  where rn = 1),
titles as (
  select row_number() over () as title, snapshot_date, coalesce(players, 0)::double as audience,
         {_TOKENS} as tokens
  from day),
grams as (
  select distinct title, snapshot_date, audience, array_to_string(tokens[start + 1 : start + n], ' ') as keyword
  from (select title, snapshot_date, audience, tokens, n, unnest(range(0, len(tokens) - n + 1)) as start
        from titles, (values (1), (2), (3)) v(n)))
select snapshot_date, keyword, count(*) as count,
       cast(floor(sum(audience) / count(*) + 0.5) as bigint) as avg_players
from grams
group by snapshot_date, keyword
having count(*) >= 2
"""


#: Per keyword, the newest day's titles containing it and their mean players.
KEYWORD_STATS_SQL = f"""
select keyword, count, avg_players
from ({_keyword_counts_sql("snapshot_date = (select max(snapshot_date) from game_days)")})
"""

#: Keyword statistics of every snapshot day.
KEYWORD_TRENDS_SQL = f"""
select snapshot_date, keyword, count, avg_players
from ({_keyword_counts_sql("true")})
"""

#: Keyword statistics without single words that a phrase of count >= 3 holds
#: at least 80% of the time.
SUPPRESS_DOMINATED_UNIGRAMS_SQL = f"""
with s as ({KEYWORD_STATS_SQL})
select * from s
where keyword like '% %'
   or not exists (select 1 from s p
                  where p.keyword like '% %' and p.count >= 3
                    and list_contains(string_split(p.keyword, ' '), s.keyword)
                    and p.count::double / s.count >= 0.8)
"""


def latest_titles(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated rows of the newest snapshot day (the filter reaches the scan)."""
    panel = read_table(spark, root, "game_days")
    day = panel.where(F.col("snapshot_date") == snapshots.latest_date(panel))
    return snapshots.dedupe_snapshots(day)


def normalize_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct title with its cleaned keyword tokens."""
    return keywords.normalize_titles(read_table(spark, root, "game_days").select("name"))


def title_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """One- to three-word keywords of each distinct title."""
    return keywords.title_ngrams(normalize_titles(spark, root))


def keyword_stats(spark: SparkSession, root: str, params: KeywordParams = KeywordParams()) -> DataFrame:
    """Per keyword: latest-day titles containing it and their mean players."""
    return keywords.keyword_counts(latest_titles(spark, root), [], params)


def suppress_dominated_unigrams(spark: SparkSession, root: str, params: KeywordParams = KeywordParams()) -> DataFrame:
    """Keyword statistics without words dominated by a frequent phrase."""
    return keywords.suppress_dominated_unigrams(keyword_stats(spark, root, params), params)


def keyword_trends(spark: SparkSession, root: str, params: KeywordParams = KeywordParams()) -> DataFrame:
    """Keyword counts and mean players for every snapshot day."""
    days = snapshots.dedupe_snapshots(read_table(spark, root, "game_days"), ["name", "players"])
    return keywords.keyword_counts(days, ["snapshot_date"], params)


def keyword_report(spark: SparkSession, root: str, out: str | None = None,
                   params: KeywordParams = KeywordParams()) -> DataFrame:
    """Ranked word and phrase lists of the latest day, written as CSV, JSON and Parquet.

    Fails when the latest day has no titles. ``out`` defaults to a fresh
    folder under the checkpoint root; the returned table is read back from
    the Parquet copy.
    """
    titles = latest_titles(spark, root).where(F.col("name").isNotNull())
    if titles.isEmpty():
        raise ValueError("the latest snapshot day has no titles")
    stats = keywords.suppress_dominated_unigrams(keywords.keyword_counts(titles, [], params), params)
    ranked = keywords.rank_keywords(stats)
    out = out or scratch_folder(spark, "keywords")
    for kind in ("word", "phrase"):
        writers.write_multi_format(ranked.where(F.col("kind") == kind), os.path.join(out, kind),
                                   writers.SUPPORTED_FORMATS)
    return spark.read.parquet(os.path.join(out, "word", "parquet"), os.path.join(out, "phrase", "parquet"))
