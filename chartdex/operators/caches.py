"""Timed attribute caches: freshness lookups and merging a day's fetches in.

A cached favourite count or offer statistic is fresh for ``ttl_days`` after
its fetch. Looking values up for many days at once does not pair every cache
row with every day: each cache row is expanded to the (at most ttl + 1)
collection days whose 06:00 UTC instant it is fresh at, then reduced per
(day, game) - an aggregation that combines map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartdex.params import FreshnessParams

#: Output columns shared by lookups of both caches.
LOOKUP_COLUMNS = ["kind", "entity_id", "fetched_at", "favorites_count", "pass_count", "avg_pass_price"]

#: The daily collection runs at this hour (UTC); lookups for day D use D at this time.
COLLECTION_HOUR = 6


def _ts(value: str | dt.datetime) -> Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def cache_rows(favorite_cache: DataFrame, offer_cache: DataFrame) -> DataFrame:
    """Both caches in one frame tagged by kind, with the other kind's columns null."""
    fav = favorite_cache.select(
        F.lit("favorites").alias("kind"), "entity_id", "fetched_at", "favorites_count",
        F.lit(None).cast("bigint").alias("pass_count"), F.lit(None).cast("bigint").alias("avg_pass_price"))
    off = offer_cache.select(
        F.lit("offers").alias("kind"), "entity_id", "fetched_at",
        F.lit(None).cast("bigint").alias("favorites_count"), "pass_count", "avg_pass_price")
    return fav.unionByName(off)


def _is_fresh(fetched_at: Column, as_of: Column, ttl_days: int) -> Column:
    age = F.unix_micros(as_of) - F.unix_micros(fetched_at)
    return fetched_at.isNotNull() & (age >= 0) & (age <= F.lit(ttl_days * 86_400_000_000))


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the newest row; ties go to the greater count, then the greater price."""
    count = F.coalesce("favorites_count", "pass_count")
    order = F.struct(F.col("fetched_at"), count, F.col("avg_pass_price"))
    payload = F.struct("fetched_at", "favorites_count", "pass_count", "avg_pass_price")
    best = rows.groupBy(*keys).agg(F.max_by(payload, order).alias("_p"))
    return best.select(*keys, "_p.*")


def fresh_lookup(caches: DataFrame, as_of: str | dt.datetime,
                 params: FreshnessParams = FreshnessParams()) -> DataFrame:
    """Per (kind, game) the newest cache row that is fresh at ``as_of``."""
    fresh = caches.filter(_is_fresh(F.col("fetched_at"), _ts(as_of), params.ttl_days))
    return _newest(fresh, ["kind", "entity_id"]).select(*LOOKUP_COLUMNS)


def collection_instant(day: Column) -> Column:
    """The collection time of a day: the day at COLLECTION_HOUR:00 UTC."""
    return F.timestamp_add("HOUR", F.lit(COLLECTION_HOUR), day.cast("timestamp"))


def fresh_by_day(caches: DataFrame, params: FreshnessParams = FreshnessParams()) -> DataFrame:
    """Per (snapshot_date, kind, game) the newest cache row fresh at that day's collection time."""
    ttl = params.ttl_days
    first_day = F.to_date(F.timestamp_add("HOUR", F.lit(-COLLECTION_HOUR), F.col("fetched_at")))
    last_day = F.date_add(first_day, ttl + 1)
    days = caches.filter(F.col("fetched_at").isNotNull()).withColumn(
        "snapshot_date", F.explode(F.sequence(first_day, last_day)))
    fresh = days.filter(_is_fresh(F.col("fetched_at"), collection_instant(F.col("snapshot_date")), ttl))
    return _newest(fresh, ["snapshot_date", "kind", "entity_id"])


def newest_cached(caches: DataFrame) -> DataFrame:
    """Per (kind, game) the stored row with the greatest fetched_at (null lowest)."""
    return _newest(caches, ["kind", "entity_id"]).select(*LOOKUP_COLUMNS)


def merge_fetches(caches: DataFrame, fetched: DataFrame) -> DataFrame:
    """Replace each cached (kind, game) by a new fetch when there is one.

    ``fetched`` has LOOKUP_COLUMNS. The result has one row per (kind, game)
    found in either input and ``is_new`` telling where it came from.
    """
    old = newest_cached(caches).withColumn("is_new", F.lit(False))
    new = fetched.select(*LOOKUP_COLUMNS).withColumn("is_new", F.lit(True))
    both = old.unionByName(new)
    best = both.groupBy("kind", "entity_id").agg(
        F.max_by(F.struct(*LOOKUP_COLUMNS[2:], "is_new"), F.col("is_new")).alias("_p"))
    return best.select("kind", "entity_id", "_p.*")


def last_day_rows(favorites: DataFrame, offers: DataFrame) -> DataFrame:
    """Cache rows of each game's last snapshot date in the fetched values of both kinds."""
    def last(df: DataFrame, *values: str) -> DataFrame:
        best = df.groupBy("entity_id").agg(F.max_by(F.struct("fetched_at", *values), "snapshot_date").alias("_p"))
        return best.select("entity_id", "_p.*")

    return cache_rows(last(favorites, "favorites_count"), last(offers, "pass_count", "avg_pass_price"))


def attribute_table(merged: DataFrame) -> DataFrame:
    """Merged cache rows as one row per game; a kind never fetched is null."""
    def only(kind: str, column: str):
        return F.max(F.when(F.col("kind") == kind, F.col(column)))  # at most one row per kind and game

    return merged.groupBy("entity_id").agg(
        only("favorites", "favorites_count").alias("favorites_count"), only("favorites", "fetched_at").alias("favorites_fetched_at"),
        only("offers", "pass_count").alias("pass_count"), only("offers", "avg_pass_price").alias("avg_pass_price"),
        only("offers", "fetched_at").alias("offers_fetched_at"))


def refresh_worklist(wanted: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per wanted game and kind, whether a fresh cached value exists."""
    kinds = wanted.select("entity_id").distinct().select(
        F.explode(F.array(F.lit("favorites"), F.lit("offers"))).alias("kind"), "entity_id")
    have = fresh.select("kind", "entity_id", F.lit(True).alias("fresh"))
    return kinds.join(have, ["kind", "entity_id"], "left").select(
        "kind", "entity_id", F.coalesce("fresh", F.lit(False)).alias("fresh"))
