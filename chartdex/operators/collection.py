"""The daily collection: ranked chart rows enriched with attributes, then pruned.

All joins are equi-joins on (snapshot_date, entity_id) between tables with at
most one row per key on the attribute side, so no join multiplies rows. AQE
broadcasts a side when its measured size is small and otherwise sort-merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartdex.functions.columns import floor_finite

ENRICHED_COLUMNS = [
    "snapshot_date", "sort_id", "rank", "entity_id", "name", "description", "playing", "visits",
    "likes", "dislikes", "favorites", "developer_name", "game_age_days", "paid_access",
    "paid_access_price", "pass_count", "avg_pass_price",
]

PRUNED_COLUMNS = [
    "snapshot_date", "sort_id", "entity_id", "name", "developer", "age_days", "players", "visits",
    "favorites", "likes", "dislikes", "paid_access", "paid_access_price", "pass_count", "avg_pass_price",
]


def enrich_snapshot(ranked: DataFrame, details: DataFrame, ages: DataFrame, votes: DataFrame,
                    favorites: DataFrame, offers: DataFrame, paid: DataFrame,
                    fresh: DataFrame) -> DataFrame:
    """Join a chart ranking to every attribute source into the enriched record.

    ``fresh`` holds per (snapshot_date, kind, entity_id) the cached value that
    was fresh at that day's collection time; a value fetched on the day wins.
    """
    key = ["snapshot_date", "entity_id"]
    d = details.select(*key, "name", "description", "playing", "visits",
                       F.col("creator_name").alias("developer_name"))
    a = ages.select(*key, F.col("age_days").alias("game_age_days"))
    v = votes.select(*key, F.col("up_votes").alias("likes"), F.col("down_votes").alias("dislikes"))
    fav = favorites.select(*key, F.col("favorites_count").alias("_fav_day"))
    off = offers.select(*key, F.col("pass_count").alias("_pc_day"), F.col("avg_pass_price").alias("_ap_day"),
                        F.lit(True).alias("_off_day"))
    cached_fav = fresh.filter(F.col("kind") == "favorites").select(*key, F.col("favorites_count").alias("_fav_c"))
    cached_off = fresh.filter(F.col("kind") == "offers").select(
        *key, F.col("pass_count").alias("_pc_c"), F.col("avg_pass_price").alias("_ap_c"),
        F.lit(True).alias("_off_c"))
    p = paid.select(*key, "paid_access", "paid_access_price")
    j = ranked
    for side in (d, a, v, fav, off, cached_fav, cached_off, p):
        j = j.join(side, key, "left")
    from_day = F.col("_off_day").isNotNull()
    from_cache = F.col("_off_c").isNotNull()
    return j.select(
        "snapshot_date", "sort_id", "rank", "entity_id",
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("description", F.lit("")).alias("description"),
        "playing", "visits", "likes", "dislikes",
        F.coalesce("_fav_day", "_fav_c").alias("favorites"),
        "developer_name", "game_age_days", "paid_access", "paid_access_price",
        F.when(from_day, F.col("_pc_day")).when(from_cache, F.col("_pc_c")).alias("pass_count"),
        F.when(from_day, F.col("_ap_day")).when(from_cache, F.col("_ap_c")).alias("avg_pass_price"),
    )


def prune_snapshot(enriched: DataFrame) -> DataFrame:
    """The 13-field record the index engine reads, with every number cleaned."""
    zero = F.lit(0).cast("bigint")
    return enriched.select(
        "snapshot_date", "sort_id", "entity_id",
        F.coalesce("name", F.lit("")).alias("name"),
        F.col("developer_name").alias("developer"),
        floor_finite("game_age_days").alias("age_days"),
        floor_finite("playing", zero).alias("players"),
        floor_finite("visits", zero).alias("visits"),
        floor_finite("favorites", zero).alias("favorites"),
        floor_finite("likes", zero).alias("likes"),
        floor_finite("dislikes", zero).alias("dislikes"),
        "paid_access",
        floor_finite("paid_access_price").alias("paid_access_price"),
        floor_finite("pass_count").alias("pass_count"),
        floor_finite("avg_pass_price").alias("avg_pass_price"),
    )
