"""The daily snapshot panel: one row per game per day, latest day views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["snapshot_date", "entity_id"]

PANEL_COLUMNS = [
    "snapshot_date", "entity_id", "name", "developer", "age_days", "players", "visits",
    "favorites", "likes", "dislikes", "paid_access", "paid_access_price", "pass_count",
    "avg_pass_price", "game_passes", "dev_products", "landed_at",
]


def cluster_by_entity(panel: DataFrame) -> DataFrame:
    """Hash-partition rows by game once, so de-duplication and every per-game
    window downstream reuse the same exchange."""
    return panel.repartition("entity_id")


def dedupe_snapshots(panel: DataFrame, columns: Sequence[str] = PANEL_COLUMNS) -> DataFrame:
    """Keep the most recently landed row per (snapshot_date, entity_id), with the key and ``columns``.

    Rows with equal key and ``landed_at`` are exact repeats, so any is kept. The
    aggregate runs partially before the shuffle; a late row counts like any
    other, only ``landed_at`` decides. All of ``columns`` are shuffled, so a
    caller that needs few of them should name these.
    """
    others = [c for c in columns if c not in KEY]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("landed_at")).alias("_best")
    return (
        panel.groupBy("entity_id", "snapshot_date").agg(best)
        .select("snapshot_date", "entity_id", *[F.col("_best." + c).alias(c) for c in others])
    )


def latest_date(panel: DataFrame) -> "F.Column":
    """Scalar subquery: the greatest snapshot_date; an empty panel raises."""
    return panel.select(
        F.coalesce(F.max("snapshot_date"), F.raise_error(F.lit("the snapshot panel is empty")).cast("date"))
    ).scalar()


def latest_snapshot(panel: DataFrame) -> DataFrame:
    """Rows of the newest snapshot day, repeats included."""
    return panel.where(F.col("snapshot_date") == latest_date(panel)).select(
        "snapshot_date", "entity_id", "name", "developer", "players", "landed_at")


def audience_leaderboard(latest_day: DataFrame) -> DataFrame:
    """Latest-day games cleaned for the spreadsheet export, by players then visits.

    ``latest_day`` holds de-duplicated rows of one day. Positions come from a
    distributed global sort (see ``ordered_position``).
    """
    from chartdex.functions.ranking import ordered_position

    cleaned = latest_day.select(
        "entity_id",
        F.coalesce("name", F.lit("")).alias("name"),
        "developer", "age_days",
        F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        "paid_access", "paid_access_price", "pass_count", "avg_pass_price",
    )
    ranked = ordered_position(
        cleaned, [], [F.col("players").desc(), F.col("visits").desc(), F.col("entity_id").asc()], "position")
    return ranked.select(
        "position", "entity_id", "name", "developer", "age_days", "players", "visits",
        "paid_access", "paid_access_price", "pass_count", "avg_pass_price")
