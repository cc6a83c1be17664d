"""Day-by-day audit of the landed snapshot panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ["landed_rows", "games", "corrections", "repeats", "late_games", "missing_games", "no_audience", "falling_visits"]


def audit_days(panel: DataFrame) -> DataFrame:
    """One row per calendar day of the panel's span, with counts of late, repeated, corrected, missing and odd rows.

    A game is missing on a day between its first and its last snapshot without
    one of its own. These are counted from where games begin and end, so no game is expanded over its days.
    """
    games = panel.groupBy("entity_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.size(F.collect_set("landed_at")).alias("versions"), F.min("landed_at").alias("first"),
        F.max_by(F.struct("players", "visits"), "landed_at").alias("newest"))
    by_game = Window.partitionBy("entity_id").orderBy("snapshot_date")
    games = games.withColumns({"before": F.lag("newest.visits").over(by_game), "starts": F.row_number().over(by_game) == 1,
                               "ends": F.lead("snapshot_date").over(by_game).isNull()})
    days = games.groupBy("snapshot_date").agg(
        F.sum("rows").alias("landed_rows"), F.count(F.lit(1)).alias("games"), F.sum(F.col("versions") - 1).alias("corrections"),
        F.sum(F.col("rows") - F.col("versions")).alias("repeats"),
        F.count_if(F.to_date("first") > F.col("snapshot_date")).alias("late_games"),
        F.count_if(F.col("newest.players").isNull()).alias("no_audience"),
        F.count_if(F.col("newest.visits") < F.col("before")).alias("falling_visits"),
        F.count_if("starts").alias("starts"), F.count_if("ends").alias("ends"))
    calendar = panel.agg(F.sequence(F.min("snapshot_date"), F.max("snapshot_date")).alias("d")).select(F.explode("d").alias("snapshot_date"))
    # From here on one row per calendar day.
    earlier = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    rows = calendar.join(days, "snapshot_date", "left").na.fill(0)
    begun = F.coalesce(F.sum("starts").over(earlier), F.lit(0)) + F.col("starts")
    ended = F.coalesce(F.sum("ends").over(earlier), F.lit(0))
    return rows.withColumn("missing_games", begun - ended - F.col("games")).select("snapshot_date", *COUNTS)
