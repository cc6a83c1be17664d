"""What is known of each game over time: attribute versions, and the panel as it was known at each request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartdex.operators import rebalance, revenue, rolling, snapshots
from chartdex.params import RebalanceParams

ATTRIBUTES = ["name", "developer", "paid_access", "paid_access_price"]


def attribute_versions(days: DataFrame) -> DataFrame:
    """Unbroken runs of equal attributes per game, each with its validity dates.

    ``days`` has one row per game and snapshot date. A null is unknown, not a
    change: the last known value goes on. Days without a snapshot do not end a
    version. All windows share one exchange by game.
    """
    by_game = Window.partitionBy("entity_id").orderBy("snapshot_date")
    known = days.select("entity_id", "snapshot_date", *[F.last(c, ignorenulls=True).over(by_game).alias(c) for c in ATTRIBUTES])
    same = F.lit(True)
    for c in ATTRIBUTES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_game))
    first = F.row_number().over(by_game) == 1
    starts = known.withColumn("_starts", F.when(first | ~same, 1).otherwise(0))
    runs = starts.withColumn("_version", F.sum("_starts").over(by_game)).groupBy("entity_id", "_version").agg(
        F.min("snapshot_date").alias("valid_from"), F.count(F.lit(1)).alias("snapshots"), *[F.first(c).alias(c) for c in ATTRIBUTES])
    following = F.lead("valid_from").over(Window.partitionBy("entity_id").orderBy("_version"))
    return runs.withColumn("valid_to", F.date_sub(following, 1)).select(
        "entity_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *ATTRIBUTES, "snapshots")


def numbered_requests(requests: DataFrame) -> DataFrame:
    """The rebalance requests (bounded by the calendar) with a number each."""
    known = requests.select("rebalance_date", "requested_at").dropna().distinct()
    return known.withColumn("request", F.row_number().over(Window.orderBy("rebalance_date", "requested_at")))


def changed_since(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """The (request, entity_id) pairs for which a row up to the rebalance date landed after the request.

    The requests are held as one array, so only late rows multiply.
    """
    asked = requests.agg(F.collect_list(F.struct("request", "rebalance_date", "requested_at"))).scalar()
    rows = panel.select("entity_id", "snapshot_date", "landed_at", asked.alias("_asked"))
    later = F.filter("_asked", lambda r: (r["rebalance_date"] >= F.col("snapshot_date")) & (r["requested_at"] < F.col("landed_at")))
    return rows.select(F.explode(later).alias("r"), "entity_id").select("r.*", "entity_id").distinct()


def known_universe(panel: DataFrame, requests: DataFrame, asof: DataFrame, features: DataFrame,
                   params: RebalanceParams = RebalanceParams()) -> DataFrame:
    """Ranked games of each request, from the rows that had landed by then; ``rebalance_date`` holds the request's number.

    ``asof`` and ``features`` come from all rows. They also hold for a request,
    save for the games with rows that landed later: only these games' histories
    are copied, cut to what was known, and computed anew.
    """
    changed = changed_since(panel, requests)
    dates = F.broadcast(requests)  # one row per request
    same = asof.join(dates, "rebalance_date").join(changed.select("request", "entity_id"), ["request", "entity_id"], "left_anti")
    same = same.select("request", "entity_id", "snapshot_date").join(features, ["entity_id", "snapshot_date"])

    known = revenue.landed_estimates(panel).join(changed, "entity_id").where((F.col("landed_at") <= F.col("requested_at")) & (F.col("snapshot_date") <= F.col("rebalance_date")))
    # A request's view of a game has a history of its own, so the pair stands in for the game.
    views = known.withColumn("entity_id", F.struct("request", "entity_id"))
    anew = rolling.rolling_features(snapshots.dedupe_snapshots(snapshots.cluster_by_entity(views), revenue.ESTIMATES))
    last = anew.groupBy("entity_id").agg(F.max_by(F.struct(*[c for c in anew.columns if c != "entity_id"]), "snapshot_date").alias("_l"))
    last = last.select("entity_id.request", "entity_id.entity_id", "_l.*")
    rows = same.unionByName(last).where(F.col("coverage_7d") >= F.lit(params.min_coverage_7d))
    return rebalance.score_universe(rows.withColumnRenamed("request", "rebalance_date"), params)


def restatement(published: DataFrame, restated: DataFrame, requests: DataFrame) -> DataFrame:
    """Members of each request as published (by request number) and as restated (by date), side by side."""
    was = published.select(F.col("rebalance_date").alias("request"), "entity_id", F.col("rank").alias("published_rank"),
                           F.col("weight").alias("published_weight"))
    now = restated.join(F.broadcast(requests), "rebalance_date").select(
        "request", "entity_id", F.col("rank").alias("restated_rank"), F.col("weight").alias("restated_weight"))
    return was.join(now, ["request", "entity_id"], "full").join(F.broadcast(requests), "request").select(
        "rebalance_date", "requested_at", "entity_id", "published_rank", "restated_rank", "published_weight", "restated_weight")


def reconcile_days(collected: DataFrame, stored: DataFrame, days: DataFrame) -> DataFrame:
    """Per day of ``days``: games of the collected and the stored panel, those on one side only, and those whose text differs.

    Both panels have one row per game and day. Text is compared exactly, and null equals null.
    """
    key = ["snapshot_date", "entity_id"]
    left = collected.select(*key, F.struct("name", "developer").alias("c"))
    right = stored.join(F.broadcast(days), "snapshot_date", "left_semi").select(*key, F.struct("name", "developer").alias("s"))
    both = F.col("c").isNotNull() & F.col("s").isNotNull()
    counts = left.join(right, key, "full").groupBy("snapshot_date").agg(
        F.count("c").alias("collected"), F.count("s").alias("stored"),
        F.count_if(F.col("s").isNull()).alias("only_collected"), F.count_if(F.col("c").isNull()).alias("only_stored"),
        *[F.count_if(both & ~F.col(f"c.{c}").eqNullSafe(F.col(f"s.{c}"))).alias(f"{c}_differs") for c in ("name", "developer")])
    return days.join(counts, "snapshot_date", "left").na.fill(0)
