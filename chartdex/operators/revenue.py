"""Estimated daily revenue (EDR) from audience, offers, prices and engagement.

All steps are row-local projections: no shuffle, one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartdex.functions.columns import clip, div0
from chartdex.functions.prices import extract_prices, offer_count, with_price_stats
from chartdex.operators.snapshots import cluster_by_entity, dedupe_snapshots
from chartdex.params import RevenueParams

EDR_COLUMNS = [
    "snapshot_date", "entity_id", "avg_ccu", "monetization_count", "median_price",
    "price_dispersion", "engagement_score", "dau_est", "pcr", "aspu", "spend_revenue",
    "premium_revenue", "edr_raw",
]
#: What features and returns are made from.
ESTIMATES = ["avg_ccu", "edr_raw"]


def with_monetization_profile(snapshots: DataFrame) -> DataFrame:
    """Offer count (unpriced offers included) and the median and dispersion of prices."""
    prices = extract_prices(F.col("game_passes"), F.col("dev_products"))
    df = snapshots.withColumn("monetization_count", offer_count(F.col("game_passes"), F.col("dev_products")))
    return with_price_stats(df, prices, "median_price", "price_dispersion")


def monetization_profile(snapshots: DataFrame) -> DataFrame:
    return with_monetization_profile(snapshots).select(
        "snapshot_date", "entity_id", "monetization_count", "median_price", "price_dispersion")


def engagement(favorites, likes, visits, params: RevenueParams = RevenueParams()):
    """min(cap, max(0, scale * 0.5 * (favorites/visits + likes/visits))); 0 with no visits."""
    f = F.coalesce(favorites.cast("double"), F.lit(0.0))
    li = F.coalesce(likes.cast("double"), F.lit(0.0))
    v = F.coalesce(visits.cast("double"), F.lit(0.0))
    raw = F.lit(params.engagement_scale) * F.lit(0.5) * (div0(f, v) + div0(li, v))
    return F.when(v == 0, F.lit(0.0)).otherwise(clip(raw, 0.0, params.engagement_cap))


def engagement_score(snapshots: DataFrame, params: RevenueParams = RevenueParams()) -> DataFrame:
    return snapshots.select(
        "snapshot_date", "entity_id",
        engagement(F.col("favorites"), F.col("likes"), F.col("visits"), params).alias("engagement_score"))


def with_revenue(df: DataFrame, params: RevenueParams = RevenueParams()) -> DataFrame:
    """Add dau_est, pcr, aspu, spend, premium and edr_raw.

    Needs avg_ccu, monetization_count, median_price, price_dispersion and
    engagement_score. A null offer count reads as 0.
    """
    mc = F.coalesce(F.col("monetization_count"), F.lit(0.0))
    return (
        df.withColumn("dau_est", F.greatest(F.lit(0.0), F.lit(params.alpha) * F.col("avg_ccu")))
        .withColumn("pcr", clip(F.lit(params.base_rate) * F.log(F.lit(1.0) + mc), params.pcr_floor, params.pcr_cap))
        .withColumn("aspu", F.greatest(F.lit(0.0), F.col("median_price") * (F.lit(1.0) + F.col("price_dispersion"))))
        .withColumn("spend_revenue", F.col("dau_est") * F.col("pcr") * F.col("aspu"))
        .withColumn("premium_revenue", F.lit(params.gamma) * F.col("dau_est") * F.col("engagement_score"))
        .withColumn("edr_raw", F.greatest(F.lit(0.0), F.col("spend_revenue") + F.col("premium_revenue")))
    )


def with_estimated_revenue(snapshots: DataFrame, params: RevenueParams = RevenueParams()) -> DataFrame:
    """Snapshot rows with every EDR column added (the other columns kept)."""
    return revenue_of_profiles(with_monetization_profile(snapshots), params)


def revenue_of_profiles(profiles: DataFrame, params: RevenueParams = RevenueParams()) -> DataFrame:
    """Rows that have their monetization profile, with every other EDR column added."""
    df = profiles.withColumns({
        "avg_ccu": F.coalesce(F.col("players").cast("double"), F.lit(0.0)),
        "engagement_score": engagement(F.col("favorites"), F.col("likes"), F.col("visits"), params),
    })
    return with_revenue(df, params)


def priced_snapshots(panel: DataFrame, params: RevenueParams = RevenueParams()) -> DataFrame:
    """The newest landed row of each game-day with every EDR column and without offer lists.

    Offers are reduced to their count and prices before the shuffle, so the lists take no part in it.
    """
    landed = with_monetization_profile(panel).drop("game_passes", "dev_products")
    return revenue_of_profiles(dedupe_snapshots(cluster_by_entity(landed), landed.columns), params)


def landed_estimates(panel: DataFrame, params: RevenueParams = RevenueParams()) -> DataFrame:
    """Audience and revenue of every landed row, before repeated and corrected rows are dropped.

    Two numbers per row then take part in the shuffle by game, not titles and offers.
    """
    return with_estimated_revenue(panel, params).select("entity_id", "snapshot_date", "landed_at", *ESTIMATES)


def estimated_daily_revenue(snapshots: DataFrame, params: RevenueParams = RevenueParams()) -> DataFrame:
    return with_estimated_revenue(snapshots, params).select(*EDR_COLUMNS)


def edr_with_offer_stats(snapshots: DataFrame, params: RevenueParams = RevenueParams()) -> DataFrame:
    """EDR variant that reads cached offer statistics as offer count and typical price."""
    df = snapshots.withColumns({
        "avg_ccu": F.coalesce(F.col("players").cast("double"), F.lit(0.0)),
        "monetization_count": F.coalesce(F.col("pass_count").cast("double"), F.lit(0.0)),
        "median_price": F.coalesce(F.col("avg_pass_price").cast("double"), F.lit(0.0)),
        "price_dispersion": F.lit(0.0),
        "engagement_score": engagement(F.col("favorites"), F.col("likes"), F.col("visits"), params),
    })
    return with_revenue(df, params).select(
        "snapshot_date", "entity_id", "monetization_count", "median_price", "pcr", "aspu", "edr_raw")


def developer_revenue_share(revenue: DataFrame) -> DataFrame:
    """Per day and developer: games, summed EDR and share of the day's EDR.

    ``revenue`` holds snapshot rows with ``developer`` and ``edr_raw``. The
    developer key is the exact string; nulls form one group. A studio owning
    a large share of rows is handled by the partial (map-side) aggregate; the
    day totals are a second small aggregate over the per-developer rows.
    """
    per_dev = revenue.groupBy("snapshot_date", "developer").agg(
        F.count(F.lit(1)).alias("games"), F.sum("edr_raw").alias("edr_total"))
    per_day = per_dev.groupBy("snapshot_date").agg(F.sum("edr_total").alias("_day_total"))
    return per_dev.join(per_day, "snapshot_date").select(
        "snapshot_date", "developer", "games", "edr_total",
        div0(F.col("edr_total"), F.col("_day_total")).alias("share"))


def revenue_from_inputs(df: DataFrame, params: RevenueParams = RevenueParams()) -> DataFrame:
    """EDR from explicit inputs: avg_ccu, monetization_count, a ``prices`` array
    and visits, favorites, likes (used by run-file ingestion)."""
    df = with_price_stats(df, F.col("prices"), "median_price", "price_dispersion")
    df = df.withColumn("engagement_score", engagement(F.col("favorites"), F.col("likes"), F.col("visits"), params))
    return with_revenue(df, params)
