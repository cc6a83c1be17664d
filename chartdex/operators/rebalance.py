"""As-of universe, scoring, ranking, constituent selection and weights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartdex.functions.ranking import join_percentiles, ordered_position, percent_rank_table
from chartdex.params import RebalanceParams
from chartdex.session import checkpoint_root, checkpointed

def by_game() -> Window:
    """Per game, in snapshot order."""
    return Window.partitionBy("entity_id").orderBy("snapshot_date")
OPEN_END = dt.date(9999, 12, 31)

RANKED_COLUMNS = [
    "rebalance_date", "entity_id", "snapshot_date", "score", "rank", "edr_7d_mean",
    "edr_mom", "edr_14d_vol", "coverage_7d",
]
SCORED_FEATURES = ["edr_raw", "edr_7d_mean", "edr_mom", "edr_14d_vol", "coverage_7d"]
MEMBERSHIP_COLUMNS = ["rebalance_date", "entity_id", "rank", "in_index", "weight"]


def rebalance_calendar(requests: DataFrame) -> DataFrame:
    """Distinct requested rebalance dates; a rerun request names its date once."""
    return requests.select("rebalance_date").where(F.col("rebalance_date").isNotNull()).distinct()


def latest_as_of(keys: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each game's last snapshot on or before each calendar date, however old.

    Joining history to the calendar on ``snapshot_date <= rebalance_date`` would
    multiply all history by all dates. Instead each row gets its validity
    interval [snapshot_date, next snapshot of the game) and picks the dates
    inside it from the calendar, held as one array (bounded by its days), so
    no join is needed. Exactly one row per game and calendar date comes out,
    with all other columns of its snapshot.
    """
    others = [c for c in keys.columns if c not in ("entity_id", "snapshot_date")]
    dates = calendar.agg(F.collect_set("rebalance_date")).scalar()
    next_date = F.coalesce(F.lead("snapshot_date").over(by_game()), F.lit(OPEN_END))
    iv = keys.select("entity_id", "snapshot_date", *others, next_date.alias("next_date"), dates.alias("dates"))
    inside = F.filter("dates", lambda d: (d >= F.col("snapshot_date")) & (d < F.col("next_date")))
    return iv.select(F.explode(inside).alias("rebalance_date"), "entity_id", "snapshot_date", *others)


def score_universe(rows: DataFrame, params: RebalanceParams = RebalanceParams()) -> DataFrame:
    """Composite score from level, momentum and volatility percentiles, and rank.

    ``rows`` holds one eligible row per (rebalance_date, entity_id) with the
    feature columns. Inputs are rounded to 9 places so last-digit noise of the
    rolling sums cannot split a tie; ranks order by score rounded to 12
    places, then entity_id.
    """
    # Only these columns go through the shuffles below; each ranked value joins them for its own shuffle.
    df = rows.select(*[c for c in RANKED_COLUMNS if c not in ("score", "rank")], "edr_raw")
    metrics = (
        (params.w_level, F.round(F.coalesce("edr_7d_mean", "edr_raw"), 9)),
        (params.w_momentum, F.round(F.coalesce(F.col("edr_mom"), F.lit(0.0)), 9)),
        (params.w_risk, F.round(F.coalesce(F.col("edr_14d_vol"), F.lit(0.0)), 9)),
    )
    # The three percentiles are one ranking over a stacked table grouped by
    # (date, metric): one global sort instead of three.
    stacked = df.select("rebalance_date", "entity_id", F.inline(F.array(*[
        F.struct(F.lit(k).alias("_metric"), value.alias("_value")) for k, (_, value) in enumerate(metrics)])))
    table = checkpointed(percent_rank_table(stacked, ["rebalance_date", "_metric"], "_value", "entity_id", "_p"))
    for k, (weight, value) in enumerate(metrics):
        one = table.where(F.col("_metric") == k).drop("_metric")
        df = join_percentiles(df.withColumn("_value", value).drop("edr_raw"), one, ["rebalance_date", "_value"], "_p", "entity_id")
        part = F.lit(weight) * F.col("_p")
        df = df.withColumn("score", F.col("score") + part if k else part).drop("_value", "_p")
    df = df.withColumn("_score12", F.round("score", 12))
    df = ordered_position(df, ["rebalance_date"], [F.col("_score12").desc(), F.col("entity_id").asc()], "rank")
    return df.select(*RANKED_COLUMNS)


def eligible_rows(asof: DataFrame, features: DataFrame, params: RebalanceParams = RebalanceParams()) -> DataFrame:
    """As-of rows joined to their features, kept by coverage (and staleness if set)."""
    return covered_rows(asof.join(features, ["entity_id", "snapshot_date"]), params)


def covered_rows(rows: DataFrame, params: RebalanceParams = RebalanceParams()) -> DataFrame:
    """As-of rows with features, kept by coverage (and staleness if set)."""
    rows = rows.where(F.col("coverage_7d") >= F.lit(params.min_coverage_7d))
    if params.max_staleness_days is not None:
        rows = rows.where(F.datediff("rebalance_date", "snapshot_date") <= F.lit(params.max_staleness_days))
    return rows


def eligible_as_of(features: DataFrame, calendar: DataFrame, params: RebalanceParams = RebalanceParams()) -> DataFrame:
    """The eligible games of each calendar date with the features that a score needs.

    ``features`` has one row per game-day, so each game's last row is picked in the
    windows that made them, without a join back to the panel.
    """
    named = features.where(F.col("entity_id").isNotNull() & F.col("snapshot_date").isNotNull())
    return covered_rows(latest_as_of(named.select("entity_id", "snapshot_date", *SCORED_FEATURES), calendar), params)


def weight_members(members: DataFrame) -> DataFrame:
    """Share of max(edr_7d_mean, 0) among a date's members; equal weights when all are 0.

    Each date has at most N members, so the per-date window is bounded.
    """
    by_date = Window.partitionBy("rebalance_date")
    pos = F.greatest(F.coalesce(F.col("edr_7d_mean"), F.lit(0.0)), F.lit(0.0))
    total = F.sum(pos).over(by_date)
    n = F.count(F.lit(1)).over(by_date)
    weight = F.when(total > 0, pos / total).otherwise(F.lit(1.0) / n)
    return members.withColumn("weight", weight)


def select_top_n(ranked: DataFrame, params: RebalanceParams = RebalanceParams()) -> DataFrame:
    """The top N by rank per date (all rows when fewer), with weights."""
    members = ranked.where(F.col("rank") <= params.n_constituents)
    return weight_members(members).select(
        "rebalance_date", "entity_id", "rank", F.lit(True).alias("in_index"), "weight")


def rebalance_membership(ranked: DataFrame, params: RebalanceParams = RebalanceParams()) -> DataFrame:
    return select_top_n(ranked, params)


def select_buffered(ranked: DataFrame, params: RebalanceParams = RebalanceParams(),
                    checkpoint_every: int = 8) -> DataFrame:
    """Buffered selection: newcomers need ``enter_rank``, members stay to ``exit_rank``.

    Each date depends on the previous date's members, so dates are processed in
    order. Only ranks up to max(N, enter_rank, exit_rank) can ever be selected
    (qualifiers are within the bands; fillers come from the first N ranks), so
    each step joins a bounded slice of the ranked table to the previous
    members. Lineage is cut with ``checkpoint()`` into the session's
    checkpoint folder every few dates.
    """
    cutoff = max(params.n_constituents, params.enter_rank, params.exit_rank)
    candidates = ranked.where(F.col("rank") <= cutoff).select(
        "rebalance_date", "entity_id", "rank", "edr_7d_mean").persist()
    dates = [r[0] for r in candidates.select("rebalance_date").distinct().orderBy("rebalance_date").collect()]
    spark = ranked.sparkSession
    checkpoint_root(spark)
    empty = spark.createDataFrame([], "rebalance_date DATE, entity_id BIGINT, rank INT, edr_7d_mean DOUBLE")
    chosen_all = empty
    prior = None
    by_choice = Window.partitionBy("rebalance_date").orderBy(F.col("_qualifies").desc(), F.col("rank"))
    for k, day in enumerate(dates):
        today = candidates.where(F.col("rebalance_date") == F.lit(day))
        if prior is None:
            chosen = today.where(F.col("rank") <= params.n_constituents)
        else:
            was = prior.select("entity_id", F.lit(True).alias("_was"))
            flagged = today.join(was, "entity_id", "left").withColumn(
                "_qualifies",
                F.when(F.col("_was").isNotNull(), F.col("rank") <= params.exit_rank)
                .otherwise(F.col("rank") <= params.enter_rank))
            chosen = (flagged.withColumn("_pick", F.row_number().over(by_choice))
                      .where(F.col("_pick") <= params.n_constituents)
                      .select("rebalance_date", "entity_id", "rank", "edr_7d_mean"))
        if (k + 1) % checkpoint_every == 0:
            chosen = chosen.checkpoint()
        chosen_all = chosen_all.unionByName(chosen)
        prior = chosen
        if (k + 1) % checkpoint_every == 0:
            chosen_all = chosen_all.checkpoint()
    candidates.unpersist()
    return weight_members(chosen_all).select("rebalance_date", "entity_id", "rank", "weight")
