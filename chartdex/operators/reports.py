"""Report tables over memberships, scores and the index level.

Per-rebalance tables are small (at most N members per date), so windows
partitioned by rebalance date here are bounded by the index size.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


CONSTITUENT_COLUMNS = [
    "rebalance_date", "rank", "entity_id", "name", "developer", "weight", "score", "edr_7d_mean",
    "edr_mom", "edr_14d_vol", "coverage_7d", "avg_ccu", "visits", "favorites", "likes",
    "monetization_count", "median_price", "price_dispersion", "engagement_score", "edr_raw",
]
QUALITY_COLUMNS = ["monetization_count", "edr_7d_mean", "score"]


def constituent_table(membership: DataFrame, ranked: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Members with weights, scores, features and the fields of their as-of snapshot.

    ``snapshot_rows`` holds the revenue-enriched snapshot rows keyed by
    (entity_id, snapshot_date); the as-of date comes from ``ranked``, which is
    cut to the members, at most N per rebalance, before it is shuffled.
    """
    m = membership.select("rebalance_date", "entity_id", "rank", "weight")
    member = F.broadcast(m.select("rebalance_date", "entity_id"))
    r = ranked.select("rebalance_date", "entity_id", "snapshot_date", "score", "edr_7d_mean", "edr_mom",
                      "edr_14d_vol", "coverage_7d").join(member, ["rebalance_date", "entity_id"], "left_semi")
    s = snapshot_rows.select("entity_id", "snapshot_date", "name", "developer", "avg_ccu", "visits",
                             "favorites", "likes", "monetization_count", "median_price",
                             "price_dispersion", "engagement_score", "edr_raw")
    return m.join(r, ["rebalance_date", "entity_id"], "left").join(
        s, ["entity_id", "snapshot_date"], "left").select(*CONSTITUENT_COLUMNS)


def _by_rank() -> Window:
    return Window.partitionBy("rebalance_date").orderBy("rank", "entity_id")


def concentration_summary(membership: DataFrame) -> DataFrame:
    """Member count and total weight of the first 5 and 10 members by rank."""
    pos = membership.withColumn("_pos", F.row_number().over(_by_rank()))
    return pos.groupBy("rebalance_date").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.coalesce(F.sum(F.when(F.col("_pos") <= 5, F.col("weight"))), F.lit(0.0)).alias("top5_weight"),
        F.coalesce(F.sum(F.when(F.col("_pos") <= 10, F.col("weight"))), F.lit(0.0)).alias("top10_weight"),
    )


def data_quality_summary(constituents: DataFrame, columns: list[str] = QUALITY_COLUMNS) -> DataFrame:
    """Per rebalance and column: rows whose value is null or NaN, and the row count.

    A column absent from the input counts as missing on every row.
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    for c in columns:
        if c in constituents.columns:
            v = F.col(c).cast("double")
            aggs.append(F.count_if(v.isNull() | F.isnan(v)).alias("m_" + c))
        else:
            aggs.append(F.count(F.lit(1)).alias("m_" + c))
    per_date = constituents.groupBy("rebalance_date").agg(*aggs)
    pairs = ", ".join(f"'{c}', m_{c}" for c in columns)
    return per_date.selectExpr(
        "rebalance_date", f"stack({len(columns)}, {pairs}) as (column_name, missing)", "total"
    ).select("rebalance_date", "column_name", F.col("missing").cast("bigint"), F.col("total").cast("bigint"))


def index_headline(levels: DataFrame) -> DataFrame:
    """One row of dashboard statistics over the level series (one row per day)."""
    by_date = Window.orderBy("date")
    lv = levels.withColumn("_prev", F.lag("index_level").over(by_date))
    last = F.max_by(F.struct("index_level", "_prev", "coverage", "daily_return"), "date")
    row = lv.agg(
        F.min("index_level").alias("min_level"), F.max("index_level").alias("max_level"),
        last.alias("_last"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("points"))
    prev = F.coalesce(F.col("_last._prev"), F.lit(0.0))
    change = F.col("_last.index_level") - prev
    return row.select(
        "min_level", "max_level", (F.col("max_level") - F.col("min_level")).alias("level_range"),
        F.col("_last.index_level").alias("last_level"), prev.alias("previous_level"),
        change.alias("change"),
        F.when(prev == 0, F.lit(0.0)).otherwise(change / prev * 100.0).alias("change_pct"),
        F.col("_last.coverage").alias("last_coverage"),
        F.col("_last.daily_return").alias("last_daily_return"),
        "first_date", "last_date", "points")


def available_dates(membership: DataFrame) -> DataFrame:
    """Published rebalance dates, newest first (a table bounded by the calendar)."""
    dates = membership.select("rebalance_date").distinct()
    return dates.withColumn("position", F.row_number().over(Window.orderBy(F.col("rebalance_date").desc())))


def top_constituents(constituents: DataFrame, page_size: int = 10) -> DataFrame:
    """Constituents numbered by rank per date, in pages of ``page_size``."""
    pos = constituents.withColumn("position", F.row_number().over(_by_rank()))
    return pos.select(
        "rebalance_date", "entity_id", "position",
        F.ceil(F.col("position") / F.lit(page_size)).cast("int").alias("page"),
        "name", "weight", "edr_7d_mean", "edr_mom")


def _prior_dates(membership: DataFrame) -> DataFrame:
    dates = membership.select("rebalance_date").distinct()
    return dates.withColumn("prior_date", F.lag("rebalance_date").over(Window.orderBy("rebalance_date")))


def index_entrants(membership: DataFrame, limit: int | None = 25) -> DataFrame:
    """Members of each rebalance that were not members at the previous one, first by rank; ``limit`` None keeps all."""
    cur = membership.join(_prior_dates(membership).where(F.col("prior_date").isNotNull()), "rebalance_date")
    prev = membership.select(F.col("rebalance_date").alias("prior_date"), "entity_id")
    new = cur.join(prev, ["prior_date", "entity_id"], "left_anti")
    ranked = new.withColumn("_pos", F.row_number().over(_by_rank()))
    kept = ranked if limit is None else ranked.where(F.col("_pos") <= limit)
    return kept.select("rebalance_date", "entity_id", "rank", "weight")


def index_exits(membership: DataFrame, limit: int | None = 25) -> DataFrame:
    """Members of the previous rebalance missing from each rebalance, first by prior rank; ``limit`` None keeps all."""
    pairs = _prior_dates(membership).where(F.col("prior_date").isNotNull())
    prev = membership.select(F.col("rebalance_date").alias("prior_date"), "entity_id",
                             F.col("rank").alias("prior_rank"), F.col("weight").alias("prior_weight"))
    left_rows = pairs.join(prev, "prior_date")
    cur = membership.select("rebalance_date", "entity_id")
    gone = left_rows.join(cur, ["rebalance_date", "entity_id"], "left_anti")
    w = Window.partitionBy("rebalance_date").orderBy("prior_rank", "entity_id")
    ranked = gone.withColumn("_pos", F.row_number().over(w))
    return (ranked if limit is None else ranked.where(F.col("_pos") <= limit)).select(
        "rebalance_date", "entity_id", "prior_date", "prior_rank", "prior_weight")


def number_text(v: Column, places: int) -> Column:
    """Report text of a number: M above a million, K above a thousand, halves rounded up."""
    v = F.coalesce(v.cast("double"), F.lit(0.0))
    fmt = f"%.{places}f"
    return (F.when(F.abs(v) >= 1_000_000, F.concat(F.format_string(fmt, F.round(v / 1_000_000, places)), F.lit("M")))
            .when(F.abs(v) >= 1_000, F.concat(F.format_string(fmt, F.round(v / 1_000, places)), F.lit("K")))
            .otherwise(F.format_string(fmt, F.round(v, places))))


def percent_text(v: Column, places: int = 2) -> Column:
    v = F.coalesce(v.cast("double"), F.lit(0.0))
    return F.concat(F.format_string(f"%.{places}f", F.round(v * 100.0, places)), F.lit("%"))


def display_columns(constituents: DataFrame) -> DataFrame:
    """Report-ready text for weights, revenue means and momentum."""
    return constituents.select(
        "rebalance_date", "entity_id",
        percent_text(F.col("weight")).alias("weight_text"),
        number_text(F.col("edr_7d_mean"), 2).alias("edr_7d_mean_text"),
        number_text(F.col("edr_raw"), 2).alias("edr_raw_text"),
        number_text(F.col("edr_mom"), 3).alias("edr_mom_text"),
        number_text(F.col("edr_14d_vol"), 3).alias("edr_14d_vol_text"))


_DATE_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_publication_date(text: str | None) -> dt.date | None:
    """Validate a requested YYYY-MM-DD date; None means the latest publication."""
    if text is None:
        return None
    if not isinstance(text, str) or not _DATE_TEXT.match(text):
        raise ValueError(f"not a YYYY-MM-DD date: {text!r}")
    return dt.datetime.strptime(text, "%Y-%m-%d").date()


def published_on_date(constituents: DataFrame, membership: DataFrame, day: str | None = None) -> DataFrame:
    """Constituents published for one date, or for the newest published date."""
    wanted = parse_publication_date(day)
    target = F.lit(wanted) if wanted is not None else membership.select(F.max("rebalance_date")).scalar()
    return constituents.where(F.col("rebalance_date") == target).select(
        "rebalance_date", "rank", "entity_id", "name", "developer", "weight", "score", "edr_7d_mean", "edr_mom")


def weekly_report(membership: DataFrame, constituents: DataFrame, top_n: int = 10) -> DataFrame:
    """One row per rebalance: concentration, top ten, every entrant and exit, and missing counts.

    The nested lists are bounded by the number of members of an index.
    """
    conc = concentration_summary(membership)
    top = top_constituents(constituents, top_n).where(F.col("page") == 1).groupBy("rebalance_date").agg(
        F.sort_array(F.collect_list(F.struct("position", "entity_id", "name", "weight", "edr_7d_mean", "edr_mom")))
        .alias("top_ten"))
    ent = index_entrants(membership, None).groupBy("rebalance_date").agg(
        F.sort_array(F.collect_list(F.struct("rank", "entity_id", "weight"))).alias("entrants"))
    ex = index_exits(membership, None).groupBy("rebalance_date").agg(
        F.sort_array(F.collect_list(F.struct("prior_rank", "entity_id", "prior_weight"))).alias("exits"))
    dq = data_quality_summary(constituents).groupBy("rebalance_date").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "missing"))).alias("missing"))
    return (conc.join(top, "rebalance_date", "left").join(ent, "rebalance_date", "left")
            .join(ex, "rebalance_date", "left").join(dq, "rebalance_date", "left"))
