"""The index engine as jobs over the snapshot panel and the rebalance calendar.

Plan shape: scan and project -> one exchange by game (de-duplication, rolling
features, log returns and the as-of intervals all reuse it) -> ranking spread
by range over each rebalance date -> small per-date tables (membership,
daily returns, levels).
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartdex.operators import levels, rebalance, reports, revenue, rolling, snapshots
from chartdex.params import IndexParams, RebalanceParams, RevenueParams, RollingParams
from chartdex.session import checkpoint_root, scratch_folder
from chartdex.sinks import writers
from chartdex.sources import run_files
from chartdex.sources.tables import read_if_exists, read_table

MEMBERSHIP_SCHEMA = "entity_id BIGINT, rank INT, in_index BOOLEAN, weight DOUBLE, rebalance_date DATE"

# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what some of the jobs below return; the tests compare the jobs with them.

# One row per game-day: the newest landed version (equal landed_at means an exact copy).
_NEWEST_ROWS = """
select * exclude (rn)
from (select *, row_number() over (partition by snapshot_date, entity_id order by landed_at desc) as rn
      from game_days)
where rn = 1
"""

#: The newest landed version of each game-day, every column copied.
DEDUPE_SNAPSHOTS_SQL = f"""
select snapshot_date, entity_id, name, developer, age_days, players, visits, favorites, likes, dislikes,
       paid_access, paid_access_price, pass_count, avg_pass_price, game_passes, dev_products, landed_at
from ({_NEWEST_ROWS})
"""

#: Every row of the newest snapshot day, repeats included.
LATEST_SNAPSHOT_SQL = """
select snapshot_date, entity_id, name, developer, players, landed_at
from game_days
where snapshot_date = (select max(snapshot_date) from game_days)
"""

#: Capped engagement per de-duplicated game-day: 25 * (favorites + likes) / visits in [0, 1.5].
ENGAGEMENT_SCORE_SQL = f"""
select snapshot_date, entity_id,
       case when coalesce(visits, 0) = 0 then 0.0
            else least(1.5, greatest(0.0, 50.0 * 0.5 * (coalesce(favorites, 0)::double / visits
                                                          + coalesce(likes, 0)::double / visits)))
       end as engagement_score
from ({_NEWEST_ROWS})
"""

#: Each game's last snapshot date on or before each requested rebalance date.
LATEST_AS_OF_SQL = """
select c.rebalance_date, g.entity_id, max(g.snapshot_date) as snapshot_date
from (select distinct rebalance_date from rebalance_days where rebalance_date is not null) c
join (select distinct entity_id, snapshot_date from game_days) g on g.snapshot_date <= c.rebalance_date
group by c.rebalance_date, g.entity_id
"""

# Rebalance dates that produce members: requested dates with any snapshot on
# or before them (with no coverage floor every as-of game is eligible).
_MEMBER_DATES = """
select distinct rebalance_date from rebalance_days
where rebalance_date >= (select min(snapshot_date) from game_days)
"""

#: The rebalance in force on each snapshot date; dates before the first borrow it.
EFFECTIVE_REBALANCE_SQL = f"""
with r as ({_MEMBER_DATES}), s as (select distinct snapshot_date from game_days)
select s.snapshot_date,
       coalesce(max(r.rebalance_date), (select min(rebalance_date) from r)) as rebalance_date
from s left join r on r.rebalance_date <= s.snapshot_date
group by s.snapshot_date
"""

#: Published rebalance dates numbered from the newest.
AVAILABLE_DATES_SQL = f"""
select rebalance_date, cast(row_number() over (order by rebalance_date desc) as integer) as position
from ({_MEMBER_DATES})
"""

#: The newest day's games cleaned for the spreadsheet, numbered by players, visits, then id.
AUDIENCE_LEADERBOARD_SQL = f"""
select cast(row_number() over (order by players desc, visits desc, entity_id asc nulls first) as integer)
         as position,
       entity_id, name, developer, age_days, players, visits,
       paid_access, paid_access_price, pass_count, avg_pass_price
from (select entity_id, coalesce(name, '') as name, developer, age_days,
             coalesce(players, 0) as players, coalesce(visits, 0) as visits,
             paid_access, paid_access_price, pass_count, avg_pass_price
      from ({_NEWEST_ROWS})
      where snapshot_date = (select max(snapshot_date) from game_days))
"""

# De-duplicated rows with their offer count, exact median and relative
# dispersion of the finite listed prices, and the capped engagement score.
_PROFILED_ROWS = f"""
select *,
       cast(coalesce(len(game_passes), 0) + coalesce(len(dev_products), 0) as double) as monetization_count,
       coalesce(list_aggregate(prices, 'median'), 0.0) as median_price,
       case when len(prices) = 0 or list_aggregate(prices, 'avg') <= 0 then 0.0
            else list_aggregate(prices, 'stddev_pop') / list_aggregate(prices, 'avg') end as price_dispersion,
       case when coalesce(visits, 0) = 0 then 0.0
            else least(1.5, greatest(0.0, 25.0 * (coalesce(favorites, 0)::double / visits
                                                  + coalesce(likes, 0)::double / visits)))
       end as engagement_score
from (select *,
             list_filter(list_transform(list_concat(coalesce(game_passes, []), coalesce(dev_products, [])),
                                        lambda o: try_cast(trim(o.price) as double)),
                         lambda v: v is not null and isfinite(v)) as prices
      from ({_NEWEST_ROWS}))
"""

#: Offer count, median price and price dispersion per de-duplicated game-day.
MONETIZATION_PROFILE_SQL = f"""
select snapshot_date, entity_id, monetization_count, median_price, price_dispersion
from ({_PROFILED_ROWS})
"""

# Profiled rows with every step of the revenue estimate.
_REVENUE_ROWS = f"""
select *, greatest(0.0, spend_revenue + premium_revenue) as edr_raw
from (select *, dau_est * pcr * aspu as spend_revenue, 0.02 * dau_est * engagement_score as premium_revenue
      from (select *, greatest(0.0, 20 * avg_ccu) as dau_est,
                   least(0.05, greatest(0.001, 0.01 * ln(1 + monetization_count))) as pcr,
                   greatest(0.0, median_price * (1 + price_dispersion)) as aspu
            from (select *, coalesce(players, 0)::double as avg_ccu from ({_PROFILED_ROWS}))))
"""

#: Estimated daily revenue per de-duplicated game-day, with its intermediate terms.
ESTIMATED_DAILY_REVENUE_SQL = f"""
select snapshot_date, entity_id, avg_ccu, monetization_count, median_price, price_dispersion,
       engagement_score, dau_est, pcr, aspu, spend_revenue, premium_revenue, edr_raw
from ({_REVENUE_ROWS})
"""

#: Log return of revenue + 1 against each game's previous observation; 0 on its first row.
LOG_RETURNS_SQL = f"""
select entity_id, snapshot_date, edr_raw,
       case when prev is null or edr_raw + 1 <= 0 or prev + 1 <= 0 then 0.0
            else ln((edr_raw + 1) / (prev + 1)) end as log_ret
from (select *, lag(edr_raw) over (partition by entity_id order by snapshot_date) as prev
      from ({_REVENUE_ROWS}))
"""

#: Each developer's revenue per day and its share of the day's total.
DEVELOPER_REVENUE_SHARE_SQL = f"""
select snapshot_date, developer, count(*) as games, sum(edr_raw) as edr_total,
       case when any_value(day_total) = 0 then 0.0 else sum(edr_raw) / any_value(day_total) end as share
from (select *, sum(edr_raw) over (partition by snapshot_date) as day_total from ({_REVENUE_ROWS}))
group by snapshot_date, developer
"""


class IndexRun:
    """Lazily built DataFrames of one index run; nothing executes until an action."""

    def __init__(self, spark: SparkSession, root: str, *,
                 revenue_params: RevenueParams = RevenueParams(),
                 rolling_params: RollingParams = RollingParams(),
                 rebalance_params: RebalanceParams = RebalanceParams(),
                 index_params: IndexParams = IndexParams(),
                 calendar: DataFrame | None = None,
                 priced: DataFrame | None = None,
                 features: DataFrame | None = None,
                 ranked: DataFrame | None = None,
                 membership: DataFrame | None = None,
                 materialize: bool = True):
        self.spark = spark
        self.root = root
        self.revenue_params = revenue_params
        self.rolling_params = rolling_params
        self.rebalance_params = rebalance_params
        self.index_params = index_params
        self._calendar = calendar
        self._priced = priced
        self.materialize = materialize
        # Stored results stand in for the ones that the run would compute.
        if features is not None:
            self.features = features
        if ranked is not None:
            self.ranked = ranked
        if membership is not None:
            self.membership = membership

    def _cut(self, df: DataFrame) -> DataFrame:
        """Write a reused intermediate to the checkpoint folder and read it back.

        Features and scores feed several consumers; checkpointing computes them
        once, keeps plans small and lets a lost executor resume from the
        written data instead of recomputing the windows.
        """
        if not self.materialize:
            return df
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    def over(self, history: DataFrame) -> IndexRun:
        """The same panel under a stored membership history."""
        return IndexRun(self.spark, self.root, revenue_params=self.revenue_params, index_params=self.index_params,
                        priced=self._priced, membership=history)

    def on(self, calendar: DataFrame) -> IndexRun:
        """The run for some of its rebalance dates, with the ranks that it has found."""
        ranked = self.ranked.join(F.broadcast(calendar), "rebalance_date", "left_semi")
        return IndexRun(self.spark, self.root, revenue_params=self.revenue_params, rebalance_params=self.rebalance_params,
                        index_params=self.index_params, calendar=calendar, priced=self._priced, ranked=ranked)

    @cached_property
    def panel(self) -> DataFrame:
        """Landed game-days, or the stored priced snapshots where the run was given them."""
        if self._priced is not None:
            return self._priced
        return read_table(self.spark, self.root, "game_days")

    @cached_property
    def snapshots(self) -> DataFrame:
        return snapshots.dedupe_snapshots(snapshots.cluster_by_entity(self.panel))

    @cached_property
    def revenue(self) -> DataFrame:
        """De-duplicated snapshot rows with every revenue column."""
        if self._priced is not None:
            return self._priced
        return revenue.with_estimated_revenue(self.snapshots, self.revenue_params)

    def _estimates(self, panel: DataFrame) -> DataFrame:
        """Audience and revenue per game-day of ``panel``, dealt by game."""
        if self._priced is not None:
            return panel
        landed = revenue.landed_estimates(panel, self.revenue_params)
        return snapshots.dedupe_snapshots(snapshots.cluster_by_entity(landed), revenue.ESTIMATES)

    @cached_property
    def features(self) -> DataFrame:
        return self._cut(self._rolled())

    def _rolled(self) -> DataFrame:
        return rolling.rolling_features(self._estimates(self.panel), self.rolling_params)

    @cached_property
    def returns(self) -> DataFrame:
        return rolling.log_returns(self._estimates(self.panel), self.index_params)

    def returns_of(self, members: DataFrame) -> DataFrame:
        """Log returns of the games that were members at any time, at most N per rebalance; only these need their whole history."""
        games = F.broadcast(members.select("entity_id").distinct())
        return rolling.log_returns(self._estimates(self.panel.join(games, "entity_id", "left_semi")), self.index_params)

    @cached_property
    def calendar(self) -> DataFrame:
        if self._calendar is not None:
            return self._calendar
        return rebalance.rebalance_calendar(read_table(self.spark, self.root, "rebalance_days"))

    @cached_property
    def asof(self) -> DataFrame:
        keys = snapshots.cluster_by_entity(self.panel.select("entity_id", "snapshot_date")).distinct()
        return rebalance.latest_as_of(keys, self.calendar)

    @cached_property
    def ranked(self) -> DataFrame:
        """Scores and ranks per rebalance date; of features not at hand, only the as-of rows are written."""
        features = self.features if "features" in self.__dict__ else self._rolled()
        rows = self._cut(rebalance.eligible_as_of(features, self.calendar, self.rebalance_params))
        return self._cut(rebalance.score_universe(rows, self.rebalance_params))

    @cached_property
    def membership(self) -> DataFrame:
        return rebalance.rebalance_membership(self.ranked, self.rebalance_params)

    def effective(self, strict: bool = False) -> DataFrame:
        return levels.effective_rebalance(
            self.panel.select("snapshot_date"), self.membership.select("rebalance_date"), strict)

    def member_returns(self, strict: bool = False) -> DataFrame:
        return levels.member_returns(self.returns_of(self.membership), self.effective(strict), self.membership)

    def daily_returns(self, strict: bool = False) -> DataFrame:
        return levels.daily_index_return(self.member_returns(strict))

    def levels(self, strict: bool = False) -> DataFrame:
        if self.membership.isEmpty():
            raise ValueError("the membership history is empty; no index level can be chained")
        return levels.index_level(self.daily_returns(strict), self.index_params)

    @cached_property
    def member_snapshots(self) -> DataFrame:
        """The as-of snapshot rows of index members with every revenue column; other rows are left out before the shuffle."""
        members = F.broadcast(self.membership.select("rebalance_date", "entity_id"))  # at most N per rebalance
        as_of = self.ranked.join(members, ["rebalance_date", "entity_id"], "left_semi").select("entity_id", "snapshot_date").distinct()
        rows = self.panel.join(F.broadcast(as_of), ["entity_id", "snapshot_date"], "left_semi")
        if self._priced is not None:
            return rows
        return revenue.with_estimated_revenue(snapshots.dedupe_snapshots(rows), self.revenue_params)

    @cached_property
    def asof_snapshot(self) -> DataFrame:
        """The as-of snapshot row (with revenue columns) of each ranked game."""
        return self.asof.join(self.revenue, ["entity_id", "snapshot_date"])


# ---- jobs, one per query -------------------------------------------------

def dedupe_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One row per game per day: the most recently landed version."""
    return IndexRun(spark, root).snapshots


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All landed rows of the newest snapshot day."""
    return snapshots.latest_snapshot(read_table(spark, root, "game_days"))


def audience_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Latest day's games ordered by players, then visits."""
    panel = read_table(spark, root, "game_days")
    day = panel.where(F.col("snapshot_date") == snapshots.latest_date(panel))
    return snapshots.audience_leaderboard(snapshots.dedupe_snapshots(day))


def monetization_profile(spark: SparkSession, root: str) -> DataFrame:
    """Offer count, median price and price dispersion per snapshot row."""
    return revenue.monetization_profile(IndexRun(spark, root).snapshots)


def engagement_score(spark: SparkSession, root: str) -> DataFrame:
    """Capped engagement score per snapshot row."""
    return revenue.engagement_score(IndexRun(spark, root).snapshots)


def _stored_by_day(df: DataFrame, path: str) -> DataFrame:
    """Write a table with one folder per snapshot date and read it back."""
    writers.write_table(df, path, partition_by=["snapshot_date"])
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def estimated_daily_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Estimated daily revenue per game per day, stored by snapshot date under ``out``."""
    rows = revenue.estimated_daily_revenue(IndexRun(spark, root).snapshots)
    return _stored_by_day(rows, out or scratch_folder(spark, "daily-revenue"))


def edr_with_offer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Revenue estimate that reads cached offer statistics as count and price."""
    return revenue.edr_with_offer_stats(IndexRun(spark, root).snapshots)


def developer_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each developer's revenue and share of the day's total."""
    return revenue.developer_revenue_share(IndexRun(spark, root).revenue)


def rolling_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-game rolling coverage, means, EMAs, momentum and volatility, stored by snapshot date under ``out``."""
    return _stored_by_day(IndexRun(spark, root, materialize=False).features, out or scratch_folder(spark, "rolling-features"))


def log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per-game log return of revenue against the previous observation."""
    return IndexRun(spark, root).returns


def latest_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each game's last snapshot on or before each rebalance date."""
    return IndexRun(spark, root).asof


def ranked_universe(spark: SparkSession, root: str) -> DataFrame:
    """Scored and ranked eligible games per rebalance date."""
    return IndexRun(spark, root).ranked


def eligible_recent_universe(spark: SparkSession, root: str, max_staleness_days: int = 7) -> DataFrame:
    """Ranked universe without games whose latest snapshot is too old."""
    run = IndexRun(spark, root, rebalance_params=RebalanceParams(max_staleness_days=max_staleness_days))
    return run.ranked.select("rebalance_date", "entity_id", "snapshot_date", "score", "rank")


def rebalance_membership(spark: SparkSession, root: str) -> DataFrame:
    """Top-100 members and weights per rebalance date."""
    return IndexRun(spark, root).membership


def select_buffered(spark: SparkSession, root: str) -> DataFrame:
    """Members under the entry/exit rank buffer across the calendar."""
    run = IndexRun(spark, root)
    return rebalance.select_buffered(run.ranked, run.rebalance_params)


def effective_rebalance(spark: SparkSession, root: str) -> DataFrame:
    """The rebalance whose weights apply to each snapshot date."""
    return IndexRun(spark, root).effective()


def member_returns(spark: SparkSession, root: str) -> DataFrame:
    """Weighted member log returns per snapshot date."""
    return IndexRun(spark, root).member_returns()


def daily_index_return(spark: SparkSession, root: str) -> DataFrame:
    """Daily index log return, simple return and coverage."""
    return IndexRun(spark, root).daily_returns()


def index_level(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The index level series chained from 1000, also written as CSV and JSON under ``out``."""
    return _published(IndexRun(spark, root).levels(), out or scratch_folder(spark, "index-level"))


def index_level_strict(spark: SparkSession, root: str) -> DataFrame:
    """Index level using only weights decided strictly before each day."""
    return IndexRun(spark, root).levels(strict=True)


def daily_rebalance_level(spark: SparkSession, root: str) -> DataFrame:
    """Index level when every collected snapshot day is a rebalance date."""
    base = IndexRun(spark, root)
    calendar = base.panel.select(F.col("snapshot_date").alias("rebalance_date")).distinct()
    return IndexRun(spark, root, calendar=calendar).levels()


def _published(df: DataFrame, out: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write one result in every format and read the Parquet copy back."""
    written = writers.write_multi_format(df, out, writers.SUPPORTED_FORMATS, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(written["parquet"]).select(*df.columns)


# ---- reports -------------------------------------------------------------

def _constituents(run: IndexRun) -> DataFrame:
    return reports.constituent_table(run.membership, run.ranked, run.member_snapshots)


def constituent_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Members with weights, scores, features and snapshot fields, also written as CSV and JSON per rebalance date."""
    return _published(_constituents(IndexRun(spark, root)), out or scratch_folder(spark, "constituents"), ["rebalance_date"])


def concentration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Member count and top-5 / top-10 weight per rebalance."""
    return reports.concentration_summary(IndexRun(spark, root).membership)


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value counts of key constituent columns per rebalance."""
    return reports.data_quality_summary(_constituents(IndexRun(spark, root)))


def index_headline(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard statistics of the level series."""
    return reports.index_headline(IndexRun(spark, root).levels())


def available_dates(spark: SparkSession, root: str) -> DataFrame:
    """Published rebalance dates, newest first."""
    return reports.available_dates(IndexRun(spark, root).membership)


def top_constituents(spark: SparkSession, root: str) -> DataFrame:
    """Constituents in pages of ten by rank."""
    return reports.top_constituents(_constituents(IndexRun(spark, root)))


def index_entrants(spark: SparkSession, root: str) -> DataFrame:
    """Games that joined at each rebalance, first 25 by rank."""
    return reports.index_entrants(IndexRun(spark, root).membership)


def index_exits(spark: SparkSession, root: str) -> DataFrame:
    """Games that left at each rebalance, first 25 by prior rank."""
    return reports.index_exits(IndexRun(spark, root).membership)


def display_columns(spark: SparkSession, root: str) -> DataFrame:
    """Report-ready text for weights, revenue means and momentum."""
    return reports.display_columns(_constituents(IndexRun(spark, root)))


def published_on_date(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Constituents of one requested date, or of the newest date."""
    run = IndexRun(spark, root)
    return reports.published_on_date(_constituents(run), run.membership, day)


def weekly_report(spark: SparkSession, root: str) -> DataFrame:
    """Per rebalance: concentration, top ten, entrants, exits and missing counts."""
    run = IndexRun(spark, root)
    return reports.weekly_report(run.membership, _constituents(run))


def membership_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored membership history; empty before the first run."""
    return read_if_exists(spark, store, MEMBERSHIP_SCHEMA).select(*rebalance.MEMBERSHIP_COLUMNS)


def update_membership_history(run: IndexRun, store: str) -> DataFrame:
    """Write the calendar's memberships into the history at ``store``.

    Partitions are replaced per rebalance date, so a rerun date replaces its
    members instead of adding to them, and other dates are untouched.
    """
    dates = [r[0] for r in run.calendar.select("rebalance_date").distinct().collect()]
    writers.replace_partitions(run.membership, store, ["rebalance_date"], replaced=dates)
    return membership_store(run.spark, store)


def membership_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored membership history after this calendar's run."""
    store = store or scratch_folder(spark, "membership")
    return update_membership_history(IndexRun(spark, root), store)


def store_run(run: IndexRun, out: str) -> DataFrame:
    """Store everything that a run over priced snapshots yields under ``out`` and return the level series.

    Features, constituents and reports have one folder per date. Constituents
    and the level series are published as CSV, JSON Lines and Parquet.
    """
    writers.write_table(run.features, os.path.join(out, "features"), partition_by=["snapshot_date"])
    update_membership_history(run, os.path.join(out, "membership"))
    constituents = _published(_constituents(run), os.path.join(out, "constituents"), ["rebalance_date"])
    report = reports.weekly_report(run.membership, constituents)
    writers.write_table(report, os.path.join(out, "reports"), partition_by=["rebalance_date"])
    return _published(run.levels(), os.path.join(out, "index_level"))


def index_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The daily index run: snapshots and features stored per date, membership
    history updated, constituents, level series and report tables exported.

    The landed panel is de-duplicated and priced once; all later steps read
    the stored snapshots. Returns the level series; ``out`` (default: a fresh
    folder under the checkpoint root) receives every stored table.
    """
    out = out or scratch_folder(spark, "index-run")
    priced = revenue.priced_snapshots(read_table(spark, root, "game_days"))
    return store_run(IndexRun(spark, root, priced=_stored_by_day(priced, os.path.join(out, "snapshots"))), out)


def run_files_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The index run over the raw run files instead of the landed panel.

    Each game's last record of a day is its snapshot, so the order in which
    files landed does not matter. Undated and invalid files go to ``rejects``
    under ``out`` and do not stop the run; a run without any member is an error.
    """
    out = out or scratch_folder(spark, "run-files-index")
    files = run_files.spread_files(read_table(spark, root, "run_files"))
    writers.write_table(run_files.run_file_rejects(files), os.path.join(out, "rejects"))
    records = run_files.last_records(run_files.record_revenue_inputs(run_files.run_records(files)))
    priced = _stored_by_day(revenue.revenue_from_inputs(records).drop("prices"), os.path.join(out, "snapshots"))
    return store_run(IndexRun(spark, root, priced=priced), out)
