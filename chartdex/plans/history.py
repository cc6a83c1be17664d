"""Jobs that compare what was known when: attribute history, restated rebalances, reconciled collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartdex.operators import audit, history, rebalance
from chartdex.plans.collection import Collection
from chartdex.plans.index import DEDUPE_SNAPSHOTS_SQL, IndexRun
from chartdex.session import checkpointed
from chartdex.sources.tables import read_table

#: Versions of each game's attributes: unknown values carried forward, then runs of equal values with their dates.
GAME_HISTORY_SQL = f"""
with known as (
  select entity_id, snapshot_date, name,
         last_value(developer ignore nulls) over w as developer,
         last_value(paid_access ignore nulls) over w as paid_access,
         last_value(paid_access_price ignore nulls) over w as paid_access_price
  from ({DEDUPE_SNAPSHOTS_SQL})
  window w as (partition by entity_id order by snapshot_date rows unbounded preceding)),
marked as (
  select *, row(name, developer, paid_access, paid_access_price) is distinct from
            lag(row(name, developer, paid_access, paid_access_price)) over (partition by entity_id order by snapshot_date) as starts
  from known),
numbered as (
  select *, sum(starts::int) over (partition by entity_id order by snapshot_date rows unbounded preceding) as version from marked),
runs as (
  select entity_id, version, min(snapshot_date) as valid_from, any_value(name) as name, any_value(developer) as developer,
         any_value(paid_access) as paid_access, any_value(paid_access_price) as paid_access_price, count(*) as snapshots
  from numbered group by entity_id, version)
select entity_id, valid_from, cast(following - interval 1 day as date) as valid_to, following is null as is_current,
       name, developer, paid_access, paid_access_price, snapshots
from (select *, lead(valid_from) over (partition by entity_id order by version) as following from runs)
"""

#: Audit of each calendar day; a game is missing between its first and last snapshot on days without one.
SNAPSHOT_AUDIT_SQL = f"""
with days as (select cast(unnest(generate_series(min(snapshot_date), max(snapshot_date), interval 1 day)) as date) as snapshot_date from game_days),
landed as (
  select snapshot_date, count(*) as landed_rows, count(distinct entity_id) as games, count(distinct (entity_id, landed_at)) as versions
  from game_days group by snapshot_date),
late as (
  select snapshot_date, count(*) as late_games
  from (select snapshot_date, entity_id, min(landed_at) as first from game_days group by snapshot_date, entity_id)
  where cast(first as date) > snapshot_date group by snapshot_date),
spans as (select entity_id, min(snapshot_date) as first, max(snapshot_date) as last from game_days group by entity_id),
missing as (
  select d.snapshot_date, count(*) as missing_games
  from days d join spans s on s.first < d.snapshot_date and d.snapshot_date < s.last
  where not exists (select 1 from game_days g where g.entity_id = s.entity_id and g.snapshot_date = d.snapshot_date)
  group by d.snapshot_date),
odd as (
  select snapshot_date, count(*) filter (players is null) as no_audience, count(*) filter (visits < before) as falling_visits
  from (select *, lag(visits) over (partition by entity_id order by snapshot_date) as before from ({DEDUPE_SNAPSHOTS_SQL}))
  group by snapshot_date)
select snapshot_date, coalesce(landed_rows, 0) as landed_rows, coalesce(games, 0) as games, coalesce(versions - games, 0) as corrections,
       coalesce(landed_rows - versions, 0) as repeats, coalesce(late_games, 0) as late_games, coalesce(missing_games, 0) as missing_games,
       coalesce(no_audience, 0) as no_audience, coalesce(falling_visits, 0) as falling_visits
from days left join landed using (snapshot_date) left join late using (snapshot_date)
     left join missing using (snapshot_date) left join odd using (snapshot_date)
"""


def snapshot_audit(spark: SparkSession, root: str) -> DataFrame:
    """Skipped days, missing games, late, repeated and corrected rows, and impossible values of the landed panel."""
    return audit.audit_days(read_table(spark, root, "game_days"))


def game_history(spark: SparkSession, root: str) -> DataFrame:
    """Each game's title, developer and entry price with the dates they held."""
    return history.attribute_versions(IndexRun(spark, root).snapshots)


def rebalance_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each requested rebalance as it was decided, beside the same one after late and corrected rows."""
    run = IndexRun(spark, root)
    requests = checkpointed(history.numbered_requests(read_table(spark, root, "rebalance_days")))
    ranked = checkpointed(history.known_universe(run.panel, requests, run.asof, run.features, run.rebalance_params))
    return history.restatement(rebalance.select_top_n(ranked, run.rebalance_params), run.membership, requests)


def collection_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each collected day against the stored panel: games missing on either side, and differing titles and developers."""
    run = Collection(spark, root)
    collected = run.pruned.drop("sort_id").dropDuplicates(["snapshot_date", "entity_id"])  # equal rows on each chart
    return history.reconcile_days(collected, IndexRun(spark, root).snapshots, run.responses.select("snapshot_date").distinct())
