"""The daily collection as jobs over landed responses and the attribute caches.

Plan shape: one scan of ``responses`` projected per kind; chart pages are
parsed once and reused for ids, the continuation chain and the ranking; the
per-game attribute tables are keyed by (snapshot_date, entity_id) and joined
to the ranking without multiplying rows.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartdex.operators import caches, collection
from chartdex.params import FreshnessParams
from chartdex.session import checkpointed, scratch_folder
from chartdex.sinks import writers
from chartdex.sources import responses as R
from chartdex.sources.tables import read_table

#: Default instant of a cache lookup: the collection time of the calendar's last day.
DEFAULT_AS_OF = "2026-01-25 06:00:00"

#: Default number of ranked games kept per chart and day.
DEFAULT_CHART_LIMIT = 1500

#: Per (kind, game) the newest cache row fresh at the default instant (at most
#: 7 days old, none from the future); ties go to the greater count, then price.
FRESH_LOOKUP_SQL = f"""
with c as (
  select 'favorites' as kind, entity_id, fetched_at, favorites_count,
         null::bigint as pass_count, null::bigint as avg_pass_price
  from favorite_cache
  union all
  select 'offers' as kind, entity_id, fetched_at, null::bigint as favorites_count, pass_count, avg_pass_price
  from offer_cache)
select kind, entity_id, fetched_at, favorites_count, pass_count, avg_pass_price
from (select *, row_number() over (partition by kind, entity_id
                                   order by fetched_at desc, coalesce(favorites_count, pass_count) desc nulls last,
                                            avg_pass_price desc nulls last) as rn
      from c
      where fetched_at is not null
        and fetched_at <= timestamptz '{DEFAULT_AS_OF}+00'
        and fetched_at >= timestamptz '{DEFAULT_AS_OF}+00' - interval 7 day)
where rn = 1
"""


def on_days(days: Sequence[dt.date | str]) -> Column:
    """Whether a row belongs to one of these snapshot dates; literal dates prune folders."""
    return F.col("snapshot_date").isin([dt.date.fromisoformat(str(d)) for d in days])


class Collection:
    """Lazily built DataFrames of the daily collection over a tables folder."""

    def __init__(self, spark: SparkSession, root: str, *, chart_limit: int | None = DEFAULT_CHART_LIMIT,
                 freshness: FreshnessParams = FreshnessParams(), days: Sequence[dt.date | str] | None = None):
        self.spark = spark
        self.root = root
        self.chart_limit = chart_limit
        self.freshness = freshness
        self.days = days

    @cached_property
    def responses(self) -> DataFrame:
        rows = read_table(self.spark, self.root, "responses")
        return rows if self.days is None else rows.filter(on_days(self.days))

    @cached_property
    def caches(self) -> DataFrame:
        return caches.cache_rows(read_table(self.spark, self.root, "favorite_cache"),
                                 read_table(self.spark, self.root, "offer_cache"))

    @cached_property
    def chart_pages(self) -> DataFrame:
        return R.chart_pages(self.responses)

    @cached_property
    def chain(self) -> DataFrame:
        return R.chart_page_chain(R.chosen_chart_pages(self.chart_pages))

    @cached_property
    def ranked(self) -> DataFrame:
        return R.chart_rank(self.chain, self.chart_limit)

    @cached_property
    def details(self) -> DataFrame:
        return R.flatten_details(self.responses)

    @cached_property
    def ages(self) -> DataFrame:
        return R.entity_age_days(self.details)

    @cached_property
    def votes(self) -> DataFrame:
        return R.flatten_votes(self.responses)

    @cached_property
    def favorites(self) -> DataFrame:
        return R.flatten_favorites(self.responses)

    @cached_property
    def places(self) -> DataFrame:
        return R.flatten_place_price(self.responses)

    @cached_property
    def offers(self) -> DataFrame:
        return R.offer_stats(self.responses)

    @cached_property
    def paid(self) -> DataFrame:
        return R.resolve_paid_access(self.details, self.places)

    @cached_property
    def last_fetches(self) -> DataFrame:
        """Per kind and game, what its last day with a fetch yielded."""
        key = ["snapshot_date", "entity_id"]
        fav = self.favorites.drop("fetched_at").join(R.last_fetch(self.responses, "favorites"), key)
        off = self.offers.join(R.last_fetch(self.responses, "offers"), key)
        return caches.last_day_rows(fav, off)

    @cached_property
    def fresh_by_day(self) -> DataFrame:
        days = self.ranked.select("snapshot_date").distinct()
        fresh = caches.fresh_by_day(self.caches, self.freshness)
        return fresh.join(days, "snapshot_date", "left_semi")

    @cached_property
    def enriched(self) -> DataFrame:
        return collection.enrich_snapshot(self.ranked, self.details, self.ages, self.votes, self.favorites,
                                          self.offers, self.paid, self.fresh_by_day)

    @cached_property
    def pruned(self) -> DataFrame:
        return collection.prune_snapshot(self.enriched)

    def last_day(self) -> str:
        """The newest day with landed responses."""
        day = self.responses.agg(F.max("snapshot_date")).first()[0]
        if day is None:
            raise ValueError("no landed responses")
        return str(day)


def _stored(spark: SparkSession, df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Read back a dataset just written from ``df`` (with its schema, so an empty one reads)."""
    return spark.read.schema(df.schema).parquet(path).select(*columns)


# ---- jobs, one per query -------------------------------------------------

def extract_chart_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every game id of each landed chart page, in page order."""
    return R.extract_chart_ids(Collection(spark, root).chart_pages)


def chart_page_chain(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Continuation-chain state of each chart page; pages without ids go to ``rejects``."""
    chain = Collection(spark, root).chain.drop("request_id", "ids")
    rejects = rejects or scratch_folder(spark, "chart-rejects")
    writers.write_table(chain.filter(F.col("state") == "no_ids"), rejects)
    return chain


def chart_rank(spark: SparkSession, root: str, limit: int = DEFAULT_CHART_LIMIT) -> DataFrame:
    """Ranked games per chart and day, up to ``limit``."""
    return Collection(spark, root, chart_limit=limit).ranked


def flatten_details(spark: SparkSession, root: str) -> DataFrame:
    """One typed detail row per game per day."""
    return Collection(spark, root).details.select(*R.DETAIL_COLUMNS)


def flatten_votes(spark: SparkSession, root: str) -> DataFrame:
    """Up and down votes per game per day."""
    return Collection(spark, root).votes


def flatten_favorites(spark: SparkSession, root: str) -> DataFrame:
    """Favourite count per game per day, failures stored as 0 and flagged."""
    return Collection(spark, root).favorites.select("snapshot_date", "entity_id", "favorites_count", "fetch_ok")


def flatten_place_price(spark: SparkSession, root: str) -> DataFrame:
    """Paid-access price and flag per root place per day."""
    return Collection(spark, root).places


def offer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Offers on sale and their rounded mean price per game per day."""
    return Collection(spark, root).offers


def fresh_lookup(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, ttl_days: int = 7) -> DataFrame:
    """Newest cached favourites and offer statistics still fresh at ``as_of``."""
    return caches.fresh_lookup(Collection(spark, root).caches, as_of, FreshnessParams(ttl_days))


def refresh_worklist(spark: SparkSession, root: str, day: str | None = None, ttl_days: int = 7) -> DataFrame:
    """Wanted games of a day split into fresh-in-cache and must-fetch, per kind."""
    run = Collection(spark, root)
    day = day or run.last_day()
    wanted = run.ranked.filter(F.col("snapshot_date") == F.lit(day).cast("date"))
    fresh = caches.fresh_lookup(run.caches, f"{day} {caches.COLLECTION_HOUR:02d}:00:00",
                                FreshnessParams(ttl_days))
    return caches.refresh_worklist(wanted, fresh)


def resolve_paid_access(spark: SparkSession, root: str) -> DataFrame:
    """Paid access and price per game per day, with the root place fallback."""
    return Collection(spark, root).paid


def chart_with_details(spark: SparkSession, root: str) -> DataFrame:
    """Ranked chart with detail name, players and visits."""
    run = Collection(spark, root)
    return R.chart_with_details(run.ranked, run.details)


def entity_age_days(spark: SparkSession, root: str) -> DataFrame:
    """Whole days since creation at the time details were fetched."""
    return Collection(spark, root).ages


def chart_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per chart and day: size, entered and left since the previous collected day."""
    return R.chart_churn(Collection(spark, root).ranked)


def enrich_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Enriched records of every collected day, stored as one folder per date."""
    out = out or scratch_folder(spark, "enriched")
    enriched = Collection(spark, root).enriched
    writers.replace_partitions(enriched, out, ["snapshot_date"])
    return _stored(spark, enriched, out, collection.ENRICHED_COLUMNS)


def prune_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pruned records of every collected day, stored as one folder per date."""
    out = out or scratch_folder(spark, "pruned")
    pruned = Collection(spark, root).pruned
    writers.replace_partitions(pruned, out, ["snapshot_date"])
    return _stored(spark, pruned, out, collection.PRUNED_COLUMNS)


#: Outcome of each collected day: ``done``, or ``failed`` where no chart could be ranked.
DAY_SCHEMA = "snapshot_date DATE, status STRING, games BIGINT, responses BIGINT"


def collect_days(run: Collection, out: str) -> DataFrame:
    """Store what the run's days yield, each day replaced whole, and return the outcome of each day.

    ``out`` receives ``chart_rejects/``, ``ranked/``, ``enriched/`` and
    ``pruned/``, one folder per snapshot date. Each table is computed from the
    stored one before it. Afterwards ``run`` reads the stored tables.
    """
    def store(df: DataFrame, name: str, present=None) -> DataFrame:
        path = os.path.join(out, name)
        writers.replace_partitions(df, path, ["snapshot_date"], replaced=run.days, present=present)
        return _stored(run.spark, df, path, df.columns).filter(on_days(run.days))

    run.chain = checkpointed(run.chain)
    store(run.chain.filter(F.col("state") == "no_ids").drop("ids"), "chart_rejects")
    games = run.ranked.groupBy("snapshot_date").agg(F.count_distinct("entity_id").alias("games"))
    ranked_days = {r["snapshot_date"]: r["games"] for r in games.collect()}  # one row per day
    run.ranked = store(run.ranked, "ranked", ranked_days)
    run.enriched = store(run.enriched, "enriched", ranked_days)
    run.pruned = store(run.pruned, "pruned", ranked_days)
    landed = {r["snapshot_date"]: r["count"] for r in run.responses.groupBy("snapshot_date").count().collect()}
    days = [dt.date.fromisoformat(str(d)) for d in run.days]
    return run.spark.createDataFrame(
        [(d, "done" if d in ranked_days else "failed", ranked_days.get(d, 0), landed.get(d, 0)) for d in days], DAY_SCHEMA)


def daily_collection(spark: SparkSession, root: str, day: str | None = None,
                     out: str | None = None, limit: int | None = None) -> DataFrame:
    """One day's collection: ranked, enriched and pruned rows stored under the day.

    ``day`` defaults to the newest landed day that has a chart. A newer day whose charts
    are broken is stored as failed, with its broken pages under
    ``chart_rejects/``. A requested day without a chart is stored likewise, and is an error.
    ``out`` also receives ``days/``, the outcome of every day tried. ``limit`` cuts each chart to its
    first games. Returns the pruned rows of the day.
    """
    out = out or scratch_folder(spark, "collection")
    newest_first = [day] if day else landed_days(spark, root)[::-1]
    for tried in newest_first:
        run = Collection(spark, root, days=[tried], chart_limit=limit)
        outcome = collect_days(run, out)
        writers.replace_partitions(outcome, os.path.join(out, "days"), ["snapshot_date"])
        if outcome.filter("status = 'done'").count():
            return run.pruned.select(*collection.PRUNED_COLUMNS)
    raise ValueError(f"no chart of {day or 'any landed day'} can be ranked")


def landed_days(spark: SparkSession, root: str) -> list[dt.date]:
    """The days with landed responses, in order."""
    days = read_table(spark, root, "responses").select("snapshot_date").distinct().collect()
    return sorted(r[0] for r in days)


def attribute_cache_refresh(spark: SparkSession, root: str, day: str | None = None,
                            out: str | None = None) -> DataFrame:
    """Merge a day's favourite and offer fetches into the caches.

    The merged caches are written as a new version under ``out`` (never over
    the tables being read) and read back.
    """
    run = Collection(spark, root)
    day = day or run.last_day()
    on_day = run.responses.filter(F.col("snapshot_date") == F.lit(day).cast("date"))
    fav = R.flatten_favorites(on_day).drop("fetched_at").join(
        R.last_fetch(on_day, "favorites"), ["snapshot_date", "entity_id"])
    off = R.offer_stats(on_day).join(R.last_fetch(on_day, "offers"), ["snapshot_date", "entity_id"])
    fetched = caches.cache_rows(fav.select("entity_id", "fetched_at", "favorites_count"),
                                off.select("entity_id", "fetched_at", "pass_count", "avg_pass_price"))
    merged = caches.merge_fetches(run.caches, fetched)
    out = out or scratch_folder(spark, "attribute-caches")
    version = os.path.join(out, f"version={day}")
    writers.write_table(merged.filter(F.col("kind") == "favorites")
                        .select("entity_id", "fetched_at", "favorites_count"),
                        os.path.join(version, "favorite_cache.parquet"))
    writers.write_table(merged.filter(F.col("kind") == "offers")
                        .select("entity_id", "fetched_at", "pass_count", "avg_pass_price"),
                        os.path.join(version, "offer_cache.parquet"))
    writers.write_table(merged, os.path.join(version, "merged"))
    return spark.read.parquet(os.path.join(version, "merged")).select(*caches.LOOKUP_COLUMNS, "is_new")


def upsert_attributes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The caches after every landed fetch, as one row per game.

    A day's fetches replace older values whole, so only each game's last day
    with a fetch matters. Each run writes a new version under ``out`` and leaves earlier ones as they are.
    """
    run = Collection(spark, root)
    merged = caches.attribute_table(caches.merge_fetches(run.caches, run.last_fetches))
    path = os.path.join(out or scratch_folder(spark, "attributes"), f"version={uuid.uuid4().hex[:12]}")
    writers.write_table(merged, path)
    return _stored(spark, merged, path, merged.columns)
