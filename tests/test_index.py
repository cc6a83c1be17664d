"""The index engine: de-duplication, rolling features, selection and the level chain,
checked against independent pandas and DuckDB computations."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from chartdex.operators import rolling
from chartdex.plans import index as jobs
from chartdex.plans.index import IndexRun
from chartdex.params import RollingParams
from chartdex.streaming.feature_stream import game_features


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dedupe_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = jobs.dedupe_snapshots(spark, root).select("snapshot_date", "entity_id", "players", "landed_at").toPandas()
    expected = duckdb.sql(f"""
        select snapshot_date, entity_id, players, landed_at from (
          select *, row_number() over (partition by snapshot_date, entity_id order by landed_at desc) as rn
          from '{root}/game_days.parquet') where rn = 1""").df()
    for frame in (got, expected):
        frame["snapshot_date"] = pd.to_datetime(frame["snapshot_date"])
    assert len(got) == len(expected)
    merged = got.merge(expected, on=["snapshot_date", "entity_id"], suffixes=("", "_sql"))
    assert len(merged) == len(expected)
    assert (merged["players"].fillna(-1) == merged["players_sql"].fillna(-1)).all()


def test_ema_and_mean_examples(spark):
    rows = [(1, dt.date(2026, 1, d), x, x) for d, x in zip(range(1, 5), [10.0, 20.0, 30.0, 0.0])]
    df = spark.createDataFrame(rows, "entity_id bigint, snapshot_date date, edr_raw double, avg_ccu double")
    got = rolling.rolling_features(df).orderBy("snapshot_date").toPandas()
    assert np.allclose(got["edr_ema7"], [10, 12.5, 16.875, 12.65625])
    assert np.allclose(got["edr_7d_mean"][:3], [10, 20, 20])
    assert np.allclose(got["coverage_7d"], [1 / 7, 2 / 7, 3 / 7, 4 / 7])


def pandas_features(hist: pd.DataFrame, params: RollingParams = RollingParams()) -> pd.DataFrame:
    """Rolling features of one game with pandas' own rolling and ewm operators."""
    edr, ccu = hist["edr"].astype("float64"), hist["ccu"].astype("float64")
    w, m, vw = params.mean_window, params.mean_min_periods, params.vol_window
    n_edr, n_ccu = edr.rolling(w, min_periods=1).count(), ccu.rolling(w, min_periods=1).count()
    ema_fast = edr.ewm(span=params.ema_fast, adjust=False).mean()
    ema_slow = edr.ewm(span=params.ema_slow, adjust=False).mean()
    std, mean_v = edr.rolling(vw, min_periods=1).std(ddof=1), edr.rolling(vw, min_periods=1).mean()
    n_vol = edr.rolling(vw, min_periods=1).count()
    with np.errstate(divide="ignore", invalid="ignore"):
        vol = np.where((n_vol >= params.vol_min_periods) & (mean_v != 0), std / mean_v, 0.0)
        mom = np.where(ema_slow != 0, ema_fast / ema_slow, 0.0)
    return pd.DataFrame({
        "snapshot_date": hist["dates"].values, "edr_raw": edr.values, "avg_ccu": ccu.values,
        "coverage_7d": (n_edr / float(w)).values,
        "edr_7d_mean": np.where(n_edr >= m, edr.rolling(w, min_periods=1).mean(), edr),
        "ccu_7d_mean": np.where(n_ccu >= m, ccu.rolling(w, min_periods=1).mean(), ccu),
        "edr_ema7": ema_fast.values, "edr_ema30": ema_slow.values, "edr_mom": mom,
        "edr_14d_vol": np.nan_to_num(vol, nan=0.0, posinf=0.0, neginf=0.0),
    })


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rolling_features_match_pandas(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    run = IndexRun(spark, root, materialize=False)
    got = run.features.toPandas().sort_values(["entity_id", "snapshot_date"]).reset_index(drop=True)
    rev = run.revenue.select("entity_id", "snapshot_date", "edr_raw", "avg_ccu").toPandas()
    parts = []
    for entity, hist in rev.sort_values("snapshot_date").groupby("entity_id"):
        h = pd.DataFrame({"dates": hist["snapshot_date"].values, "edr": hist["edr_raw"].values,
                          "ccu": hist["avg_ccu"].values})
        f = pandas_features(h)
        fast = game_features(h["dates"].values, h["edr"].values.astype(float), h["ccu"].values.astype(float))
        for c in rolling.FEATURE_COLUMNS[2:]:
            assert np.allclose(fast[c].astype(float), f[c].astype(float), rtol=1e-9, atol=1e-9), c
        f.insert(0, "entity_id", entity)
        parts.append(f)
    expected = pd.concat(parts).sort_values(["entity_id", "snapshot_date"]).reset_index(drop=True)
    assert len(got) == len(expected)
    for c in rolling.FEATURE_COLUMNS[2:]:
        assert np.allclose(got[c].astype(float), expected[c].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c


def test_membership_and_level(spark, small):
    run = IndexRun(spark, small)
    members = run.membership.toPandas()
    assert not members.empty
    sums = members.groupby("rebalance_date")["weight"].sum()
    assert np.allclose(sums, 1.0)
    assert members["rank"].max() <= 100 and members["in_index"].all()
    assert not members.duplicated(["rebalance_date", "entity_id"]).any()
    level = run.levels().toPandas().sort_values("date")
    chained = 1000.0 * np.exp(np.cumsum(level["daily_log_return"].fillna(0.0).values))
    assert np.allclose(level["index_level"].values, chained, rtol=1e-9)
    assert all(math.isfinite(x) for x in level["index_level"])


def test_membership_history_replaces_rerun_dates(spark, small, out_dir):
    store = os.path.join(out_dir, "membership")
    first = jobs.membership_history(spark, small, store).toPandas()
    second = jobs.membership_history(spark, small, store).toPandas()
    key = ["rebalance_date", "entity_id"]
    assert not second.duplicated(key).any()
    assert len(first) == len(second)
    assert np.allclose(second.groupby("rebalance_date")["weight"].sum(), 1.0)


def test_buffered_selection_keeps_members(spark, small):
    run = IndexRun(spark, small)
    from chartdex.operators import rebalance
    chosen = rebalance.select_buffered(run.ranked, run.rebalance_params).toPandas()
    ranked = run.ranked.select("rebalance_date", "entity_id", "rank").toPandas()
    assert np.allclose(chosen.groupby("rebalance_date")["weight"].sum(), 1.0)
    dates = sorted(chosen["rebalance_date"].unique())
    for prev, cur in zip(dates, dates[1:]):
        before = set(chosen.loc[chosen["rebalance_date"] == prev, "entity_id"])
        now = ranked[ranked["rebalance_date"] == cur].set_index("entity_id")["rank"]
        kept = set(chosen.loc[chosen["rebalance_date"] == cur, "entity_id"])
        # A member still ranked within the exit buffer stays in the index.
        for e in before:
            if e in now.index and now[e] <= run.rebalance_params.exit_rank:
                assert e in kept


def test_stored_run_gives_the_same_level_and_one_file_a_day(spark, small, out_dir):
    stored = jobs.index_run(spark, small, out_dir).orderBy("date").toPandas()
    fresh = IndexRun(spark, small).levels().orderBy("date").toPandas()
    assert len(stored) == len(fresh) and np.allclose(stored["index_level"], fresh["index_level"])
    days = [d for d in os.listdir(os.path.join(out_dir, "snapshots")) if d.startswith("snapshot_date=")]
    assert len(days) == spark.read.parquet(os.path.join(out_dir, "features")).select("snapshot_date").distinct().count()
    for day in days:
        assert sum(f.endswith(".parquet") for f in os.listdir(os.path.join(out_dir, "snapshots", day))) == 1


def test_revenue_and_features_are_stored_by_day(spark, small, out_dir):
    for name, job in (("revenue", jobs.estimated_daily_revenue), ("features", jobs.rolling_features)):
        path = os.path.join(out_dir, name)
        rows = job(spark, small, path)
        assert rows.count() == spark.read.parquet(path).count() > 0
        assert all(d.startswith(("snapshot_date=", "_", ".")) for d in os.listdir(path))
