"""Enriching, pruning, cache refresh and keyword order on small made-up frames."""

from __future__ import annotations

import datetime as dt

from chartdex.operators import caches, collection, keywords
from chartdex.sources.tables import SCHEMAS

DAY = dt.date(2026, 1, 20)
KEY = "snapshot_date DATE, entity_id BIGINT, "


def test_values_of_the_day_win_over_cached_ones(spark):
    def rows(columns, *values):
        return spark.createDataFrame([(DAY, *v) for v in values], KEY + columns)

    ranked = spark.createDataFrame([(DAY, "top", 1, 1), (DAY, "top", 2, 2)], "snapshot_date DATE, sort_id STRING, rank INT, entity_id BIGINT")
    fresh = spark.createDataFrame([(DAY, "offers", 1, None, 3, 7), (DAY, "favorites", 1, 10, None, None)],
                                  "snapshot_date DATE, kind STRING, entity_id BIGINT, favorites_count BIGINT, pass_count BIGINT, avg_pass_price BIGINT")
    found = collection.enrich_snapshot(
        ranked, rows("name STRING, description STRING, playing DOUBLE, visits DOUBLE, creator_name STRING", (1, "One", None, 7.9, 5.0, "Dev")),
        rows("age_days BIGINT", (1, 30)), rows("up_votes BIGINT, down_votes BIGINT", (1, 4, 2)),
        rows("favorites_count BIGINT", (1, None)), rows("pass_count BIGINT, avg_pass_price BIGINT", (1, 0, None)),
        rows("paid_access BOOLEAN, paid_access_price DOUBLE", (1, True, 25.0)), fresh)
    one, two = found.orderBy("rank").collect()
    assert (one["favorites"], one["pass_count"], one["avg_pass_price"]) == (10, 0, None)
    assert (one["name"], one["description"], one["developer_name"], one["game_age_days"], one["likes"]) == ("One", "", "Dev", 30, 4)
    assert (two["name"], two["playing"], two["favorites"], two["pass_count"], two["paid_access"]) == ("", None, None, None, None)


def test_pruned_numbers_are_whole_and_finite(spark):
    numbers = ("playing", "visits", "favorites", "likes", "dislikes", "game_age_days", "paid_access_price", "pass_count", "avg_pass_price")
    schema = ("snapshot_date DATE, sort_id STRING, entity_id BIGINT, name STRING, developer_name STRING, paid_access BOOLEAN, "
              + ", ".join(f"{c} DOUBLE" for c in numbers))
    nan, inf = float("nan"), float("inf")
    (row,) = collection.prune_snapshot(spark.createDataFrame(
        [(DAY, "top", 1, None, None, None, 7.9, nan, inf, None, 3.0, None, nan, 2.5, inf)], schema)).collect()
    assert [row[c] for c in ("players", "visits", "favorites", "likes", "dislikes")] == [7, 0, 0, 0, 3]
    assert [row[c] for c in ("age_days", "paid_access_price", "pass_count", "avg_pass_price")] == [None, None, 2, None]
    assert (row["name"], row["developer"], row["paid_access"]) == ("", None, None)


def test_only_stale_games_are_fetched_and_a_fetch_replaces_the_cached_row(spark):
    def cached(favorites, offers):
        return caches.cache_rows(spark.createDataFrame(favorites, SCHEMAS["favorite_cache"]), spark.createDataFrame(offers, SCHEMAS["offer_cache"]))

    early, late = dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 20)
    stored = cached([(1, early, 10), (1, late, 11), (2, early, 20)], [(1, early, 3, 7)])
    wanted = spark.createDataFrame([(1,), (2,), (2,)], "entity_id BIGINT")
    work = {(r["kind"], r["entity_id"]): r["fresh"] for r in caches.refresh_worklist(wanted, caches.fresh_lookup(stored, late)).collect()}
    assert work == {("favorites", 1): True, ("favorites", 2): False, ("offers", 1): False, ("offers", 2): False}

    # The fetch of game 2 has an older time than the cached row, and wins all the same.
    fetched = cached([(2, early - dt.timedelta(days=1), 21)], [(3, late, 0, None)])
    merged = {(r["kind"], r["entity_id"]): (r["favorites_count"], r["pass_count"], r["is_new"]) for r in caches.merge_fetches(stored, fetched).collect()}
    assert merged == {("favorites", 1): (11, None, False), ("favorites", 2): (21, None, True),
                      ("offers", 1): (None, 3, False), ("offers", 3): (None, 0, True)}


def test_words_and_phrases_are_numbered_apart(spark):
    stats = spark.createDataFrame([("pet sim", 5, 10), ("sim", 5, 10), ("pet", 5, 20), ("obby", 9, 1), ("cat", 5, 10)],
                                  "keyword STRING, count BIGINT, avg_players BIGINT")
    found = {r["keyword"]: (r["kind"], r["position"]) for r in keywords.rank_keywords(stats).collect()}
    assert found == {"obby": ("word", 1), "pet": ("word", 2), "cat": ("word", 3), "sim": ("word", 4), "pet sim": ("phrase", 1)}
