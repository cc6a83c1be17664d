"""Flattening landed responses: small made-up responses with odd cases, and a
brute-force check of chart id extraction over the stored responses."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd

from chartdex.operators import caches
from chartdex.sources import responses as R
from chartdex.sources.tables import SCHEMAS, read_table

DAY = dt.date(2026, 1, 20)


def at(hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, 20, hour, minute, second)


def frame(spark, rows):
    """Responses from tuples (kind, request_id, target_id, page, fetched_at, status, body)."""
    data = [(DAY, k, rid, tid, page, ts, status, body if body is None or isinstance(body, str) else json.dumps(body))
            for k, rid, tid, page, ts, status, body in rows]
    return spark.createDataFrame(data, SCHEMAS["responses"])


def test_chart_ids_any_shape(spark):
    # Made-up chart pages in the shapes the collector lands.
    pages = frame(spark, [
        ("chart", 1, None, 1, at(6), 200, {"sortId": "a", "nextPageToken": "t1", "games": [
            {"universeId": 11}, {"universeId": "12"}, {"universeId": 0}, {"universeId": -1},
            {"universeId": 1.5}, {"universeId": "x"}, {"universeId": None}, {"universeId": 11}]}),
        ("chart", 2, None, 2, at(6), 200, {"sortContent": {"sortId": "a", "content": [
            {"metadata": {"UNIVERSE_ID": 21}}, {"game": {"universeID": "22"}}, {"universe_id": " 23"}]}}),
        ("chart", 3, None, 3, at(6), 200, '{"broken": '),
        ("chart", 4, None, 4, at(6), 429, None),
        ("chart", 5, None, 5, at(6), 200, {"data": {"games": [{"name": "say \"universeId\": 99"}, {"universeid": 31}]}}),
    ])
    got = R.extract_chart_ids(R.chart_pages(pages)).orderBy("request_id", "position").collect()
    assert [(r.request_id, r.entity_id, r.position) for r in got] == [
        (1, 11, 0), (1, 12, 1), (2, 21, 0), (2, 22, 1), (5, 31, 0)]


def test_repeated_response_rows_count_once(spark):
    body = {"sortId": "a", "games": [{"universeId": 5}]}
    pages = frame(spark, [("chart", 7, None, 1, at(6), 200, body), ("chart", 7, None, 1, at(6), 200, body)])
    assert R.extract_chart_ids(R.chart_pages(pages)).count() == 1


def chain_of(spark, rows):
    return R.chart_page_chain(R.chosen_chart_pages(R.chart_pages(frame(spark, rows))))


def test_page_chain_states(spark):
    def page(rid, n, token, ids, ts=at(6)):
        return ("chart", rid, None, n, ts, 200,
                {"sortId": "a", "nextPageToken": token, "games": [{"universeId": i} for i in ids]})

    rows = [
        page(1, 1, "t", [1, 2]),
        page(2, 2, "t", [3]),
        page(3, 3, None, [4]),         # last page: no token
        page(4, 4, "t", [5]),          # after the end
        # A refetch of page 2 that is newer wins over the earlier one.
        page(5, 2, "t", [3, 6], ts=at(7)),
    ]
    got = {(r.page): (r.state, r.id_count, r.token) for r in chain_of(spark, rows).collect()}
    assert got == {1: ("ok", 2, "t"), 2: ("ok", 2, "t"), 3: ("ok", 1, None), 4: ("beyond_end", 1, "t")}


def test_page_chain_gap_and_empty_page(spark):
    def page(rid, n, token, ids, sort="b"):
        return ("chart", rid, None, n, at(6), 200,
                {"data": {"sortId": sort, "nextPageToken": token, "games": [{"universeId": i} for i in ids]}})

    rows = [page(1, 1, "t", [1]), page(2, 3, "t", [2]),           # page 2 missing
            page(3, 1, "t", [1], "c"), page(4, 2, "", [], "c"), page(5, 3, "t", [9], "c")]
    got = {(r.sort_id, r.page): r.state for r in chain_of(spark, rows).collect()}
    assert got == {("b", 1): "ok", ("b", 3): "beyond_end",
                   ("c", 1): "ok", ("c", 2): "no_ids", ("c", 3): "beyond_end"}


def test_chart_rank_first_appearance_and_limit(spark):
    def page(rid, n, token, ids):
        return ("chart", rid, None, n, at(6), 200,
                {"sortId": "a", "nextPageToken": token, "games": [{"universeId": i} for i in ids]})

    chain = chain_of(spark, [page(1, 1, "t", [10, 11]), page(2, 2, None, [11, 12, 13])])
    ranked = R.chart_rank(chain, limit=3).orderBy("rank").collect()
    assert [(r.entity_id, r.rank) for r in ranked] == [(10, 1), (11, 2), (12, 3)]


def test_details_defaults_and_newest_wins(spark):
    rows = frame(spark, [
        ("details", 1, None, 1, at(6), 200, {"data": [
            {"id": 1, "name": "Old", "playing": "12.5", "visits": None, "creator": {"id": 9, "name": "Dev", "type": "User"},
             "created": "2020-01-01T00:00:00Z", "price": None, "isPaidAccess": False, "rootPlaceId": 100},
            {"id": 2, "name": 5, "playing": "lots", "price": 25},
            {"id": -3, "name": "dropped"}, {"id": "4", "name": "dropped too"}]}),
        ("details", 2, None, 1, at(7), 200, {"data": [{"id": 1, "name": "New", "playing": 7}]}),
        ("details", 3, None, 1, at(8), 500, None),
    ])
    got = {r.entity_id: r for r in R.flatten_details(rows).collect()}
    assert set(got) == {1, 2}
    assert got[1].name == "New" and got[1].playing == 7.0 and got[1].visits == 0.0 and got[1].creator_id is None
    assert got[2].name == "" and got[2].playing is None and got[2].visits == 0.0 and got[2].price == 25.0


def test_entity_age_days_boundaries(spark):
    fetched = dt.datetime(2026, 1, 20, 6, 0, 0)
    rows = frame(spark, [("details", 1, None, 1, fetched, 200, {"data": [
        {"id": 1, "created": "2026-01-19T07:00:00Z"},          # 23 hours earlier
        {"id": 2, "created": "2026-01-19T05:00:00Z"},          # 25 hours earlier
        {"id": 3, "created": "2026-01-21T00:00:00+00:00"},     # in the future
        {"id": 4, "created": "not a date"}, {"id": 5, "created": ""}, {"id": 6},
        {"id": 7, "created": "2026-01-18T08:00:00+02:00"}]})])
    ages = {r.entity_id: r.age_days for r in R.entity_age_days(R.flatten_details(rows)).collect()}
    assert ages == {1: 0, 2: 1, 3: None, 4: None, 5: None, 6: None, 7: 2}


def test_votes_favorites_places(spark):
    rows = frame(spark, [
        ("votes", 1, None, 1, at(6), 200, {"data": [{"id": 1, "upVotes": 10.7, "downVotes": None}, {"id": 2, "upVotes": "9"}]}),
        ("favorites", 2, 1, 1, at(6), 200, {"favoritesCount": 42.9}),
        ("favorites", 3, 2, 1, at(6), 503, None),
        ("favorites", 4, 3, 1, at(6), 200, {"errors": [{"code": 0}]}),
        ("favorites", 5, 1, 1, at(5), 200, {"favoritesCount": 1}),
        ("place", 6, 100, 1, at(6), 200, [{"placeId": 100, "price": 0}]),
        ("place", 7, 101, 1, at(6), 200, []),
        ("place", 8, 102, 1, at(6), 404, None),
        ("place", 9, 103, 1, at(6), 200, [{"placeId": 103, "price": 49}]),
    ])
    votes = {r.entity_id: (r.up_votes, r.down_votes) for r in R.flatten_votes(rows).collect()}
    assert votes == {1: (10, 0), 2: (0, 0)}
    favs = {r.entity_id: (r.favorites_count, r.fetch_ok) for r in R.flatten_favorites(rows).collect()}
    assert favs == {1: (42, True), 2: (0, False), 3: (0, False)}
    places = {r.place_id: (r.price, r.paid) for r in R.flatten_place_price(rows).collect()}
    assert places == {100: (0.0, False), 101: (None, None), 102: (None, None), 103: (49.0, True)}


def test_offer_stats_example(spark):
    rows = frame(spark, [
        ("offers", 1, 7, 1, at(6), 200, {"gamePasses": [
            {"price": 10, "isForSale": True}, {"price": 5, "priceInRobux": 11, "forSale": True},
            {"price": None, "isForSale": True}, {"price": 99, "isForSale": False}]}),
        ("offers", 2, 8, 1, at(6), 500, None),
        ("offers", 3, 9, 1, at(6), 200, {"gamePasses": [{"price": 3, "isForSale": True}]}),
        ("offers", 4, 9, 2, at(6), 200, {"gamePasses": [{"price": 4, "isForSale": None, "forSale": True}]}),
    ])
    got = {r.entity_id: (r.pass_count, r.avg_pass_price) for r in R.offer_stats(rows).collect()}
    assert got == {7: (3, 11), 8: (0, None), 9: (2, 4)}


def test_resolve_paid_access(spark):
    rows = frame(spark, [
        ("details", 1, None, 1, at(6), 200, {"data": [
            {"id": 1, "rootPlaceId": 100, "price": None, "isPaidAccess": True},
            {"id": 2, "rootPlaceId": 101, "price": 25, "isPaidAccess": False},
            {"id": 3, "rootPlaceId": 102, "price": None, "isPaidAccess": True}]}),
        ("place", 2, 100, 1, at(6), 200, [{"price": 0}]),
    ])
    paid = R.resolve_paid_access(R.flatten_details(rows), R.flatten_place_price(rows))
    got = {r.entity_id: (r.paid_access, r.paid_access_price) for r in paid.collect()}
    assert got == {1: (False, 0.0), 2: (True, 25.0), 3: (True, None)}


def test_fresh_lookup_boundaries(spark):
    as_of = dt.datetime(2026, 1, 25, 6, 0, 0)
    fav = spark.createDataFrame([
        (1, as_of - dt.timedelta(days=7), 10),                              # exactly 7 days: fresh
        (2, as_of - dt.timedelta(days=7, microseconds=1), 20),              # a microsecond more: stale
        (3, as_of + dt.timedelta(hours=1), 30),                             # future: stale
        (4, None, 40),
        (5, as_of - dt.timedelta(days=1), 1), (5, as_of - dt.timedelta(days=1), 2),
    ], SCHEMAS["favorite_cache"])
    off = spark.createDataFrame([(1, as_of, 3, 7)], SCHEMAS["offer_cache"])
    got = {(r.kind, r.entity_id): (r.favorites_count, r.pass_count)
           for r in caches.fresh_lookup(caches.cache_rows(fav, off), as_of).collect()}
    assert got == {("favorites", 1): (10, None), ("favorites", 5): (2, None), ("offers", 1): (None, 3)}


def test_fresh_by_day_matches_single_lookups(spark, small):
    rows = caches.cache_rows(read_table(spark, small, "favorite_cache"), read_table(spark, small, "offer_cache"))
    by_day = caches.fresh_by_day(rows).toPandas()
    for day in sorted(by_day["snapshot_date"].unique())[::20]:
        single = caches.fresh_lookup(rows, dt.datetime.combine(day, dt.time(6))).toPandas()
        expected = set(zip(single["kind"], single["entity_id"], single["fetched_at"]))
        part = by_day[by_day["snapshot_date"] == day]
        assert set(zip(part["kind"], part["entity_id"], part["fetched_at"])) == expected


def _python_chart_ids(body: str) -> list[int]:
    """Brute force: walk the parsed document and collect id keys in document order."""
    out: list[int] = []

    def walk(node):
        if isinstance(node, dict):
            for k, v in node.items():
                if k.lower() in ("universeid", "universe_id"):
                    if isinstance(v, bool):
                        pass
                    elif isinstance(v, int) and v > 0:
                        out.append(v)
                    elif isinstance(v, str) and v.isascii() and v.isdigit() and int(v) > 0:
                        out.append(int(v))
                walk(v)
        elif isinstance(node, list):
            for item in node:
                walk(item)

    walk(json.loads(body))
    seen: list[int] = []
    for i in out:
        if i not in seen:
            seen.append(i)
    return seen


def test_chart_ids_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    stored = read_table(spark, root, "responses")
    got = R.extract_chart_ids(R.chart_pages(stored)).toPandas()
    raw = pd.read_parquet(os.path.join(root, "responses.parquet"))
    raw = raw[(raw["kind"] == "chart") & (raw["status"] == 200) & raw["body"].notna()].drop_duplicates("request_id")
    expected = []
    for rid, body in zip(raw["request_id"], raw["body"]):
        try:
            ids = _python_chart_ids(body)
        except ValueError:
            continue
        expected += [(int(rid), i, p) for p, i in enumerate(ids)]
    assert sorted(zip(got["request_id"], got["entity_id"], got["position"])) == sorted(expected)
