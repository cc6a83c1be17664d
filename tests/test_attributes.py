"""One attribute table from the caches and all landed fetches, against replacing values day after day."""

from __future__ import annotations

import os

import pytest

from chartdex.operators import caches
from chartdex.plans import collection
from chartdex.sources import responses as R


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_equals_replacing_values_day_after_day(spark, request, folder, out_dir):
    root = request.getfixturevalue(folder)
    run = collection.Collection(spark, root)
    held = {(r["kind"], r["entity_id"]): (r["fetched_at"], r["favorites_count"], r["pass_count"], r["avg_pass_price"])
            for r in caches.newest_cached(run.caches).collect()}
    fetched = []
    for kind, rows in (("favorites", run.favorites.drop("fetched_at")), ("offers", run.offers)):
        for r in rows.join(R.last_fetch(run.responses, kind), ["snapshot_date", "entity_id"]).collect():
            r = r.asDict()
            fetched.append((r["snapshot_date"], kind, r["entity_id"],
                            (r["fetched_at"], r.get("favorites_count"), r.get("pass_count"), r.get("avg_pass_price"))))
    for _, kind, entity, values in sorted(fetched, key=lambda f: f[0]):
        held[kind, entity] = values
    none = (None,) * 4
    found = {r["entity_id"]: tuple(r)[1:] for r in collection.upsert_attributes(spark, root, out_dir).collect()}
    assert found == {e: (held.get(("favorites", e), none)[1], held.get(("favorites", e), none)[0],
                         *held.get(("offers", e), none)[2:], held.get(("offers", e), none)[0]) for _, e in held}


def test_each_run_keeps_the_versions_before_it(spark, small, out_dir):
    first = collection.upsert_attributes(spark, small, out_dir)
    second = collection.upsert_attributes(spark, small, out_dir)
    assert len(os.listdir(out_dir)) == 2
    assert first.exceptAll(second).count() == 0 and first.count() == second.count() > 0
