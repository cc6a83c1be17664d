"""Flatten landed API responses into typed per-game, per-day tables.

Each response body is parsed once into a VARIANT (``try_parse_json``); typed
fields are then read with the checked helpers of ``chartdex.functions.json``,
so a string never passes for a number and a fraction never passes for an id.
Every step is row-local except the "newest response wins" choices, which are
aggregations (``max_by``) keyed by (day, game): they combine map-side before
the shuffle, so a game with many repeated responses does not load one task.

Chart pages are the exception to parsing: game ids may sit at any depth
under several spellings of the key, so they are found by one regular
expression over the JSON text in document order. In valid JSON a key is
always preceded by ``{`` or ``,`` and an unescaped quote, which a string's
content cannot contain, so the scan sees exactly the document's keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartdex.functions import json as J

#: A key spelled universeId or universe_id in any letter case, then a positive
#: JSON integer or a quoted string of ASCII digits (group 2 holds the digits).
CHART_ID_PATTERN = r'[{,]\s*"(?i:universe_?id)"\s*:\s*("?)([0-9]+)\1(?![0-9.eE])'

#: Where a chart page names its chart.
SORT_ID_PATHS = ["$.sortId", "$.data.sortId", "$.sortContent.sortId"]

#: Where a chart page carries its continuation token, in order of preference.
TOKEN_PATHS = [
    "$.nextPageToken", "$.NextPageToken", "$.nextPageCursor", "$.nextCursor", "$.cursor",
    "$.pageToken", "$.data.nextPageToken", "$.content.nextPageToken", "$.sortContent.nextPageToken",
]

#: Pages past this number are never part of a chart.
MAX_CHART_PAGES = 50

#: A decimal number written as text, e.g. " 12", "-3.5", "1e3".
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def unique_responses(responses: DataFrame) -> DataFrame:
    """Drop exact repeated response rows (rows with equal request_id are copies)."""
    return responses.dropDuplicates(["request_id"])


def of_kind(responses: DataFrame, kind: str, ok_only: bool = True) -> DataFrame:
    out = responses.filter(F.col("kind") == F.lit(kind))
    if ok_only:
        out = out.filter(F.col("status") == 200)
    return out


def parsed(responses: DataFrame) -> DataFrame:
    """Add ``doc``, the body as VARIANT; unparsable or missing bodies are dropped."""
    return responses.withColumn("doc", F.try_parse_json("body")).filter(F.col("doc").isNotNull())


def _first_string(doc: Column, paths: list[str], non_empty: bool = False) -> Column:
    values = []
    for p in paths:
        s = J.string(J.field(doc, p))
        values.append(F.when(s != F.lit(""), s) if non_empty else s)
    return F.coalesce(*values)


def chart_ids(body: Column) -> Column:
    """ARRAY<BIGINT> of the positive game ids of a chart page, first occurrences, in order."""
    found = F.regexp_extract_all(body, F.lit(CHART_ID_PATTERN), 2)
    ids = F.transform(found, lambda s: s.try_cast("bigint"))
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull() & (x > 0)))


def chart_pages(responses: DataFrame) -> DataFrame:
    """One row per successful, parsable chart response with its chart, token and ids."""
    pages = parsed(unique_responses(of_kind(responses, "chart")))
    return pages.select(
        "snapshot_date", "request_id", "page", "fetched_at",
        _first_string(F.col("doc"), SORT_ID_PATHS).alias("sort_id"),
        _first_string(F.col("doc"), TOKEN_PATHS, non_empty=True).alias("token"),
        chart_ids(F.col("body")).alias("ids"),
    )


def extract_chart_ids(pages: DataFrame) -> DataFrame:
    """One row per (response, game id) with the id's 0-based position on its page."""
    return pages.select(
        "snapshot_date", "request_id", "page",
        F.posexplode("ids").alias("position", "entity_id"),
    ).select("snapshot_date", "request_id", "page", "entity_id", F.col("position").cast("int"))


def chosen_chart_pages(pages: DataFrame) -> DataFrame:
    """Per (day, chart, page) the response fetched last (then the greater request_id)."""
    payload = F.struct("request_id", "fetched_at", "token", "ids")
    order = F.struct("fetched_at", "request_id")
    best = pages.groupBy("snapshot_date", "sort_id", "page").agg(F.max_by(payload, order).alias("_p"))
    return best.select("snapshot_date", "sort_id", "page", "_p.*")


def chart_page_chain(chosen: DataFrame) -> DataFrame:
    """Mark each chosen page 'ok', 'no_ids' (ends the chart in error) or 'beyond_end'.

    A page is part of the chart when every earlier page 1..page-1 exists, has
    a continuation token and has ids. The window covers one chart-day, whose
    pages are bounded by MAX_CHART_PAGES that matter.
    """
    earlier = (Window.partitionBy("snapshot_date", "sort_id").orderBy("page")
               .rowsBetween(Window.unboundedPreceding, -1))
    good = F.col("token").isNotNull() & (F.size("ids") > 0)
    in_range = (F.col("page") >= 1) & (F.col("page") <= MAX_CHART_PAGES)
    prior_pages = F.count(F.when(F.col("page") >= 1, F.lit(1))).over(earlier)
    prior_bad = F.coalesce(F.sum(F.when(~good, 1).otherwise(0)).over(earlier), F.lit(0))
    reachable = in_range & (prior_pages == F.col("page") - 1) & (prior_bad == 0)
    state = (F.when(reachable & (F.size("ids") > 0), F.lit("ok"))
             .when(reachable, F.lit("no_ids"))
             .otherwise(F.lit("beyond_end")))
    return chosen.select(
        "snapshot_date", "sort_id", "page", "token",
        F.size("ids").cast("int").alias("id_count"),
        state.alias("state"), "request_id", "ids",
    )


def chart_rank(chain: DataFrame, limit: int | None = 1500) -> DataFrame:
    """Rank each chart-day's games: ok pages in page order, first appearance wins."""
    ids = chain.filter(F.col("state") == "ok").select(
        "snapshot_date", "sort_id", "page", F.posexplode("ids").alias("position", "entity_id"))
    first = ids.groupBy("snapshot_date", "sort_id", "entity_id").agg(
        F.min(F.struct("page", "position")).alias("_at"))
    order = Window.partitionBy("snapshot_date", "sort_id").orderBy(F.col("_at.page"), F.col("_at.position"))
    ranked = first.withColumn("rank", F.row_number().over(order).cast("int"))
    kept = ranked if limit is None else ranked.filter(F.col("rank") <= limit)
    return kept.select("snapshot_date", "sort_id", "entity_id", "rank")


def _latest(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """Per key, the payload of the row greatest in ``order`` (partial aggregation)."""
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_p"))
    return best.select(*keys, "_p.*")


def _lenient_number(v: Column) -> Column:
    """A JSON number as is, a decimal in text converted, null/missing as 0, else null."""
    text = J.string(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(0.0))
            .when(J.is_json_number(v), J.number(v))
            .when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double")))


def _batch_elements(responses: DataFrame, kind: str) -> DataFrame:
    """Elements of the ``data`` array of successful batch responses, with their position."""
    docs = parsed(of_kind(responses, kind))  # copies of a response tie in ``_latest``
    docs = docs.withColumn("_items", F.try_variant_get("doc", "$.data", "array<variant>"))
    return docs.select(
        "snapshot_date", "request_id", "fetched_at",
        F.posexplode("_items").alias("pos", "e"),
    ).withColumn("entity_id", J.integer(J.field(F.col("e"), "$.id"))).filter(F.col("entity_id") > 0)


DETAIL_COLUMNS = [
    "snapshot_date", "entity_id", "name", "description", "playing", "visits", "creator_id",
    "creator_name", "creator_type", "created", "root_place_id", "price", "is_paid_access",
]


def flatten_details(responses: DataFrame) -> DataFrame:
    """One typed detail row per (day, game); the newest response, then later element, wins.

    Also keeps ``fetched_at`` of the supplying response (for age computations).
    """
    e = F.col("e")

    def f(path: str) -> Column:
        return J.field(e, path)

    rows = _batch_elements(responses, "details").select(
        "snapshot_date", "entity_id", "fetched_at", "pos", "request_id",
        F.coalesce(J.string(f("$.name")), F.lit("")).alias("name"),
        F.coalesce(J.string(f("$.description")), F.lit("")).alias("description"),
        _lenient_number(f("$.playing")).alias("playing"),
        _lenient_number(f("$.visits")).alias("visits"),
        J.integer(f("$.creator.id")).alias("creator_id"),
        J.string(f("$.creator.name")).alias("creator_name"),
        J.string(f("$.creator.type")).alias("creator_type"),
        J.string(f("$.created")).alias("created"),
        J.integer(f("$.rootPlaceId")).alias("root_place_id"),
        J.number(f("$.price")).alias("price"),
        J.boolean(f("$.isPaidAccess")).alias("is_paid_access"),
    )
    payload = [c for c in DETAIL_COLUMNS if c not in ("snapshot_date", "entity_id")] + ["fetched_at"]
    return _latest(rows, ["snapshot_date", "entity_id"], ["fetched_at", "pos", "request_id"], payload)


def entity_age_days(details: DataFrame) -> DataFrame:
    """Whole days from ``created`` to the fetch of the detail row; null when unknown or future."""
    created = F.try_to_timestamp(F.col("created"))
    millis = F.unix_millis("fetched_at") - F.unix_millis(created)
    age = F.floor(millis / F.lit(86_400_000)).cast("bigint")
    return details.select("snapshot_date", "entity_id",
                          F.when(millis >= 0, age).alias("age_days"))


def flatten_votes(responses: DataFrame) -> DataFrame:
    """Up and down votes per (day, game); newest response, then later element, wins."""
    e = F.col("e")

    def votes(path: str) -> Column:
        v = J.field(e, path)
        return F.coalesce(F.floor(J.number(v)).cast("bigint"), F.lit(0).cast("bigint"))

    rows = _batch_elements(responses, "votes").select(
        "snapshot_date", "entity_id", "fetched_at", "pos", "request_id",
        votes("$.upVotes").alias("up_votes"), votes("$.downVotes").alias("down_votes"))
    return _latest(rows, ["snapshot_date", "entity_id"], ["fetched_at", "pos", "request_id"],
                   ["up_votes", "down_votes"])


def _per_target(responses: DataFrame, kind: str) -> DataFrame:
    """Responses of one per-game kind, any status, with a known target."""
    return of_kind(responses, kind, ok_only=False).filter(F.col("target_id").isNotNull())


def flatten_favorites(responses: DataFrame) -> DataFrame:
    """Favourite count per (day, game) from the newest response; failures count 0, flagged."""
    rows = _per_target(responses, "favorites").withColumn("doc", F.try_parse_json("body"))
    count = F.floor(J.number(J.field(F.col("doc"), "$.favoritesCount"))).cast("bigint")
    ok = (F.col("status") == 200) & count.isNotNull()
    rows = rows.select(
        "snapshot_date", F.col("target_id").alias("entity_id"), "fetched_at", "request_id",
        F.when(ok, count).otherwise(F.lit(0).cast("bigint")).alias("favorites_count"),
        F.coalesce(ok, F.lit(False)).alias("fetch_ok"))
    return _latest(rows, ["snapshot_date", "entity_id"], ["fetched_at", "request_id"],
                   ["favorites_count", "fetch_ok", "fetched_at"])


def flatten_place_price(responses: DataFrame) -> DataFrame:
    """Paid-access price and flag per (day, root place) from the newest place response."""
    rows = _per_target(responses, "place").withColumn("doc", F.try_parse_json("body"))
    first = J.field(F.col("doc"), "$[0]")
    price = F.when((F.col("status") == 200) & J.is_json_array(F.col("doc")),
                   J.number(J.field(first, "$.price")))
    rows = rows.select("snapshot_date", F.col("target_id").alias("place_id"), "fetched_at", "request_id",
                       price.alias("price"))
    best = _latest(rows, ["snapshot_date", "place_id"], ["fetched_at", "request_id"], ["price"])
    return best.select("snapshot_date", "place_id", "price", (F.col("price") > 0).alias("paid"))


def offer_stats(responses: DataFrame) -> DataFrame:
    """Offers on sale and their rounded mean price per (day, game), pooled over pages.

    Per page the newest successful response is used. A game whose offer
    responses on a day all failed gets a count of 0 and no price.
    """
    offers = _per_target(responses, "offers")
    games = offers.select("snapshot_date", F.col("target_id").alias("entity_id")).distinct()
    ok = parsed(offers.filter(F.col("status") == 200))
    pages = _latest(ok.select("snapshot_date", F.col("target_id").alias("entity_id"), "page",
                              "fetched_at", "request_id", "body"),
                    ["snapshot_date", "entity_id", "page"], ["fetched_at", "request_id"], ["body"])
    items = pages.select(
        "snapshot_date", "entity_id",
        F.explode(F.try_variant_get(F.try_parse_json("body"), "$.gamePasses", "array<variant>")).alias("o"))
    o = F.col("o")
    is_for_sale = J.field(o, "$.isForSale")
    flag = F.when(is_for_sale.isNotNull() & ~F.is_variant_null(is_for_sale), J.boolean(is_for_sale)) \
        .otherwise(J.boolean(J.field(o, "$.forSale")))
    on_sale = F.coalesce(flag, F.lit(False))
    price = F.coalesce(J.number(J.field(o, "$.priceInRobux")), J.number(J.field(o, "$.price")))
    stats = items.filter(on_sale).groupBy("snapshot_date", "entity_id").agg(
        F.count(F.lit(1)).alias("pass_count"), F.avg(price).alias("_mean"))
    out = games.join(stats, ["snapshot_date", "entity_id"], "left")
    return out.select(
        "snapshot_date", "entity_id",
        F.coalesce(F.col("pass_count"), F.lit(0)).cast("bigint").alias("pass_count"),
        F.floor(F.col("_mean") + F.lit(0.5)).cast("bigint").alias("avg_pass_price"))


def last_fetch(responses: DataFrame, kind: str) -> DataFrame:
    """Latest fetched_at per (day, game) over all responses of one per-game kind."""
    return _per_target(responses, kind).groupBy(
        "snapshot_date", F.col("target_id").alias("entity_id")).agg(F.max("fetched_at").alias("fetched_at"))


def resolve_paid_access(details: DataFrame, places: DataFrame) -> DataFrame:
    """Paid access and price per detail row, falling back to the root place's price."""
    p = places.select("snapshot_date", F.col("place_id").alias("root_place_id"),
                      F.col("price").alias("place_price"))
    j = details.join(p, ["snapshot_date", "root_place_id"], "left")
    paid = (F.when(F.col("price").isNotNull(), F.col("price") > 0)
            .when(F.col("place_price").isNotNull(), F.col("place_price") > 0)
            .otherwise(F.col("is_paid_access")))
    return j.select("snapshot_date", "entity_id", paid.alias("paid_access"),
                    F.coalesce("price", "place_price").alias("paid_access_price"))


def chart_with_details(ranked: DataFrame, details: DataFrame) -> DataFrame:
    """Charted games with their detail name, players and visits (defaults when missing)."""
    d = details.select("snapshot_date", "entity_id", "name", "playing", "visits")
    j = ranked.join(d, ["snapshot_date", "entity_id"], "left")
    return j.select("snapshot_date", "sort_id", "rank", "entity_id",
                    F.coalesce("name", F.lit("")).alias("name"),
                    F.coalesce("playing", F.lit(0.0)).alias("playing"),
                    F.coalesce("visits", F.lit(0.0)).alias("visits"))


def chart_churn(ranked: DataFrame) -> DataFrame:
    """Per chart and day: size, games entered and games left since the chart's previous day.

    Rows of day d are matched with the rows of the chart's previous day by
    shifting the previous day's rows forward one collected day and grouping
    on (chart, day, game): two aggregations, no pairwise join.
    """
    days = ranked.select("sort_id", "snapshot_date").distinct()
    by_chart = Window.partitionBy("sort_id").orderBy("snapshot_date")
    # One row per (chart, collected day): bounded by charts x calendar days.
    days = days.select("sort_id", "snapshot_date",
                       F.lag("snapshot_date").over(by_chart).alias("previous_date"),
                       F.lead("snapshot_date").over(by_chart).alias("next_date"))
    rows = ranked.select("sort_id", "snapshot_date", "entity_id").join(days, ["sort_id", "snapshot_date"])
    current = rows.select("sort_id", "snapshot_date", "entity_id",
                          F.lit(1).alias("now"), F.lit(0).alias("before"))
    shifted = rows.filter(F.col("next_date").isNotNull()).select(
        "sort_id", F.col("next_date").alias("snapshot_date"), "entity_id",
        F.lit(0).alias("now"), F.lit(1).alias("before"))
    marks = current.unionByName(shifted).groupBy("sort_id", "snapshot_date", "entity_id").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    counts = marks.groupBy("sort_id", "snapshot_date").agg(
        F.sum("now").cast("bigint").alias("size"),
        F.sum(F.when((F.col("now") == 1) & (F.col("before") == 0), 1).otherwise(0)).cast("bigint").alias("entered"),
        F.sum(F.when((F.col("now") == 0) & (F.col("before") == 1), 1).otherwise(0)).cast("bigint").alias("left"))
    return counts.join(days.select("sort_id", "snapshot_date", "previous_date"), ["sort_id", "snapshot_date"]) \
        .select("sort_id", "snapshot_date", "previous_date", "size", "entered", "left")
