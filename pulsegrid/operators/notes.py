"""Freshness, activity, data quality and region assignment of the monitored notes.

Input ``notes(id, note_id, created_at, updated_at, latitude, longitude,
country_id)`` is large; ``regions`` is a fixed dimension of a few hundred
boundaries, which is broadcast to the notes scan (its size does not grow with
the data).  Quality counts are one pass of ``count_if`` over the notes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.expr import DEFAULT_AS_OF, pct, trailing, ts_lit, whole_seconds
from pulsegrid.functions.geometry import in_box, polygon_strictly_contains, strictly_contains
from pulsegrid.sources.tables import read_table, table_job
from pulsegrid.functions.sqlref import normalise_module

HOUR = 3600
DAY = 86400

NOTE_COLUMNS = ["id", "note_id", "created_at", "updated_at", "latitude", "longitude", "country_id"]


def note_time(notes: DataFrame) -> Column:
    """Last change of a note: updated_at, else created_at."""
    return F.coalesce(F.col("updated_at"), F.col("created_at"))


# --------------------------------------------------------------------------- freshness


def stale_records(notes: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, older_than: int = DAY) -> DataFrame:
    """Count, oldest and newest of rows last changed before the cutoff, and the newest one's age."""
    t = note_time(notes)
    s = notes.where(t <= ts_lit(as_of - dt.timedelta(seconds=older_than)))
    return s.agg(F.count("*").alias("rows"), F.min(t).alias("oldest"), F.max(t).alias("newest")).withColumn(
        "newest_age_seconds", whole_seconds(ts_lit(as_of), F.col("newest"))
    )


STALE_RECORDS_SQL = """
SELECT count(*) AS rows, min(coalesce(updated_at, created_at)) AS oldest, max(coalesce(updated_at, created_at)) AS newest,
       floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(newest))::BIGINT AS newest_age_seconds
FROM notes WHERE coalesce(updated_at, created_at) <= TIMESTAMPTZ '2024-03-31 00:00:00+00'
"""

AGE_BANDS = (("last_hour", HOUR), ("last_24h", DAY), ("last_7d", 7 * DAY), ("last_30d", 30 * DAY))


def age_distribution(df: DataFrame, ts: str = "created_at", as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows and pct of total in exclusive age bands; a null time counts as older. One scan."""
    age = F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col(ts))
    band = None
    for name, secs in AGE_BANDS:
        cond = age < F.lit(secs * 1_000_000)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    band = band.otherwise("older")
    names = [n for n, _ in AGE_BANDS] + ["older"]
    wide = df.select(band.alias("band")).agg(
        F.count("*").alias("total"), *[F.count_if(F.col("band") == n).alias(n) for n in names]
    )
    rows = F.array(*[F.struct(F.lit(n).alias("band"), F.col(n).alias("rows")) for n in names])
    return wide.select(F.inline(rows), "total").select(
        "band", "rows", F.round(F.try_divide(F.col("rows") * 100.0, F.col("total")), 2).alias("pct")
    )


AGE_DISTRIBUTION_SQL = """
WITH b AS (SELECT CASE WHEN created_at > TIMESTAMPTZ '2024-03-31 23:00:00+00' THEN 'last_hour'
                       WHEN created_at > TIMESTAMPTZ '2024-03-31 00:00:00+00' THEN 'last_24h'
                       WHEN created_at > TIMESTAMPTZ '2024-03-25 00:00:00+00' THEN 'last_7d'
                       WHEN created_at > TIMESTAMPTZ '2024-03-02 00:00:00+00' THEN 'last_30d'
                       ELSE 'older' END AS band FROM notes)
SELECT v.band, count(b.band) AS rows, round(100.0 * count(b.band) / (SELECT count(*) FROM notes), 2) AS pct
FROM (VALUES ('last_hour'), ('last_24h'), ('last_7d'), ('last_30d'), ('older')) v(band)
LEFT JOIN b ON b.band = v.band GROUP BY v.band
"""


def activity_by_bucket(df: DataFrame, ts: str = "created_at", key: str = "note_id") -> DataFrame:
    """Rows, distinct keys and first/last time per UTC day."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.to_date(ts).alias("day"))
        .agg(F.count("*").alias("rows"), F.countDistinct(key).alias("distinct_notes"),
             F.min(ts).alias("first_at"), F.max(ts).alias("last_at"))
    )


ACTIVITY_BY_BUCKET_SQL = """
SELECT created_at::DATE AS day, count(*) AS rows, count(DISTINCT note_id) AS distinct_notes,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM notes WHERE created_at IS NOT NULL GROUP BY 1
"""


def change_counts(notes: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = HOUR) -> DataFrame:
    """Rows touched in the window, split into new and updated (created before the window)."""
    c_in = trailing("created_at", as_of, window)
    u_in = trailing("updated_at", as_of, window)
    before = F.col("created_at") <= ts_lit(as_of - dt.timedelta(seconds=window))
    return notes.agg(
        F.count_if(c_in | u_in).alias("touched"),
        F.count_if(c_in).alias("new_rows"),
        F.count_if(before & u_in).alias("updated_rows"),
    )


CHANGE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE (created_at > TIMESTAMPTZ '2024-03-31 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
                           OR (updated_at > TIMESTAMPTZ '2024-03-31 23:00:00+00' AND updated_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00')) AS touched,
       count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2024-03-31 23:00:00+00' AND created_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00') AS new_rows,
       count(*) FILTER (WHERE created_at <= TIMESTAMPTZ '2024-03-31 23:00:00+00'
                          AND updated_at > TIMESTAMPTZ '2024-03-31 23:00:00+00' AND updated_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00') AS updated_rows
FROM notes
"""


def bucket_growth(df: DataFrame, ts: str = "created_at") -> DataFrame:
    """Daily counts against the previous non-empty day: difference, ratio and pct change.

    The ``lag`` runs over the daily aggregate (one row per day), not over rows.
    """
    daily = df.where(F.col(ts).isNotNull()).groupBy(F.to_date(ts).alias("day")).agg(F.count("*").alias("rows"))
    prev = F.lag("rows").over(Window.partitionBy().orderBy("day"))
    d = daily.withColumn("prev", prev)
    r, p = F.col("rows"), F.col("prev")
    return d.select(
        "day", "rows", (r - p).alias("difference"),
        F.round(r.cast("double") / p, 2).alias("ratio"),
        F.round(100.0 * (r - p) / p, 2).alias("pct_change"),
    )


BUCKET_GROWTH_SQL = """
WITH d AS (SELECT created_at::DATE AS day, count(*) AS rows FROM notes WHERE created_at IS NOT NULL GROUP BY 1),
p AS (SELECT *, lag(rows) OVER (ORDER BY day) AS prev FROM d)
SELECT day, rows, rows - prev AS difference, round(rows / prev, 2) AS ratio,
       round(100.0 * (rows - prev) / prev, 2) AS pct_change FROM p
"""


# --------------------------------------------------------------------------- quality


def null_profile(df: DataFrame, columns: list[str] = NOTE_COLUMNS) -> DataFrame:
    """Null count of each column and the total rows, from one scan."""
    wide = df.agg(F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])
    return wide.select(F.inline(items), "rows")


NULL_PROFILE_SQL = """
SELECT column_name, nulls, (SELECT count(*) FROM notes) AS rows FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE note_id IS NULL) AS note_id,
                  count(*) FILTER (WHERE created_at IS NULL) AS created_at, count(*) FILTER (WHERE updated_at IS NULL) AS updated_at,
                  count(*) FILTER (WHERE latitude IS NULL) AS latitude, count(*) FILTER (WHERE longitude IS NULL) AS longitude,
                  count(*) FILTER (WHERE country_id IS NULL) AS country_id FROM notes)
  ON COLUMNS(*) INTO NAME column_name VALUE nulls)
"""


def completeness(df: DataFrame, required: list[str] = ("latitude", "longitude", "country_id"), ts: str = "created_at") -> DataFrame:
    """Rows with and without all required columns per creation day (null day is a group)."""
    ok = None
    for c in required:
        ok = F.col(c).isNotNull() if ok is None else ok & F.col(c).isNotNull()
    a = df.groupBy(F.to_date(ts).alias("day")).agg(F.count("*").alias("rows"), F.count_if(ok).alias("complete"))
    return a.select("day", "rows", "complete", (F.col("rows") - F.col("complete")).alias("incomplete"),
                    pct(F.col("complete"), F.col("rows")).alias("pct"))


COMPLETENESS_SQL = """
SELECT created_at::DATE AS day, count(*) AS rows,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND country_id IS NOT NULL) AS complete,
       rows - complete AS incomplete, round(100.0 * complete / rows, 2) AS pct
FROM notes GROUP BY 1
"""


def duplicate_keys(df: DataFrame, key: str = "note_id") -> DataFrame:
    """Keys on more than one row, most frequent first."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .orderBy(F.desc("occurrences"), F.asc(key))
    )


DUPLICATE_KEYS_SQL = """
SELECT note_id, count(*) AS occurrences FROM notes WHERE note_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1 ORDER BY occurrences DESC, note_id
"""


def coordinate_rules(as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, Column]:
    lat, lon = F.col("latitude"), F.col("longitude")
    lat_bad = (lat < -90) | (lat > 90)
    lon_bad = (lon < -180) | (lon > 180)
    return {
        "lat_range": lat_bad,
        "lon_range": lon_bad,
        "either_range": lat_bad | lon_bad,
        "null_coordinates": lat.isNull() | lon.isNull(),
        "future_created": F.col("created_at") > ts_lit(as_of),
        "updated_before_created": F.col("updated_at") < F.col("created_at"),
    }


def rule_violations(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Count of rows per violated predicate; a null predicate is not a violation. One scan."""
    rules = rules or coordinate_rules()
    names = list(rules)
    wide = df.agg(*[F.count_if(F.coalesce(rules[n], F.lit(False))).alias(n) for n in names])
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in names])
    return wide.select(F.inline(rows))


RULE_VIOLATIONS_SQL = """
SELECT rule, violations FROM (UNPIVOT (
  SELECT count(*) FILTER (WHERE latitude < -90 OR latitude > 90) AS lat_range,
         count(*) FILTER (WHERE longitude < -180 OR longitude > 180) AS lon_range,
         count(*) FILTER (WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180) AS either_range,
         count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_coordinates,
         count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2024-04-01 00:00:00+00') AS future_created,
         count(*) FILTER (WHERE updated_at < created_at) AS updated_before_created
  FROM notes) ON COLUMNS(*) INTO NAME rule VALUE violations)
"""


def validity_score(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Valid and invalid rows and pct valid; a null in any tested column makes a row invalid."""
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = (
        lat.between(-90, 90) & lon.between(-180, 180) & (F.col("created_at") <= ts_lit(as_of))
        & (F.col("updated_at") >= F.col("created_at"))
    )
    a = df.agg(F.count("*").alias("rows"), F.count_if(F.coalesce(valid, F.lit(False))).alias("valid"))
    return a.select("valid", (F.col("rows") - F.col("valid")).alias("invalid"), pct(F.col("valid"), F.col("rows")).alias("pct"))


VALIDITY_SCORE_SQL = """
SELECT count(*) FILTER (WHERE coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                                       AND created_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND updated_at >= created_at, false)) AS valid,
       count(*) - valid AS invalid, round(100.0 * valid / count(*), 2) AS pct
FROM notes
"""


# --------------------------------------------------------------------------- regions


def _with_region(notes: DataFrame, regions: DataFrame, cols: list[str]) -> DataFrame:
    r = regions.select(F.col("id").alias("region_id"), *cols)
    return notes.join(F.broadcast(r), notes.country_id == r.region_id, "left")


def orphans(notes: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows whose key has no parent (null keys excluded) and rows with a null key."""
    j = _with_region(notes, regions, [])
    return j.agg(
        F.count_if(F.col("country_id").isNotNull() & F.col("region_id").isNull()).alias("dangling"),
        F.count_if(F.col("country_id").isNull()).alias("unassigned"),
        F.count("*").alias("rows"),
    )


ORPHANS_SQL = """
SELECT count(*) FILTER (WHERE n.country_id IS NOT NULL AND r.id IS NULL) AS dangling,
       count(*) FILTER (WHERE n.country_id IS NULL) AS unassigned, count(*) AS rows
FROM notes n LEFT JOIN regions r ON r.id = n.country_id
"""


def _lacking(relation: str, records: DataFrame, counterparts: DataFrame) -> DataFrame:
    """How many of ``records(key)`` have no equal key in ``counterparts(key)``; keys are counted before they are joined."""
    there = counterparts.distinct().withColumn("there", F.lit(True))
    j = records.groupBy("key").agg(F.count("*").alias("n")).join(there, "key", "left")
    return j.agg(F.sum("n").alias("checked"), F.sum(F.when(F.col("there").isNull(), F.col("n"))).alias("missing")).select(
        F.lit(relation).alias("relation"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("checked", "missing")])


def missing_counterparts(alerts: DataFrame, alert_actions: DataFrame, regions: DataFrame, notes: DataFrame,
                         api_requests: DataFrame, ip_list_actions: DataFrame, db_snapshots: DataFrame) -> DataFrame:
    """One row per relation between tables: records checked, and those without the counterpart they should have.

    Actions need their alert, resolved alerts a resolve action, regions a note,
    blocked addresses an entry in the IP lists, and database locks a session of
    the same snapshot.  Codes and addresses are compared trimmed and in lower case.
    """
    word = lambda c: F.lower(F.trim(c))
    key = lambda df, c: df.select(F.col(c).alias("key"))
    address = lambda df: df.select(word("ip_address").alias("key")).where(F.col("key").isNotNull())
    own_session = F.col("lock.pid").isNotNull() & F.coalesce(F.array_contains("pids", F.col("lock.pid")), F.lit(False))
    locks = db_snapshots.select(F.explode("locks").alias("lock"), F.col("sessions.pid").alias("pids")).where(F.col("lock").isNotNull())
    return (
        _lacking("actions_without_alert", key(alert_actions, "alert_id"), key(alerts, "id"))
        .union(_lacking("resolved_without_action", key(alerts.where(word("status") == "resolved"), "id").distinct(),
                        key(alert_actions.where(word("action") == "resolve"), "alert_id")))
        .union(_lacking("regions_without_notes", key(regions, "id"), key(notes, "country_id")))
        .union(_lacking("blocked_without_list_entry", address(api_requests.where(word("event_type") == "block")).distinct(), address(ip_list_actions)))
        .union(locks.agg(F.count("*"), F.count_if(~own_session)).select(F.lit("locks_without_session"), "*"))
    )


MISSING_COUNTERPARTS_SQL = """
SELECT 'actions_without_alert' AS relation, count(*) AS checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM alerts a WHERE a.id = x.alert_id)) AS missing
FROM alert_actions x
UNION ALL
SELECT 'resolved_without_action', count(DISTINCT id),
       count(DISTINCT id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM alert_actions x WHERE x.alert_id = a.id AND lower(trim(x.action)) = 'resolve'))
FROM alerts a WHERE lower(trim(status)) = 'resolved'
UNION ALL
SELECT 'regions_without_notes', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM notes n WHERE n.country_id = r.id))
FROM regions r
UNION ALL
SELECT 'blocked_without_list_entry', count(DISTINCT lower(trim(ip_address))),
       count(DISTINCT lower(trim(ip_address))) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM ip_list_actions l WHERE lower(trim(l.ip_address)) = lower(trim(q.ip_address))))
FROM api_requests q WHERE lower(trim(event_type)) = 'block' AND ip_address IS NOT NULL
UNION ALL
SELECT 'locks_without_session', count(*), count(*) FILTER (WHERE k.pid IS NULL OR NOT coalesce(list_contains(pids, k.pid), false))
FROM (SELECT unnest(locks) AS k, list_transform(sessions, lambda s: s.pid) AS pids FROM db_snapshots) WHERE k IS NOT NULL
"""


#: Side in degrees of the map cells that narrow down the regions of a point.
CELL = 10


def located_region(notes: DataFrame, regions: DataFrame) -> DataFrame:
    """Notes with ``new_region``: the smallest id among the regions whose polygon contains them, null if none does.

    Every map cell has the list of regions that reach into it.  A note looks up
    the list of its cell and tests its point against those polygons, so notes are
    neither shuffled nor multiplied.
    """
    first = F.col("rings")[0]
    cells = lambda axis: F.sequence(
        F.floor(F.array_min(first[axis]) / CELL), F.floor(F.array_max(first[axis]) / CELL))
    by_cell = (
        regions.where(F.size(F.coalesce(first, F.array())) > 0)
        .select("id", "rings", F.explode(cells("lon")).alias("cell_x"), cells("lat").alias("ys"))
        .select("cell_x", F.explode("ys").alias("cell_y"), F.struct("id", "rings").alias("region"))
        .groupBy("cell_x", "cell_y").agg(F.collect_list("region").alias("near")))
    n = notes.withColumn("cell_x", F.floor(F.col("longitude") / CELL)).withColumn("cell_y", F.floor(F.col("latitude") / CELL))
    inside = strictly_contains("r.rings", "longitude", "latitude")
    return n.join(F.broadcast(by_cell), ["cell_x", "cell_y"], "left").withColumn(
        "new_region", F.expr(f"array_min(transform(filter(near, r -> {inside}), r -> r.id))")).drop("cell_x", "cell_y", "near")


def region_reassignment(notes: DataFrame, regions: DataFrame) -> DataFrame:
    """Located notes whose stored region is not the one that contains them."""
    located = notes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("id", "country_id", "latitude", "longitude")
    return located_region(located, regions).where(~F.col("country_id").eqNullSafe(F.col("new_region"))).select(
        "id", F.col("country_id").alias("old_region"), "new_region")


def write_reassigned(notes: DataFrame, regions: DataFrame, path: str) -> None:
    """Write the notes with their new regions as a new table; notes without a position keep theirs."""
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    moved = located_region(notes, regions).withColumn("country_id", F.when(placed, F.col("new_region")).otherwise(F.col("country_id")))
    moved.select(*notes.columns).write.mode("errorifexists").parquet(path)


def spatial_mismatch(notes: DataFrame, regions: DataFrame) -> DataFrame:
    """Located notes outside their assigned region by bounding box or by polygon."""
    r = regions.select(
        F.col("id").alias("region_id"), "min_latitude", "max_latitude", "min_longitude", "max_longitude", "rings"
    )
    located = notes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("country_id").isNotNull())
    j = located.join(F.broadcast(r), located.country_id == r.region_id, "inner")
    box_out = ~in_box(F.col("latitude"), F.col("longitude"))
    poly_out = ~polygon_strictly_contains("rings", "longitude", "latitude")
    return (
        j.select("id", "country_id", box_out.alias("box_outside"), poly_out.alias("polygon_outside"))
        .where(F.col("box_outside") | F.col("polygon_outside"))
    )


def stale_assignments(notes: DataFrame, regions: DataFrame) -> DataFrame:
    """Located notes last changed strictly before their region's boundary was."""
    r = regions.select(F.col("id").alias("region_id"), F.col("updated_at").alias("region_updated_at"))
    located = notes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    j = located.join(F.broadcast(r), located.country_id == r.region_id, "inner")
    t = note_time(j)
    return j.where(t < F.col("region_updated_at")).select("id", "country_id", t.alias("note_time"), "region_updated_at")


STALE_ASSIGNMENTS_SQL = """
SELECT n.id, n.country_id, coalesce(n.updated_at, n.created_at) AS note_time, r.updated_at AS region_updated_at
FROM notes n JOIN regions r ON r.id = n.country_id
WHERE n.latitude IS NOT NULL AND n.longitude IS NOT NULL AND coalesce(n.updated_at, n.created_at) < r.updated_at
"""


def region_distribution(notes: DataFrame, regions: DataFrame, k: int = 20) -> DataFrame:
    """Top regions by notes, empty ones included, as pct of all notes including unassigned.

    Notes are pre-aggregated by region id before meeting the region table, so
    only one row per id crosses the join.
    """
    counts = notes.groupBy("country_id").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    r = regions.select(F.col("id").alias("region_id"), "name")
    j = r.join(counts, r.region_id == counts.country_id, "left").select(
        "region_id", "name", F.coalesce("n", F.lit(0)).cast("long").alias("notes")
    )
    top = j.orderBy(F.desc("notes"), F.asc("region_id")).limit(k).withColumn("is_region", F.lit(True))
    both = top.unionByName(
        total.select(F.lit(None).cast("int").alias("region_id"), F.lit(None).cast("string").alias("name"),
                     F.col("total").cast("long").alias("notes"), F.lit(False).alias("is_region"))
    )
    t = F.max(F.when(~F.col("is_region"), F.col("notes"))).over(Window.partitionBy())
    return both.withColumn("total", t).where("is_region").select(
        "region_id", "name", "notes", pct(F.col("notes"), F.col("total")).alias("pct")
    )


REGION_DISTRIBUTION_SQL = """
SELECT r.id AS region_id, r.name, count(n.id) AS notes, round(100.0 * count(n.id) / (SELECT count(*) FROM notes), 2) AS pct
FROM regions r LEFT JOIN notes n ON n.country_id = r.id
GROUP BY 1, 2 ORDER BY notes DESC, region_id LIMIT 20
"""


def assignment_health(notes: DataFrame, regions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row: boundary age and assigned, unassigned, dangling and out-of-range counts.

    Region rows and joined note rows are unioned and reduced by one aggregate.
    """
    j = _with_region(notes, regions, []).select(
        F.lit(True).alias("is_note"), "country_id", "region_id", "latitude", "longitude",
        F.lit(None).cast("timestamp").alias("region_updated_at"),
    )
    rr = regions.select(
        F.lit(False).alias("is_note"), F.lit(None).cast("int").alias("country_id"), F.lit(None).cast("int").alias("region_id"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
        F.col("updated_at").alias("region_updated_at"),
    )
    u = j.unionByName(rr)
    n = F.col("is_note")
    lat, lon = F.col("latitude"), F.col("longitude")
    a = u.agg(
        F.max("region_updated_at").alias("newest_boundary"),
        F.count_if(n & F.col("region_id").isNotNull()).alias("assigned"),
        F.count_if(n & F.col("country_id").isNull()).alias("unassigned"),
        F.count_if(n & F.col("country_id").isNotNull() & F.col("region_id").isNull()).alias("dangling"),
        F.count_if(n & ((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180))).alias("out_of_range"),
        F.count_if(n).alias("rows"),
    )
    age = F.round((F.unix_micros(ts_lit(as_of)) - F.unix_micros("newest_boundary")) / 3.6e9).cast("long")
    return a.select(age.alias("boundary_age_hours"), "assigned", "unassigned", "dangling", "out_of_range",
                    pct(F.col("unassigned"), F.col("rows")).alias("unassigned_pct"))


ASSIGNMENT_HEALTH_SQL = """
SELECT round((epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch((SELECT max(updated_at) FROM regions))) / 3600)::BIGINT AS boundary_age_hours,
       count(*) FILTER (WHERE r.id IS NOT NULL) AS assigned, count(*) FILTER (WHERE n.country_id IS NULL) AS unassigned,
       count(*) FILTER (WHERE n.country_id IS NOT NULL AND r.id IS NULL) AS dangling,
       count(*) FILTER (WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180) AS out_of_range,
       round(100.0 * unassigned / count(*), 2) AS unassigned_pct
FROM notes n LEFT JOIN regions r ON r.id = n.country_id
"""


def composite_quality_score(notes: DataFrame, regions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Integer quality score from validity checks, orphan count and data age."""
    j = _with_region(notes, regions, [])
    lat, lon = F.col("latitude"), F.col("longitude")
    t = F.greatest(
        F.when(F.col("created_at") <= ts_lit(as_of), F.col("created_at")),
        F.when(F.col("updated_at") <= ts_lit(as_of), F.col("updated_at")),
    )
    a = j.agg(
        F.count_if((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)).alias("bad_range"),
        F.count_if(F.col("updated_at") < F.col("created_at")).alias("bad_order"),
        F.count_if(F.col("country_id").isNotNull() & F.col("region_id").isNull()).alias("orphans"),
        F.max(t).alias("newest"),
    )
    v = (F.when(F.col("bad_range") == 0, 1).otherwise(0) + F.when(F.col("bad_order") == 0, 1).otherwise(0)) * 50
    o = F.greatest(F.lit(70), F.lit(100) - F.expr("orphans div 100"))
    age = whole_seconds(ts_lit(as_of), F.col("newest"))
    f = F.when(age <= 3600, F.lit(100)).otherwise(F.greatest(F.lit(80), F.lit(100) - F.floor((age - 3600) / 360)))
    s = a.select(v.cast("int").alias("validity"), o.cast("int").alias("orphan_score"), f.cast("int").alias("freshness"))
    return s.withColumn("score", F.expr("(50 * validity + 30 * orphan_score + 20 * freshness) div 100").cast("int"))


COMPOSITE_QUALITY_SCORE_SQL = """
WITH a AS (
  SELECT count(*) FILTER (WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180) AS bad_range,
         count(*) FILTER (WHERE n.updated_at < n.created_at) AS bad_order,
         count(*) FILTER (WHERE n.country_id IS NOT NULL AND r.id IS NULL) AS orphans,
         max(greatest(CASE WHEN n.created_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN n.created_at END,
                      CASE WHEN n.updated_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN n.updated_at END)) AS newest
  FROM notes n LEFT JOIN regions r ON r.id = n.country_id),
b AS (SELECT 50 * ((bad_range = 0)::INT + (bad_order = 0)::INT) AS validity,
             greatest(70, 100 - orphans // 100) AS orphan_score,
             floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(newest))::BIGINT AS age FROM a)
SELECT validity::INTEGER AS validity, orphan_score::INTEGER AS orphan_score,
       (CASE WHEN age <= 3600 THEN 100 ELSE greatest(80, 100 - (age - 3600) // 360) END)::INTEGER AS freshness,
       ((50 * validity + 30 * orphan_score + 20 * freshness) // 100)::INTEGER AS score
FROM b
"""


def validation_suite(checks: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Named violation DataFrames to status (1 pass, 0 fail) and issue-count metric samples."""
    parts = []
    for name, viol in checks.items():
        c = viol.agg(F.count("*").alias("issues"))
        parts.append(c.select(
            F.lit(name).alias("check_name"), "issues",
            F.when(F.col("issues") == 0, 1).otherwise(0).alias("status"),
            ts_lit(as_of).alias("ts"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def note_checks(notes: DataFrame, regions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The default validation checks over the notes: each is the DataFrame of violating rows."""
    rules = coordinate_rules(as_of)
    return {
        "coordinates_in_range": notes.where(F.coalesce(rules["either_range"], F.lit(False))),
        "created_not_in_future": notes.where(F.coalesce(rules["future_created"], F.lit(False))),
        "updated_after_created": notes.where(F.coalesce(rules["updated_before_created"], F.lit(False))),
        "region_exists": notes.where(F.col("country_id").isNotNull()).join(
            F.broadcast(regions.select(F.col("id").alias("country_id"))), "country_id", "left_anti"),
        "unique_note_id": duplicate_keys(notes),
    }


# --------------------------------------------------------------------------- table freshness


def table_freshness(times: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per table: newest time not after ``as_of``, age, rows, recent rows and freshness band.

    ``times`` holds ``(table_name, t)``, one row per source row; all tables are
    reduced by one grouped aggregate.
    """
    t = F.col("t")
    a = times.groupBy("table_name").agg(
        F.max(F.when(t <= ts_lit(as_of), t)).alias("newest"),
        F.count("*").alias("rows"),
        F.count_if(trailing(t, as_of, HOUR)).alias("recent_1h"),
        F.count_if(trailing(t, as_of, DAY)).alias("recent_24h"),
    )
    age = whole_seconds(ts_lit(as_of), F.col("newest"))
    band = (
        F.when(F.col("age_seconds") < 3600, "FRESH").when(F.col("age_seconds") < 7200, "STALE")
        .when(F.col("age_seconds") < 86400, "VERY_STALE").otherwise("CRITICAL")
    )
    return a.select("table_name", "newest", age.alias("age_seconds"), "rows", "recent_1h", "recent_24h").withColumn("band", band)


def monitored_times(spark: SparkSession, base: str) -> DataFrame:
    """The time column of each monitored table as ``(table_name, t)``."""
    n = read_table(spark, base, "notes").select(F.lit("notes").alias("table_name"), F.greatest("updated_at", "created_at").alias("t"))
    j = read_table(spark, base, "job_runs").select(F.lit("job_runs").alias("table_name"), F.col("execution_time").alias("t"))
    m = read_table(spark, base, "metric_samples").select(F.lit("metric_samples").alias("table_name"), F.col("ts").alias("t"))
    a = read_table(spark, base, "api_requests").select(F.lit("api_requests").alias("table_name"), F.col("ts").alias("t"))
    return n.unionByName(j).unionByName(m).unionByName(a)


TABLE_FRESHNESS_SQL = """
WITH t AS (SELECT 'notes' AS table_name, greatest(updated_at, created_at) AS t FROM notes
           UNION ALL SELECT 'job_runs', execution_time FROM job_runs
           UNION ALL SELECT 'metric_samples', ts FROM metric_samples
           UNION ALL SELECT 'api_requests', ts FROM api_requests),
a AS (SELECT table_name, max(t) FILTER (WHERE t <= TIMESTAMPTZ '2024-04-01 00:00:00+00') AS newest, count(*) AS rows,
             count(*) FILTER (WHERE t > TIMESTAMPTZ '2024-03-31 23:00:00+00' AND t <= TIMESTAMPTZ '2024-04-01 00:00:00+00') AS recent_1h,
             count(*) FILTER (WHERE t > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND t <= TIMESTAMPTZ '2024-04-01 00:00:00+00') AS recent_24h
      FROM t GROUP BY 1)
SELECT table_name, newest, floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(newest))::BIGINT AS age_seconds,
       rows, recent_1h, recent_24h,
       CASE WHEN age_seconds < 3600 THEN 'FRESH' WHEN age_seconds < 7200 THEN 'STALE'
            WHEN age_seconds < 86400 THEN 'VERY_STALE' ELSE 'CRITICAL' END AS band
FROM a
"""


def sync_gap(upstream: DataFrame, notes: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, limit: int = HOUR) -> DataFrame:
    """Gap between the newest record the upstream API reported and the newest stored note.

    ``upstream`` holds ``(ts, records, newest)`` per API response.  Above
    ``limit`` seconds, missing records are estimated as round(records per
    request x gap / 60).  Also counts stored notes within an hour of the newest.
    The per-source maxima are scalar subqueries, evaluated once.
    """
    up = upstream.where(F.col("ts") <= ts_lit(as_of))
    st = notes.where(F.col("created_at") <= ts_lit(as_of))
    newest_up = up.agg(F.max("newest")).scalar()
    per_request = up.agg(F.avg(F.col("records").cast("double"))).scalar()
    newest_st = st.agg(F.max("created_at")).scalar()
    a = st.agg(F.count_if(F.col("created_at") > newest_st - F.expr("INTERVAL 1 HOUR")).alias("recent_rows")).select(
        newest_up.alias("newest_upstream"), newest_st.alias("newest_stored"), per_request.alias("records_per_request"),
        "recent_rows")
    gap = F.floor(F.abs(F.unix_micros("newest_upstream") - F.unix_micros("newest_stored")) / 1_000_000).cast("long")
    a = a.withColumn("gap_seconds", gap)
    est = F.when(F.col("gap_seconds") > limit, F.round(F.col("records_per_request") * F.col("gap_seconds") / 60).cast("long")).otherwise(0)
    return a.withColumn("estimated_missing", est)


def sync_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Upstream API (from its response log lines) against the stored notes at 2024-04-01."""
    from pulsegrid.operators.logs import upstream_batches
    from pulsegrid.sources.logs import log_records

    return sync_gap(upstream_batches(log_records(read_table(spark, base, "log_lines"))), read_table(spark, base, "notes"))


# --------------------------------------------------------------------------- table-level jobs


def _notes(fn):
    return table_job(fn, ['notes'])


def _notes_regions(fn):
    return table_job(fn, ['notes', 'regions'])


stale_records_report = _notes(stale_records)
age_distribution_report = _notes(age_distribution)
activity_by_bucket_report = _notes(activity_by_bucket)
change_counts_report = _notes(change_counts)
bucket_growth_report = _notes(bucket_growth)
null_profile_report = _notes(null_profile)
completeness_report = _notes(completeness)
duplicate_keys_report = _notes(duplicate_keys)
rule_violations_report = _notes(rule_violations)
validity_score_report = _notes(validity_score)
orphans_report = _notes_regions(orphans)
spatial_mismatch_report = _notes_regions(spatial_mismatch)
region_reassignment_report = _notes_regions(region_reassignment)
stale_assignments_report = _notes_regions(stale_assignments)
region_distribution_report = _notes_regions(region_distribution)
assignment_health_report = _notes_regions(assignment_health)
composite_quality_score_report = _notes_regions(composite_quality_score)


def validation_suite_report(spark: SparkSession, base: str) -> DataFrame:
    notes = read_table(spark, base, "notes")
    regions = read_table(spark, base, "regions")
    return validation_suite(note_checks(notes, regions))


def missing_counterparts_report(spark: SparkSession, base: str) -> DataFrame:
    """Records without their counterpart in another table, per relation."""
    names = ("alerts", "alert_actions", "regions", "notes", "api_requests", "ip_list_actions", "db_snapshots")
    return missing_counterparts(*[read_table(spark, base, t) for t in names])


def table_freshness_report(spark: SparkSession, base: str) -> DataFrame:
    return table_freshness(monitored_times(spark, base))


normalise_module(globals())
