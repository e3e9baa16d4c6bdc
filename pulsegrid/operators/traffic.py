"""API traffic protection: event intake, IP lists, rate limits, flood and abuse detection.

The busiest IP can hold a large share of all events, so no operator here puts
all events of one IP (or one rate-limit identifier) into one task:

* trailing-window counts (rate limits) are computed per (identifier, window
  bucket) with the previous bucket copied in as context rows, so a window
  partition never holds more than two buckets of one identifier;
* the as-of lookup of IP list state uses per (IP, minute) partitions, seeded with
  the state at the start of the minute from a small per-IP table of change points;
* detectors are grouped aggregates with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.batches import SEGMENT_OUT, flatten_ranges
from pulsegrid.functions.expr import DEFAULT_AS_OF, MICROS, blank, bucket_floor, count_at_most, days_covering, hour_ceil, hour_floor, ipct, norm, trailing, ts_lit
from pulsegrid.sources.tables import read_table, table_job
from pulsegrid.functions.sqlref import normalise_module

MINUTE = 60
HOUR = 3600
DAY = 86400
WEEK = 7 * DAY

EVENT_TYPES = ["rate_limit", "ddos", "abuse", "block", "unblock"]
LIST_TYPES = ["whitelist", "blacklist", "temp_block"]

IPV4 = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"
IPV6 = r"^[0-9A-Fa-f]{0,4}(:[0-9A-Fa-f]{0,4}){1,7}$"


def valid_ip(ip: Column) -> Column:
    """Four dot-separated decimal octets 0-255, or 2 to 8 colon-separated groups of 0-4 hex digits."""
    v4 = ip.rlike(IPV4) & F.forall(F.split(ip, r"\."), lambda o: o.cast("int") <= 255)
    return F.coalesce(v4 | ip.rlike(IPV6), F.lit(False))


def events(requests: DataFrame) -> DataFrame:
    """Normalised event view for the detectors: type lower-cased, IP trimmed, null IP or time skipped."""
    return requests.withColumn("event_type", norm("event_type")).withColumn("ip_address", F.trim("ip_address")).where(
        F.col("ip_address").isNotNull() & F.col("ts").isNotNull())


# --------------------------------------------------------------------------- intake


def identifier(api_key: Column, ip: Column, endpoint: Column) -> Column:
    """Rate-limit identity: ``api_key:<key>``, else ``<ip>:<endpoint>``, else the IP."""
    return (
        F.when(~blank(api_key), F.concat(F.lit("api_key:"), api_key))
        .when(~blank(endpoint), F.concat(ip, F.lit(":"), endpoint))
        .otherwise(ip)
    )


def _checked_events(raw: DataFrame) -> DataFrame:
    """Events with their type and IP normalised as ``et`` and ``ip``, and the reason to reject them or null."""
    r = raw.withColumn("et", norm("event_type")).withColumn("ip", F.trim("ip_address"))
    reason = (
        F.when(~F.coalesce(F.col("et").isin(EVENT_TYPES), F.lit(False)), "invalid_type")
        .when(F.col("ip").isNull(), "missing_ip")
        .when(~valid_ip(F.col("ip")), "invalid_ip")
        .when(F.col("ts").isNull(), "missing_ts")
    )
    return r.withColumn("reject_reason", reason)


def valid_events(raw: DataFrame) -> DataFrame:
    """Valid events, normalised and with identifier; copies stay."""
    return _checked_events(raw).where(F.col("reject_reason").isNull()).select(
        "id", F.col("et").alias("event_type"), F.col("ip").alias("ip_address"), "endpoint", "user_agent", "http_status",
        F.coalesce("request_count", F.lit(1)).alias("request_count"),
        identifier(F.col("api_key"), F.col("ip"), F.col("endpoint")).alias("identifier"), "ts",
    )


def ingest_security_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into valid rows (normalised, with identifier) and rejected rows with a reason, without copies."""
    distinct = raw.dropDuplicates(["id"])
    return valid_events(distinct), _checked_events(distinct).where(F.col("reject_reason").isNotNull()).drop("et", "ip")


# --------------------------------------------------------------------------- IP lists


def _actions(actions: DataFrame) -> DataFrame:
    return actions.select(
        "seq", F.trim("ip_address").alias("ip_address"), norm("action").alias("action"), norm("list_type").alias("list_type"),
        "reason", "ts", "expires_at", "actor",
    )


LIST_STATE_FIELDS = ["last_add", "rm_whitelist", "rm_blacklist", "rm_temp_block", "unblock"]


def _list_state_aggs(order_frame=None) -> list[Column]:
    """Aggregates whose values determine the list entry after replaying a set of actions."""
    a, t, s = F.col("action"), F.col("list_type"), F.col("seq")
    add = (a == "add") & t.isin(LIST_TYPES)
    entry = F.struct(s.alias("seq"), t.alias("list_type"), F.col("reason"), F.col("ts").alias("created_at"),
                     F.col("expires_at"), F.col("actor").alias("created_by"))
    specs = list(zip([
        F.max(F.when(add, entry)),
        F.max(F.when((a == "remove") & (t == "whitelist"), s)),
        F.max(F.when((a == "remove") & (t == "blacklist"), s)),
        F.max(F.when((a == "remove") & (t == "temp_block"), s)),
        F.max(F.when(a == "unblock", s)),
    ], LIST_STATE_FIELDS))
    if order_frame is None:
        return [c.alias(n) for c, n in specs]
    return [c.over(order_frame).alias(n) for c, n in specs]


def _entry_from_state() -> Column:
    la = F.col("last_add")
    lt, ls = la["list_type"], la["seq"]

    def gone(c: str) -> Column:
        return F.coalesce(F.col(c) > ls, F.lit(False))

    cleared = (
        ((lt == "whitelist") & gone("rm_whitelist"))
        | ((lt == "blacklist") & (gone("rm_blacklist") | gone("unblock")))
        | ((lt == "temp_block") & (gone("rm_temp_block") | gone("unblock")))
    )
    return F.when(la.isNotNull() & ~cleared, la)


def apply_ip_actions(actions: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Current list entry per IP after replaying the actions in seq order (optionally those up to ``as_of``).

    Only the last add matters, and it survives unless a later remove of its
    type, or a later unblock of a block, clears it; one grouped aggregate
    computes both, with no ordering of the actions.
    """
    a = _actions(actions)
    if as_of is not None:
        a = a.where(F.col("ts") <= ts_lit(as_of))
    st = a.groupBy("ip_address").agg(*_list_state_aggs())
    e = st.select("ip_address", _entry_from_state().alias("e")).where(F.col("e").isNotNull())
    return e.select("ip_address", "e.list_type", "e.reason", "e.created_at", "e.expires_at", "e.created_by")


IP_LISTS_SQL = """
WITH a AS (SELECT seq, trim(ip_address) AS ip, lower(trim(action)) AS action, lower(trim(list_type)) AS lt, reason, ts, expires_at, actor
           FROM ip_list_actions),
l AS (SELECT ip, arg_max_null((seq, lt, reason, ts, expires_at, actor), seq) FILTER (WHERE action = 'add' AND lt IN ('whitelist', 'blacklist', 'temp_block')) AS la,
             max(seq) FILTER (WHERE action = 'remove' AND lt = 'whitelist') AS rw,
             max(seq) FILTER (WHERE action = 'remove' AND lt = 'blacklist') AS rb,
             max(seq) FILTER (WHERE action = 'remove' AND lt = 'temp_block') AS rt,
             max(seq) FILTER (WHERE action = 'unblock') AS ub FROM a GROUP BY ip)
SELECT ip AS ip_address, la[2] AS list_type, la[3] AS reason, la[4] AS created_at, la[5] AS expires_at, la[6] AS created_by
FROM l WHERE la IS NOT NULL
  AND NOT ((la[2] = 'whitelist' AND coalesce(rw > la[1], false))
        OR (la[2] = 'blacklist' AND (coalesce(rb > la[1], false) OR coalesce(ub > la[1], false)))
        OR (la[2] = 'temp_block' AND (coalesce(rt > la[1], false) OR coalesce(ub > la[1], false))))
"""


def ip_audit_events(actions: DataFrame) -> DataFrame:
    """Block and unblock audit events of the list changes, as security event rows."""
    a = _actions(actions)
    blocks = a.where((F.col("action") == "add") & F.col("list_type").isin("blacklist", "temp_block")).select(
        F.concat(F.lit("list-"), F.col("seq").cast("string")).alias("id"), F.lit("block").alias("event_type"), "ip_address", "ts")
    unblocks = a.where(F.col("action") == "unblock").select(
        F.concat(F.lit("list-"), F.col("seq").cast("string")).alias("id"), F.lit("unblock").alias("event_type"), "ip_address", "ts")
    return blocks.unionByName(unblocks)


def list_change_points(actions: DataFrame) -> DataFrame:
    """List entry of each IP right after each distinct action time: ``(ip_address, point_ts, state)``.

    ``state.has`` is false when the IP has no entry at that time.
    """
    a = _actions(actions).withColumn("_day", F.date_trunc("DAY", "ts"))
    # The state aggregates are maxima, so a running max per (IP, day) combined with
    # the maxima of the IP's earlier days equals the running max over all its actions.
    w = Window.partitionBy("ip_address", "_day").orderBy(F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, 0)
    names = LIST_STATE_FIELDS
    s = a.select("ip_address", "ts", "_day", *_list_state_aggs(w))
    days = a.groupBy("ip_address", "_day").agg(*_list_state_aggs())
    before = Window.partitionBy("ip_address").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = days.select("ip_address", "_day", *[F.max(n).over(before).alias(f"_c_{n}") for n in names])
    s, c = s.alias("s"), carry.alias("c")
    same = [F.col(f"s.{k}").eqNullSafe(F.col(f"c.{k}")) for k in ("ip_address", "_day")]
    s = s.join(c, same, "left").select(
        F.col("s.ip_address").alias("ip_address"), F.col("s.ts").alias("ts"),
        *[F.greatest(f"s.{n}", f"c._c_{n}").alias(n) for n in names])
    e = _entry_from_state()
    return s.select("ip_address", F.col("ts").alias("point_ts"),
                    F.struct(e.isNotNull().alias("has"), e.alias("entry")).alias("state")).dropDuplicates(["ip_address", "point_ts"])


def tag_ip_status(df: DataFrame, actions: DataFrame, ip: str = "ip_address", ts: str = "ts", key: str = "id",
                  bucket_seconds: int = MINUTE, seen: DataFrame | None = None) -> DataFrame:
    """Add ``status`` (WHITELISTED, BLOCKED, NORMAL) and ``list_type`` from the lists live at each row's time.

    The list state at time t is the replay of all actions with ts <= t; an
    entry is live if its expiry is null or strictly later than t.  Each input
    row travels as a payload through one time-ordered union per (IP, bucket)
    with the bucket's seed state and change points, so the input is scanned for
    the bucket keys and once more for the rows, and never joined back.  Buckets
    are ``bucket_seconds`` long (a minute), so a busy IP's events spread over
    one task per minute.  The seed state of a bucket is found per (IP, day),
    with the last change point of the IP's earlier days carried in.  Rows whose
    IP was never on a list are NORMAL and take no part in any of that.

    ``seen`` is for a ``df`` that is costly to compute twice: rows with at least
    its IPs and times, such as those before copies were dropped, from which the
    bucket keys are taken instead.
    """
    pts = list_change_points(actions)
    listed = _actions(actions).select(F.col("ip_address").alias(ip)).where(F.col(ip).isNotNull()).distinct()
    others = df.join(listed, ip, "left_anti").select(*df.columns, F.lit("NORMAL").alias("status"), F.lit(None).cast("string").alias("list_type"))
    df = df.join(listed, ip, "left_semi").select(*df.columns)
    state_t = pts.schema["state"].dataType
    payload_t = df.select(F.struct(*df.columns).alias("p")).schema["p"].dataType
    seen = df if seen is None else seen.join(listed, ip, "left_semi")
    keys = seen.select(F.col(ip).alias("_ip"), bucket_floor(ts, bucket_seconds).alias("_h")).where(F.col("_h").isNotNull()).distinct()
    # State at the start of each bucket that has events: the last change point strictly before it.
    seed = keys.select("_ip", F.col("_h").alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast(state_t).alias("_st"), "_h").unionByName(
        pts.select(F.col("ip_address").alias("_ip"), F.col("point_ts").alias("_t"), F.lit(1).alias("_kind"), F.col("state").alias("_st"),
                   F.lit(None).cast("timestamp").alias("_h")))
    # Carried per (IP, day): the last point earlier in the day, else the last point of the IP's earlier days.
    seed = seed.withColumn("_d", F.date_trunc("DAY", "_t"))
    wi = Window.partitionBy("_ip", "_d").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    seed = seed.withColumn("_carry", F.last("_st", ignorenulls=True).over(wi)).where(F.col("_kind") == 0)
    day_last = pts.groupBy(F.col("ip_address").alias("_ip"), F.date_trunc("DAY", "point_ts").alias("_d")).agg(
        F.coalesce(F.max_by("state", "point_ts"), F.first("state", ignorenulls=True)).alias("_last"))
    days = keys.select("_ip", F.date_trunc("DAY", "_h").alias("_d")).distinct().join(day_last, ["_ip", "_d"], "full")
    before = Window.partitionBy("_ip").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    prior = days.select("_ip", "_d", F.last("_last", ignorenulls=True).over(before).alias("_prior"))
    seed = seed.join(prior, ["_ip", "_d"], "left").select("_ip", "_h", F.coalesce("_carry", "_prior").alias("_st"))
    none = F.lit(None).cast(payload_t)
    in_bucket_pts = pts.select(F.col("ip_address").alias("_ip"), bucket_floor("point_ts", bucket_seconds).alias("_h"), F.col("point_ts").alias("_t"),
                             F.lit(1).alias("_kind"), F.col("state").alias("_st"), none.alias("_p")).join(keys, ["_ip", "_h"], "left_semi")
    rows = (
        seed.select("_ip", "_h", F.col("_h").alias("_t"), F.lit(0).alias("_kind"), "_st", none.alias("_p"))
        .unionByName(in_bucket_pts)
        .unionByName(df.select(F.col(ip).alias("_ip"), bucket_floor(ts, bucket_seconds).alias("_h"), F.col(ts).alias("_t"), F.lit(2).alias("_kind"),
                               F.lit(None).cast(state_t).alias("_st"), F.struct(*df.columns).alias("_p")))
    )
    wh = Window.partitionBy("_ip", "_h").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    tagged = rows.withColumn("_cur", F.last("_st", ignorenulls=True).over(wh)).where(F.col("_kind") == 2)
    e = F.col("_cur.entry")
    live = F.coalesce(F.col("_cur.has"), F.lit(False)) & (e["expires_at"].isNull() | (e["expires_at"] > F.col("_t")))
    lt = F.when(live, e["list_type"])
    status = F.when(lt == "whitelist", "WHITELISTED").when(lt.isin("blacklist", "temp_block"), "BLOCKED").otherwise("NORMAL")
    return tagged.select(*[F.col("_p")[c].alias(c) for c in df.columns], status.alias("status"), lt.alias("list_type")).unionByName(others)


def list_history(actions: DataFrame) -> DataFrame:
    """Every change of an IP's list entry in one row per IP: ``ip_address, since, entries``, both arrays in time order.

    The entry from ``since[i]`` on is ``entries[i]``, null when the IP is on no list.  It serves lookups row by
    row, as in streams; actions that leave an entry as it was take no room.
    """
    pts = list_change_points(actions).select("ip_address", F.struct(F.col("point_ts").alias("ts"), F.col("state.entry").alias("entry")).alias("p"))
    pts = pts.where(F.col("ip_address").isNotNull() & F.col("p.ts").isNotNull())
    before = F.lag("p.entry").over(Window.partitionBy("ip_address").orderBy("p.ts"))
    pts = pts.withColumn("before", before).where(~F.col("p.entry").eqNullSafe(F.col("before")))
    h = pts.groupBy("ip_address").agg(F.array_sort(F.collect_list("p")).alias("h"))
    return h.select("ip_address", F.col("h.ts").alias("since"), F.col("h.entry").alias("entries"))


def live_status(ts: Column) -> Column:
    """WHITELISTED, BLOCKED or NORMAL at ``ts``, for rows joined with :func:`list_history`."""
    n = count_at_most("since", ts)
    entry = F.when(n > 0, F.try_element_at("entries", n))
    live = entry["expires_at"].isNull() | (entry["expires_at"] > ts)
    return F.when(live & (entry["list_type"] == "whitelist"), "WHITELISTED").when(
        live & entry["list_type"].isin("blacklist", "temp_block"), "BLOCKED").otherwise("NORMAL")


def ip_status(requests: DataFrame, actions: DataFrame) -> DataFrame:
    """Each distinct event tagged WHITELISTED, BLOCKED or NORMAL from the lists live at its time."""
    r = requests.dropDuplicates(["id"]).select("id", F.trim("ip_address").alias("ip_address"), "ts")
    return tag_ip_status(r, actions).select("id", "ip_address", "status", "list_type")


# --------------------------------------------------------------------------- rate limits

LIMITS = {"api_key": 100, "ip_endpoint": 200, "ip": 60}


#: Windows of time whose rows of a key are sent to the same task.
SPAN = 10


def _span(ts: Column, window: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(SPAN * window * MICROS)).cast("long")


def by_span(df: DataFrame, key: str, ts: str, window: int) -> DataFrame:
    """``df`` dealt out by key and ``_span`` of ``SPAN`` windows; the rows of a span's last window also go to the next span."""
    t = F.col(ts)
    reaches = F.sequence(_span(t, window), _span(F.timestamp_micros(F.unix_micros(t) + window * MICROS), window))
    return df.withColumn("_span", F.explode(F.coalesce(reaches, F.array(F.lit(None).cast("long"))))).repartition(key, "_span")


def trailing_prior_count(df: DataFrame, key: str, ts: str, tiebreak: str, counted: Column, window: int) -> DataFrame:
    """Add ``prior``: rows of the same key strictly earlier in (ts, tiebreak) order with ts in (ts - W, ts].

    Only rows where ``counted`` is true are counted.  Rows are bucketed by W.
    Each row enters its own bucket and leaves in the next one, W later; only
    entries carry the row's columns.  The count is what the bucket before left
    behind, plus entries, minus exits up to the row: one running sum per (key,
    bucket), linear in its rows.  A task gets whole spans of buckets, so few
    rows are sent twice for the bucket after theirs.
    """
    w_us = window * MICROS
    us = F.unix_micros(ts)
    b = F.floor(us / F.lit(w_us)).cast("long")
    row = F.struct(*[F.col(c) for c in df.columns if c != key])
    u = by_span(df, key, ts, window).select(key, "_span", F.coalesce(counted, F.lit(False)).cast("long").alias("_c"), F.inline(F.array(
        F.struct(b.alias("_b"), us.alias("_at"), F.lit(1).alias("_own"), row.alias("_row")),
        F.struct((b + 1).alias("_b"), (us + w_us).alias("_at"), F.lit(0).alias("_own"), F.lit(None).alias("_row")))))
    u = u.where(F.floor(F.col("_b") / SPAN).eqNullSafe(F.col("_span")))
    ordered = Window.partitionBy(key, "_span", "_b").orderBy("_at", "_own", f"_row.{tiebreak}")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # ordered too, so that one sort serves both
    left_behind = F.sum(F.when(F.col("_own") == 0, F.col("_c")).otherwise(0)).over(whole)
    running = F.sum(F.when(F.col("_own") == 0, -F.col("_c")).otherwise(F.col("_c"))).over(before)
    u = u.withColumn("prior", left_behind + F.coalesce(running, F.lit(0))).where(F.col("_own") == 1)
    return u.select(*[F.col(c) if c == key else F.col("_row")[c].alias(c) for c in df.columns], "prior")


def rate_limit_decisions(requests: DataFrame, actions: DataFrame, window: int = MINUTE, burst: int = 10,
                         limits: dict[str, int] = LIMITS) -> DataFrame:
    """Allow, burst or deny for each rate-limit request from earlier requests of its identifier.

    Over-limit denials count toward later decisions (they are recorded);
    block-list denials do not.  Allow-listed and blocked IPs get their list
    decision and no count.
    """
    # Copies are equal in all columns, so other events go before copies are looked for.
    limited = requests.where(norm("event_type") == "rate_limit")
    valid, _ = ingest_security_events(limited)
    r = tag_ip_status(valid.select("id", "ip_address", "identifier", "ts"), actions, seen=events(limited))
    r = r.select("id", "identifier", "ts", "status", request_limit(limits).alias("limit"))
    r = trailing_prior_count(r, "identifier", "ts", "id", F.col("status") != "BLOCKED", window)
    return decided(r, burst)


def request_limit(limits: dict[str, int] = LIMITS) -> Column:
    """Requests a minute that the row's kind of identifier may make."""
    who = F.col("identifier")
    return F.when(who.startswith("api_key:"), limits["api_key"]).when(who == F.col("ip_address"), limits["ip"]).otherwise(limits["ip_endpoint"])


def decided(rows: DataFrame, burst: int) -> DataFrame:
    """Decisions from ``status``, ``prior`` and ``limit``."""
    n, limit = F.col("prior"), F.col("limit")
    decision = (
        F.when(F.col("status") == "WHITELISTED", "whitelisted").when(F.col("status") == "BLOCKED", "blocked")
        .when(n >= limit + burst, "deny").when(n >= limit, "burst").otherwise("allow")
    )
    return rows.select("id", "identifier", "ts", F.when(F.col("status") == "NORMAL", n).alias("prior"), decision.alias("decision"))


def prior_since_reset(requests: DataFrame, resets: DataFrame, window: int = MINUTE) -> DataFrame:
    """Add ``prior`` to ``requests(id, ip_address, ts)``: the IP's earlier requests (by ts, then id) with ts in (t - W, t]
    that no reset of the IP has removed.

    A reset ``(ip_address, ts)`` at r removes the requests up to r from the count of every request from r on.
    Requests and resets meet in (IP, bucket of W) partitions, and again in the next bucket, W later.  After a
    reset in its own bucket a request counts that bucket alone; before one, it adds what the bucket before left
    behind, of which only the requests after the last reset there count.  A task gets whole spans of buckets and
    sorts them once.
    """
    w_us = window * MICROS
    request, reset, leaving, old_reset = 1, 2, 0, 3  # at the same time, requests that are a window old leave first
    rows = requests.select("ip_address", "ts", F.lit(request).alias("own"), "id").unionByName(
        resets.select("ip_address", "ts", F.lit(reset).alias("own"), F.lit(None).cast("string").alias("id")))
    us, own = F.unix_micros("ts"), F.col("own")
    b = F.floor(us / F.lit(w_us)).cast("long")
    later = F.when(own == request, leaving).otherwise(old_reset)
    rows = by_span(rows, "ip_address", "ts", window).select("ip_address", "_span", F.inline(F.array(
        F.struct(b.alias("b"), us.alias("at"), "own", "id"),
        F.struct((b + 1).alias("b"), (us + w_us).alias("at"), later.alias("own"), F.lit(None).alias("id")))))
    rows = rows.where(F.floor(F.col("b") / SPAN).eqNullSafe(F.col("_span")))
    part = Window.partitionBy("ip_address", "_span", "b")
    ordered = part.orderBy("at", "own", "id")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = part.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("last_reset", F.max(F.when(own == old_reset, F.col("at"))).over(whole))
    entered = F.when(own == request, 1).otherwise(0)
    left = F.when((own == leaving) & F.coalesce(F.col("at") > F.col("last_reset"), F.lit(True)), 1).otherwise(0)
    rows = rows.select("*", F.sum(entered).over(upto).alias("upto"), F.coalesce(F.sum(entered).over(before), F.lit(0)).alias("before"),
                       (F.sum(left).over(whole) - F.coalesce(F.sum(left).over(before), F.lit(0))).alias("behind"))
    removed = F.max(F.when(own == reset, F.col("upto"))).over(upto)
    prior = F.when(removed.isNull(), F.col("before") + F.col("behind")).otherwise(F.greatest(F.col("before") - removed, F.lit(0)))
    return rows.withColumn("prior", prior).where(own == request).select(
        "id", "ip_address", F.timestamp_micros("at").alias("ts"), F.col("prior").cast("long").alias("prior"))


def rate_limit_resets(requests: DataFrame, limit: int = 60, burst: int = 10, window: int = MINUTE) -> DataFrame:
    """Allow, burst or deny for each request from the IP's requests of the last minute since its counters were reset.

    Unblocking an IP resets its counters.  Denied requests count too.
    """
    # Copies are equal in all columns, so they are looked for among events of one type.
    of = lambda kind: ingest_security_events(requests.where(norm("event_type") == kind))[0].select("id", "ip_address", "ts")
    n = F.col("prior")
    decision = F.when(n >= limit + burst, "deny").when(n >= limit, "burst").otherwise("allow")
    return prior_since_reset(of("rate_limit"), of("unblock"), window).withColumn("decision", decision)


RATE_LIMIT_RESETS_SQL = """
WITH v AS ({ingest}),
q AS (SELECT id, ip_address, ts, epoch_us(ts) AS us FROM v WHERE event_type = 'rate_limit'),
z AS (SELECT DISTINCT ip_address, epoch_us(ts) AS us FROM v WHERE event_type = 'unblock'),
l AS (SELECT q.*, z.us AS reset FROM q ASOF LEFT JOIN z ON q.ip_address = z.ip_address AND q.us >= z.us),
n AS (SELECT *, row_number() OVER (PARTITION BY ip_address ORDER BY us, id) - 1 AS earlier,
             count(*) OVER (PARTITION BY ip_address ORDER BY us) AS upto FROM l),
u AS (SELECT DISTINCT ip_address, us, upto FROM n),
c AS (SELECT n.*, coalesce(u.upto, 0) AS gone FROM n ASOF LEFT JOIN u
      ON n.ip_address = u.ip_address AND greatest(n.us - 60000000, coalesce(n.reset, -9000000000000000)) >= u.us)
SELECT id, ip_address, ts, greatest(earlier - gone, 0) AS prior,
       CASE WHEN greatest(earlier - gone, 0) >= 70 THEN 'deny' WHEN greatest(earlier - gone, 0) >= 60 THEN 'burst' ELSE 'allow' END AS decision
FROM c
"""


def rate_limit_stats(requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = HOUR, k: int = 20) -> DataFrame:
    """Busiest (IP, endpoint) pairs of rate-limit events in the window, with first and last request."""
    requests = days_covering(requests, as_of, window)
    e = events(requests).where((F.col("event_type") == "rate_limit") & trailing("ts", as_of, window))
    a = e.groupBy("ip_address", "endpoint").agg(F.count("*").alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return a.orderBy(F.desc("requests"), F.asc("ip_address"), F.asc("endpoint")).limit(k)


RATE_LIMIT_STATS_SQL = """
SELECT trim(ip_address) AS ip_address, endpoint, count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM api_requests
WHERE lower(trim(event_type)) = 'rate_limit' AND trim(ip_address) IS NOT NULL AND ts IS NOT NULL
  AND ts > TIMESTAMPTZ '2024-03-31 23:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1, 2 ORDER BY requests DESC, ip_address, endpoint NULLS FIRST LIMIT 20
"""

# --------------------------------------------------------------------------- floods and abuse

def reset_counters(events_df: DataFrame, resets: DataFrame) -> DataFrame:
    """Rate-limit events left after resets ``(ip_address, endpoint, ts)``: a reset removes the IP's
    earlier rate-limit events, only those of its endpoint when one is given."""
    e = events_df.alias("e")
    r = resets.select(F.trim("ip_address").alias("ip_address"), "endpoint", F.col("ts").alias("reset_ts")).alias("r")
    cond = ((F.col("e.ip_address") == F.col("r.ip_address")) & (F.col("e.event_type") == "rate_limit")
            & (F.col("e.ts") <= F.col("r.reset_ts")) & (F.col("r.endpoint").isNull() | (F.col("e.endpoint") == F.col("r.endpoint"))))
    return e.join(r, cond, "left_anti")


FLOOD_TYPES = ["rate_limit", "ddos"]


def detect_floods(requests: DataFrame, actions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = MINUTE,
                  rps: int = 100) -> DataFrame:
    """IPs whose rate_limit and ddos events in the window reach ``rps`` per second; allow-listed IPs exempt."""
    requests = days_covering(requests, as_of, window)
    e = events(requests).where(F.col("event_type").isin(FLOOD_TYPES) & trailing("ts", as_of, window))
    a = e.groupBy("ip_address").agg(F.count("*").alias("events"))
    a = a.withColumn("per_second", (F.col("events") / F.lit(window)).cast("long")).where(F.col("per_second") >= rps)
    wl = apply_ip_actions(actions, as_of).where(
        (F.col("list_type") == "whitelist") & (F.col("expires_at").isNull() | (F.col("expires_at") > ts_lit(as_of))))
    return a.join(wl.select("ip_address"), "ip_address", "left_anti")


FLOOD_DETECTION_SQL = """
WITH e AS (
  SELECT trim(ip_address) AS ip FROM api_requests
  WHERE lower(trim(event_type)) IN ('rate_limit', 'ddos') AND ip_address IS NOT NULL AND ts IS NOT NULL
    AND ts > TIMESTAMPTZ '2024-03-31 23:59:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
c AS (SELECT ip, count(*) AS events FROM e GROUP BY ip),
a AS (SELECT seq, trim(ip_address) AS ip, lower(trim(action)) AS action, lower(trim(list_type)) AS lt, expires_at
      FROM ip_list_actions WHERE ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
l AS (SELECT ip,
             arg_max_null((seq, lt, expires_at), seq) FILTER (WHERE action = 'add' AND lt IN ('whitelist', 'blacklist', 'temp_block')) AS la,
             max(seq) FILTER (WHERE action = 'remove' AND lt = 'whitelist') AS rw
      FROM a GROUP BY ip),
wl AS (SELECT ip FROM l
       WHERE la IS NOT NULL AND la[2] = 'whitelist' AND NOT coalesce(rw > la[1], false)
         AND (la[3] IS NULL OR la[3] > TIMESTAMPTZ '2024-04-01 00:00:00+00'))
SELECT ip AS ip_address, events, events // 60 AS per_second
FROM c WHERE events // 60 >= 100 AND NOT EXISTS (SELECT 1 FROM wl WHERE wl.ip = c.ip)
"""


def flood_windows(requests: DataFrame, window: int = MINUTE, rps: int = 5) -> DataFrame:
    """Every IP and tumbling window whose rate_limit and ddos events reach ``rps`` per second."""
    e = events(requests).where(F.col("event_type").isin(FLOOD_TYPES))
    a = e.groupBy("ip_address", bucket_floor("ts", window).alias("window_start")).agg(F.count("*").alias("events"))
    return a.where((F.col("events") / F.lit(window)).cast("long") >= rps)


FLOOD_WINDOWS_SQL = """
SELECT trim(ip_address) AS ip_address, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, count(*) AS events
FROM api_requests
WHERE lower(trim(event_type)) IN ('rate_limit', 'ddos') AND trim(ip_address) IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2 HAVING count(*) // 60 >= 5
"""


def concurrent_sources(requests: DataFrame, window: int = 10, limit: int = 500) -> DataFrame:
    """Distinct source IPs of rate_limit and ddos events per tumbling window, flagged at the limit."""
    e = events(requests).where(F.col("event_type").isin(FLOOD_TYPES))
    a = e.groupBy(bucket_floor("ts", window).alias("window_start")).agg(F.countDistinct("ip_address").alias("sources"))
    return a.withColumn("flagged", F.col("sources") >= limit)


CONCURRENT_SOURCES_SQL = """
SELECT time_bucket(INTERVAL 10 SECOND, ts) AS window_start, count(DISTINCT trim(ip_address)) AS sources,
       count(DISTINCT trim(ip_address)) >= 500 AS flagged
FROM api_requests
WHERE lower(trim(event_type)) IN ('rate_limit', 'ddos') AND trim(ip_address) IS NOT NULL AND ts IS NOT NULL
GROUP BY 1
"""


def abuse_patterns(requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, burst_window: int = 10, burst: int = 10,
                   error_share: int = 50, volume: int = 1000) -> DataFrame:
    """Per IP at ``as_of``: rapid bursts, high error share and high hourly volume, with reasons."""
    requests = days_covering(requests, as_of, HOUR)
    e = events(requests).where(trailing("ts", as_of, HOUR))
    st = F.col("http_status")
    a = e.groupBy("ip_address").agg(
        F.count_if(trailing("ts", as_of, burst_window)).alias("burst_10s"),
        F.count("*").alias("hour_total"),
        F.count_if(st.between(400, 599)).alias("errors"),
    )
    a = a.withColumn("error_pct", ipct(F.col("errors"), F.col("hour_total")))
    reasons = F.array_compact(F.array(
        F.when(F.col("burst_10s") >= burst, F.lit("rapid")), F.when(F.col("error_pct") >= error_share, F.lit("errors")),
        F.when(F.col("hour_total") >= volume, F.lit("volume"))))
    return a.select("ip_address", "burst_10s", "hour_total", "error_pct", F.array_sort(reasons).alias("reasons")).where(
        F.size("reasons") > 0)


ABUSE_PATTERNS_SQL = """
WITH a AS (SELECT trim(ip_address) AS ip_address,
                  count(*) FILTER (WHERE ts > TIMESTAMPTZ '2024-03-31 23:59:50+00') AS burst_10s, count(*) AS hour_total,
                  (100 * count(*) FILTER (WHERE http_status BETWEEN 400 AND 599)) // count(*) AS error_pct
           FROM api_requests WHERE trim(ip_address) IS NOT NULL AND ts IS NOT NULL
             AND ts > TIMESTAMPTZ '2024-03-31 23:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY 1)
SELECT ip_address, burst_10s, hour_total, error_pct,
       list_sort(list_filter([CASE WHEN burst_10s >= 10 THEN 'rapid' END, CASE WHEN error_pct >= 50 THEN 'errors' END,
                              CASE WHEN hour_total >= 1000 THEN 'volume' END], lambda x: x IS NOT NULL)) AS reasons
FROM a WHERE burst_10s >= 10 OR error_pct >= 50 OR hour_total >= 1000
"""


def traffic_anomalies(requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, factor: int = 3, days: int = 7) -> DataFrame:
    """IPs whose count in the current clock hour is at least ``factor`` x their rounded mean over non-empty hours."""
    requests = days_covering(requests, as_of, days * DAY)
    lo, cur = ts_lit(as_of - dt.timedelta(days=days)), ts_lit(as_of - dt.timedelta(hours=1))
    e = events(requests).where((F.col("ts") >= lo) & (F.col("ts") < ts_lit(as_of)))
    hourly = e.groupBy("ip_address", hour_floor("ts").alias("hour")).agg(F.count("*").alias("n"))
    a = hourly.groupBy("ip_address").agg(
        F.round(F.avg("n")).cast("long").alias("baseline"),
        F.coalesce(F.max(F.when(F.col("hour") == cur, F.col("n"))), F.lit(0)).alias("current"),
    )
    return a.where((F.col("baseline") > 0) & (F.col("current") >= factor * F.col("baseline"))).select("ip_address", "current", "baseline")


TRAFFIC_ANOMALIES_SQL = """
WITH h AS (SELECT trim(ip_address) AS ip_address, date_trunc('hour', ts) AS hour, count(*) AS n FROM api_requests
           WHERE trim(ip_address) IS NOT NULL AND ts >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'
           GROUP BY 1, 2),
a AS (SELECT ip_address, round(avg(n))::BIGINT AS baseline,
             coalesce(max(n) FILTER (WHERE hour = TIMESTAMPTZ '2024-03-31 23:00:00+00'), 0) AS current FROM h GROUP BY 1)
SELECT ip_address, current, baseline FROM a WHERE baseline > 0 AND current >= 3 * baseline
"""


def behavior_flags(requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, endpoints: int = 20, agents: int = 10) -> DataFrame:
    """IPs touching many distinct endpoints in 5 minutes or many distinct user agents in an hour."""
    requests = days_covering(requests, as_of, HOUR)
    e = events(requests).where(trailing("ts", as_of, HOUR))
    a = e.groupBy("ip_address").agg(
        F.countDistinct(F.when(trailing("ts", as_of, 5 * MINUTE), F.col("endpoint"))).alias("endpoints_5m"),
        F.countDistinct("user_agent").alias("agents_1h"),
    )
    return a.where((F.col("endpoints_5m") > endpoints) | (F.col("agents_1h") > agents))


BEHAVIOR_FLAGS_SQL = """
SELECT trim(ip_address) AS ip_address,
       count(DISTINCT endpoint) FILTER (WHERE ts > TIMESTAMPTZ '2024-03-31 23:55:00+00') AS endpoints_5m,
       count(DISTINCT user_agent) AS agents_1h
FROM api_requests WHERE trim(ip_address) IS NOT NULL
  AND ts > TIMESTAMPTZ '2024-03-31 23:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1 HAVING endpoints_5m > 20 OR agents_1h > 10
"""


def block_decisions(findings: DataFrame, requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """A temporary block per finding IP; its length grows with the IP's abuse events in the last 24 hours."""
    e = events(requests).where((F.col("event_type") == "abuse") & trailing("ts", as_of, DAY))
    prior = e.groupBy("ip_address").agg(F.count("*").alias("prior"))
    j = findings.select("ip_address").distinct().join(prior, "ip_address", "left")
    n = (F.coalesce("prior", F.lit(0)) + 1).alias("abuse_24h")
    j = j.select("ip_address", n)
    minutes = F.when(F.col("abuse_24h") >= 3, 1440).when(F.col("abuse_24h") >= 2, 60).otherwise(15).cast("int")
    return j.select("ip_address", "abuse_24h", minutes.alias("minutes")).select(
        "ip_address", "abuse_24h", "minutes",
        (ts_lit(as_of) + F.make_dt_interval(mins=F.col("minutes"))).alias("expires_at"),
        F.lit("warning").alias("alert_level"))


BLOCK_DECISIONS_SQL = ABUSE_PATTERNS_SQL.strip().replace("WITH a AS", "WITH a0 AS", 1).replace(
    "FROM a WHERE burst_10s", "FROM a0 WHERE burst_10s")
BLOCK_DECISIONS_SQL = "WITH f AS (" + BLOCK_DECISIONS_SQL + """),
p AS (SELECT trim(ip_address) AS ip_address, count(*) AS prior FROM api_requests
      WHERE lower(trim(event_type)) = 'abuse' AND trim(ip_address) IS NOT NULL
        AND ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY 1)
SELECT f.ip_address, coalesce(prior, 0) + 1 AS abuse_24h,
       (CASE WHEN coalesce(prior, 0) + 1 >= 3 THEN 1440 WHEN coalesce(prior, 0) + 1 >= 2 THEN 60 ELSE 15 END)::INTEGER AS minutes,
       TIMESTAMPTZ '2024-04-01 00:00:00+00' + to_minutes(minutes) AS expires_at, 'warning' AS alert_level
FROM f LEFT JOIN p USING (ip_address)
"""


def abuse_response(requests: DataFrame, actions: DataFrame, start: dt.datetime = dt.datetime(2024, 3, 1, 1), end: dt.datetime = DEFAULT_AS_OF,
                   burst_window: int = 10, burst: int = 10, error_share: int = 50, volume: int = 1000) -> DataFrame:
    """The blocks of an hourly abuse check from ``start`` to ``end``, longer after every repeat.

    Each round looks at the hour before it, as :func:`abuse_patterns` does, and leaves out IPs that are on the
    allow list at that time.  An IP's violations are its abuse events and its own findings of the last 24 hours.  Events are
    counted once per IP and hour; no round reads them again.
    """
    e = events(requests).withColumn("round", hour_ceil("ts"))
    st = F.col("http_status")
    hours = e.groupBy("ip_address", "round").agg(
        F.count_if(F.col("ts") > F.col("round") - F.expr(f"INTERVAL {burst_window} SECONDS")).alias("burst"), F.count("*").alias("total"),
        F.count_if(st.between(400, 599)).alias("errors"), F.count_if(F.col("event_type") == "abuse").alias("abuse"))
    reasons = F.array_compact(F.array(
        F.when(ipct(F.col("errors"), F.col("total")) >= error_share, "errors"), F.when(F.col("burst") >= burst, "rapid"), F.when(F.col("total") >= volume, "volume")))
    hours = hours.select("ip_address", "round", "abuse", reasons.alias("reasons")).where((F.size("reasons") > 0) | (F.col("abuse") > 0))
    hours = hours.withColumn("id", F.concat_ws("|", "ip_address", "round"))
    listed = tag_ip_status(hours.where((F.size("reasons") > 0) & F.col("round").between(ts_lit(start), ts_lit(end))).select("id", "ip_address", "round"),
                           actions, ts="round")
    found = hours.join(listed.where(F.col("status") != "WHITELISTED").select("id", F.lit(1).alias("found")), "id", "left")
    day = Window.partitionBy("ip_address").orderBy(F.unix_seconds("round")).rangeBetween(-DAY + HOUR, 0)
    found = found.withColumn("violations", F.sum(F.col("abuse") + F.coalesce("found", F.lit(0))).over(day)).where("found = 1")
    minutes = F.when(F.col("violations") >= 3, 1440).when(F.col("violations") == 2, 60).otherwise(15)
    return found.withColumn("minutes", minutes).select(
        "ip_address", F.col("round").alias("blocked_at"), "reasons", "violations", "minutes",
        (F.col("round") + F.make_dt_interval(mins=F.col("minutes"))).alias("expires_at"))


ABUSE_RESPONSE_SQL = """
WITH e AS (SELECT trim(ip_address) AS ip, lower(trim(event_type)) AS et, http_status, ts,
                  time_bucket(INTERVAL 1 HOUR, ts + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND) AS round
           FROM api_requests WHERE trim(ip_address) IS NOT NULL AND ts IS NOT NULL),
h AS (SELECT ip, round, count(*) FILTER (WHERE ts > round - INTERVAL 10 SECOND) AS burst, count(*) AS total,
             (100 * count(*) FILTER (WHERE http_status BETWEEN 400 AND 599)) // count(*) AS share FROM e GROUP BY 1, 2),
a AS (SELECT seq, trim(ip_address) AS ip, lower(trim(action)) AS action, lower(trim(list_type)) AS lt, ts, expires_at FROM ip_list_actions),
f AS (SELECT ip, round, list_filter([CASE WHEN share >= 50 THEN 'errors' END, CASE WHEN burst >= 10 THEN 'rapid' END,
                                     CASE WHEN total >= 1000 THEN 'volume' END], lambda x: x IS NOT NULL) AS reasons
      FROM h WHERE (share >= 50 OR burst >= 10 OR total >= 1000)
        AND round BETWEEN TIMESTAMPTZ '2024-03-01 01:00:00+00' AND TIMESTAMPTZ '2024-04-01 00:00:00+00'),
w AS (SELECT f.*, (SELECT arg_max_null((seq, lt, expires_at), seq) FROM a WHERE a.ip = f.ip AND a.ts <= round AND action = 'add'
                     AND lt IN ('whitelist', 'blacklist', 'temp_block')) AS la,
             (SELECT max(seq) FROM a WHERE a.ip = f.ip AND a.ts <= round AND action = 'remove' AND lt = 'whitelist') AS gone FROM f),
k AS (SELECT ip, round, reasons FROM w
      WHERE NOT coalesce(la[2] = 'whitelist' AND (la[3] IS NULL OR la[3] > round) AND NOT coalesce(gone > la[1], false), false)),
v AS (SELECT k.*, (SELECT count(*) FROM e WHERE e.ip = k.ip AND et = 'abuse' AND e.ts <= k.round AND e.ts > k.round - INTERVAL 24 HOUR)
                + (SELECT count(*) FROM k AS o WHERE o.ip = k.ip AND o.round <= k.round AND o.round > k.round - INTERVAL 24 HOUR) AS violations FROM k)
SELECT ip AS ip_address, round AS blocked_at, reasons, violations,
       (CASE WHEN violations >= 3 THEN 1440 WHEN violations = 2 THEN 60 ELSE 15 END)::INTEGER AS minutes, round + to_minutes(minutes) AS expires_at
FROM v
"""


def block_list_actions(blocks: DataFrame, first_seq: int = 0, actor: str = "abuse-detector") -> DataFrame:
    """List actions that apply the blocks: one temp_block add per decision.

    Sequence numbers are unique and increase after ``first_seq`` (they need not
    be consecutive), so no single-partition numbering is needed.
    """
    return blocks.select(
        (F.lit(first_seq) + 1 + F.monotonically_increasing_id()).cast("long").alias("seq"), "ip_address", F.lit("add").alias("action"),
        F.lit("temp_block").alias("list_type"), F.concat(F.lit("abuse: "), F.col("abuse_24h").cast("string"), F.lit(" in 24h")).alias("reason"),
        (F.col("expires_at") - F.make_dt_interval(mins=F.col("minutes"))).alias("ts"), "expires_at", F.lit(actor).alias("actor"))


def security_stats(requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = DAY) -> DataFrame:
    """Per normalised event type in the window: events, distinct IPs and last time."""
    requests = days_covering(requests, as_of, window)
    r = requests.where(trailing("ts", as_of, window))
    return r.groupBy(norm("event_type").alias("event_type")).agg(
        F.count("*").alias("events"), F.countDistinct(F.trim("ip_address")).alias("distinct_ips"), F.max("ts").alias("last_ts"))


SECURITY_STATS_SQL = """
SELECT lower(trim(event_type)) AS event_type, count(*) AS events, count(DISTINCT trim(ip_address)) AS distinct_ips, max(ts) AS last_ts
FROM api_requests WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY 1
"""


def top_offenders(requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, types: tuple[str, ...] = ("abuse", "ddos", "block"),
                  k: int = 10, window: int = DAY) -> DataFrame:
    """IPs with the most abuse, ddos and block events in the window, ranked."""
    requests = days_covering(requests, as_of, window)
    e = events(requests).where(F.col("event_type").isin(list(types)) & trailing("ts", as_of, window))
    a = e.groupBy("ip_address").agg(F.count("*").alias("events"), F.max("ts").alias("last_ts"))
    top = a.orderBy(F.desc("events"), F.asc("ip_address")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("events"), F.asc("ip_address"))).cast("int"))


TOP_OFFENDERS_SQL = """
SELECT *, row_number() OVER (ORDER BY events DESC, ip_address)::INTEGER AS rank FROM (
  SELECT trim(ip_address) AS ip_address, count(*) AS events, max(ts) AS last_ts FROM api_requests
  WHERE lower(trim(event_type)) IN ('abuse', 'ddos', 'block') AND trim(ip_address) IS NOT NULL
    AND ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  GROUP BY 1 ORDER BY events DESC, ip_address LIMIT 10)
"""


def request_signatures(requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = 5 * MINUTE) -> DataFrame:
    """Per IP in the window, the matched request patterns with severity.

    The mean gap between consecutive requests telescopes to
    ``(last - first) / (n - 1)``, so no ordering of an IP's rows is needed.
    """
    requests = days_covering(requests, as_of, window)
    e = events(requests).where(trailing("ts", as_of, window))
    a = e.groupBy("ip_address").agg(
        F.count("*").alias("requests"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1e6).alias("span"),
        F.count_if(F.col("http_status").between(400, 599)).alias("errors"),
        F.countDistinct("endpoint").alias("endpoints"),
    )
    a = a.withColumn("mean_gap", F.when(F.col("requests") > 1, F.col("span") / (F.col("requests") - 1)))
    pats = F.array(
        F.struct((F.col("mean_gap") < 0.1).alias("hit"), F.lit("fast_gaps").alias("pattern"), F.lit("high").alias("severity")),
        F.struct((F.col("errors") * 2 > F.col("requests")).alias("hit"), F.lit("errors").alias("pattern"), F.lit("medium").alias("severity")),
        F.struct((F.col("requests") > 1000).alias("hit"), F.lit("volume").alias("pattern"), F.lit("high").alias("severity")),
        F.struct(((F.col("endpoints") == 1) & (F.col("requests") > 500)).alias("hit"), F.lit("single_endpoint").alias("pattern"),
                 F.lit("medium").alias("severity")),
    )
    return a.select("ip_address", "requests", "mean_gap", F.inline(pats)).where(F.coalesce("hit", F.lit(False))).select(
        "ip_address", "pattern", "severity", "requests", "mean_gap")


REQUEST_SIGNATURES_SQL = """
WITH a AS (SELECT trim(ip_address) AS ip_address, count(*) AS requests,
                  CASE WHEN count(*) > 1 THEN (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 / (count(*) - 1) END AS mean_gap,
                  count(*) FILTER (WHERE http_status BETWEEN 400 AND 599) AS errors, count(DISTINCT endpoint) AS endpoints
           FROM api_requests WHERE trim(ip_address) IS NOT NULL
             AND ts > TIMESTAMPTZ '2024-03-31 23:55:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY 1)
SELECT ip_address, 'fast_gaps' AS pattern, 'high' AS severity, requests, mean_gap FROM a WHERE mean_gap < 0.1
UNION ALL SELECT ip_address, 'errors', 'medium', requests, mean_gap FROM a WHERE errors * 2 > requests
UNION ALL SELECT ip_address, 'volume', 'high', requests, mean_gap FROM a WHERE requests > 1000
UNION ALL SELECT ip_address, 'single_endpoint', 'medium', requests, mean_gap FROM a WHERE endpoints = 1 AND requests > 500
"""

INCIDENT_IP = "198.51.100.23"


def incident_breakdown(requests: DataFrame, ips: list[str] = (INCIDENT_IP,)) -> DataFrame:
    """Event counts, first and last time and distinct agents by endpoint and hour for the suspect IPs."""
    r = requests.where(F.trim("ip_address").isin(list(ips)))
    return r.groupBy("endpoint", hour_floor("ts").alias("hour")).agg(
        F.count("*").alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("user_agent").alias("distinct_agents"))


INCIDENT_BREAKDOWN_SQL = """
SELECT endpoint, date_trunc('hour', ts) AS hour, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT user_agent) AS distinct_agents
FROM api_requests WHERE trim(ip_address) = '198.51.100.23' GROUP BY 1, 2
"""

IP_STATUS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, trim(ip_address) AS ip_address, ts FROM api_requests),
a AS (SELECT seq, trim(ip_address) AS ip, lower(trim(action)) AS action, lower(trim(list_type)) AS lt, ts, expires_at FROM ip_list_actions),
s AS (SELECT e.id, arg_max_null((a.seq, a.lt, a.expires_at), a.seq) FILTER (WHERE a.action = 'add' AND a.lt IN ('whitelist', 'blacklist', 'temp_block')) AS la,
             max(a.seq) FILTER (WHERE a.action = 'remove' AND a.lt = 'whitelist') AS rw,
             max(a.seq) FILTER (WHERE a.action = 'remove' AND a.lt = 'blacklist') AS rb,
             max(a.seq) FILTER (WHERE a.action = 'remove' AND a.lt = 'temp_block') AS rt,
             max(a.seq) FILTER (WHERE a.action = 'unblock') AS ub
      FROM e JOIN a ON a.ip = e.ip_address AND a.ts <= e.ts GROUP BY e.id),
l AS (SELECT s.id, CASE WHEN la IS NOT NULL
          AND NOT ((la[2] = 'whitelist' AND coalesce(rw > la[1], false))
                OR (la[2] = 'blacklist' AND (coalesce(rb > la[1], false) OR coalesce(ub > la[1], false)))
                OR (la[2] = 'temp_block' AND (coalesce(rt > la[1], false) OR coalesce(ub > la[1], false))))
          AND (la[3] IS NULL OR la[3] > e.ts) THEN la[2] END AS list_type
      FROM s JOIN e USING (id))
SELECT e.id, e.ip_address, CASE WHEN l.list_type = 'whitelist' THEN 'WHITELISTED' WHEN l.list_type IN ('blacklist', 'temp_block') THEN 'BLOCKED'
                               ELSE 'NORMAL' END AS status, l.list_type
FROM e LEFT JOIN l USING (id)
"""

RATE_LIMIT_DECISIONS_SQL = """
WITH v AS (""" + "{ingest}" + """),
st AS (""" + "{status}" + """),
r AS (SELECT v.id, v.identifier, v.ts, v.ip_address, st.status FROM v JOIN st USING (id) WHERE v.event_type = 'rate_limit'),
n AS (SELECT r.id, count(p.id) FILTER (WHERE p.status != 'BLOCKED') AS prior FROM r LEFT JOIN r p
        ON p.identifier = r.identifier AND p.ts > r.ts - INTERVAL 60 SECOND AND (p.ts, p.id) < (r.ts, r.id) GROUP BY r.id)
SELECT r.id, r.identifier, r.ts, CASE WHEN r.status = 'NORMAL' THEN n.prior END AS prior,
       CASE WHEN r.status = 'WHITELISTED' THEN 'whitelisted' WHEN r.status = 'BLOCKED' THEN 'blocked'
            WHEN n.prior >= (CASE WHEN starts_with(r.identifier, 'api_key:') THEN 100 WHEN r.identifier = r.ip_address THEN 60 ELSE 200 END) + 10 THEN 'deny'
            WHEN n.prior >= (CASE WHEN starts_with(r.identifier, 'api_key:') THEN 100 WHEN r.identifier = r.ip_address THEN 60 ELSE 200 END) THEN 'burst'
            ELSE 'allow' END AS decision
FROM r JOIN n USING (id)
"""

def activity_gaps(requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = WEEK, keep_over: float = 1.5,
                  flag_over: float = 2.0) -> DataFrame:
    """Distances between non-empty clock hours of traffic; keeps the first hour and gaps over 1.5 h.

    The ``lag`` runs over the distinct hours (at most one row per hour), not over events.
    """
    requests = days_covering(requests, as_of, window)
    hours = requests.where(trailing("ts", as_of, window)).select(hour_floor("ts").alias("hour")).distinct()
    w = Window.partitionBy().orderBy("hour")
    g = hours.withColumn("gap_hours", (F.unix_micros("hour") - F.unix_micros(F.lag("hour").over(w))) / 3.6e9)
    g = g.where(F.col("gap_hours").isNull() | (F.col("gap_hours") > keep_over))
    return g.withColumn("status", F.when(F.col("gap_hours") > flag_over, "GAP_DETECTED").otherwise("OK"))


ACTIVITY_GAPS_SQL = """
WITH h AS (SELECT DISTINCT date_trunc('hour', ts) AS hour FROM api_requests
           WHERE ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
g AS (SELECT hour, (epoch(hour) - epoch(lag(hour) OVER (ORDER BY hour))) / 3600.0 AS gap_hours FROM h)
SELECT hour, gap_hours, CASE WHEN gap_hours > 2 THEN 'GAP_DETECTED' ELSE 'OK' END AS status
FROM g WHERE gap_hours IS NULL OR gap_hours > 1.5
"""


def approx_distinct_sources(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct source IPs (HyperLogLog++) and exact requests per clock hour and endpoint."""
    r = requests.withColumn("ip", F.trim("ip_address"))
    return r.where(F.col("ip").isNotNull()).groupBy(hour_floor("ts").alias("hour"), "endpoint").agg(
        F.approx_count_distinct("ip", rsd).alias("sources"), F.count("*").alias("requests"))


def ipv4_number(ip: Column) -> Column:
    """IPv4 text as a 32-bit number; null for anything else."""
    parts = F.split(ip, r"\.")
    n = None
    for i in range(4):
        o = parts[i].try_cast("long")
        n = o if n is None else n * 256 + o
    return F.when(valid_ip(ip) & ip.rlike(IPV4), n)


#: Addresses are looked up by their first bits; tables of up to so many ranges go to every executor.
PREFIX_BITS = 12
SENT_RANGES = 500_000
#: Shares into which the events of one prefix are dealt when the ranges are too many for that.
PREFIX_SHARES = 32


def country_segments(ranges: DataFrame, prefix_bits: int = PREFIX_BITS) -> DataFrame:
    """Disjoint segments of the address space, one row per prefix: ``prefix, starts, codes``.

    Ranges may lie inside others or overlap; the narrowest one around an address names its country, and ranges
    without a code say nothing.
    """
    size = 1 << 32 - prefix_bits
    code = F.upper(F.trim("country_code"))
    reach = F.explode(F.sequence(F.shiftright("first_ip", 32 - prefix_bits), F.shiftright("last_ip", 32 - prefix_bits)))
    known = ranges.where((code != "") & (F.col("first_ip") <= F.col("last_ip"))).select(reach.alias("prefix"), "first_ip", "last_ip", code.alias("code"))
    return known.groupBy("prefix").applyInPandas(lambda pdf: flatten_ranges(pdf, size), SEGMENT_OUT)


def with_country(df: DataFrame, ranges: DataFrame, number: str, prefix_bits: int = PREFIX_BITS, sent_ranges: int = SENT_RANGES) -> DataFrame:
    """Add ``country_code`` of the IPv4 number in column ``number``, by binary search in the segments of its prefix.

    A table of more than ``sent_ranges`` ranges is joined by a shuffle, in which the rows of one prefix are dealt
    into shares so that a busy address does not end up in one task.
    """
    segments = country_segments(ranges, prefix_bits)
    rows = df.withColumn("prefix", F.shiftright(number, 32 - prefix_bits))
    if ranges.limit(sent_ranges + 1).count() <= sent_ranges:
        joined = rows.join(F.broadcast(segments), "prefix", "left")
    else:
        rows = rows.withColumn("share", F.pmod(F.xxhash64(*df.columns), F.lit(PREFIX_SHARES)))
        shares = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PREFIX_SHARES - 1).cast("long"))).alias("share")
        joined = rows.join(segments.select("*", shares), ["prefix", "share"], "left")
    # The last segment that starts at or before the address; the first one starts with the prefix.
    country = F.when(F.col("starts").isNotNull(), F.element_at("codes", count_at_most("starts", F.col(number))))
    return joined.select(*df.columns, country.alias("country_code"))


def geo_policy(requests: DataFrame, ranges: DataFrame, allowed: list[str] | None = None, blocked: list[str] | None = None,
               actions: DataFrame | None = None) -> DataFrame:
    """Allow or deny each event by the country of its IP and, when given, the IP lists.

    ``ranges`` holds ``(first_ip, last_ip, country_code)`` as IPv4 numbers.  An unknown country passes; a
    blocked one fails; with an allow list, any other country fails.  With
    ``actions`` (IP list changes), the lists live at the event's time come first: a
    whitelisted IP passes and a blocked one fails whatever its country.
    """
    e = events(requests).dropDuplicates(["id"]).select("id", "ip_address", "ts")
    if actions is not None:
        e = tag_ip_status(e, actions).withColumnRenamed("status", "list_status")
    else:
        e = e.withColumn("list_status", F.lit(None).cast("string"))
    j = with_country(e.withColumn("ipn", ipv4_number(F.col("ip_address"))), ranges, "ipn")
    c = F.col("country_code")
    ls = F.col("list_status")
    decision = F.when(ls == "WHITELISTED", "allow").when(ls == "BLOCKED", "deny").when(c.isNull(), "allow")
    if blocked:
        decision = decision.when(c.isin(list(blocked)), "deny")
    if allowed:
        decision = decision.when(~c.isin(list(allowed)), "deny")
    decision = decision.otherwise("allow")
    return j.select("id", "ip_address", "ts", "country_code", "list_status", decision.alias("decision"))


SECURITY_EVENT_INGEST_SQL = """
WITH r AS (SELECT DISTINCT ON (id) *, lower(trim(event_type)) AS et, trim(ip_address) AS ip FROM api_requests)
SELECT id, et AS event_type, ip AS ip_address, endpoint, user_agent, http_status, coalesce(request_count, 1) AS request_count,
       CASE WHEN api_key IS NOT NULL AND trim(api_key) != '' THEN 'api_key:' || api_key
            WHEN endpoint IS NOT NULL AND trim(endpoint) != '' THEN ip || ':' || endpoint ELSE ip END AS identifier, ts
FROM r
WHERE et IN ('rate_limit', 'ddos', 'abuse', 'block', 'unblock') AND ts IS NOT NULL AND ip IS NOT NULL
  AND ((regexp_matches(ip, '^(\\d{1,3})\\.(\\d{1,3})\\.(\\d{1,3})\\.(\\d{1,3})$')
        AND list_bool_and(list_transform(string_split(ip, '.'), lambda o: o::INTEGER <= 255)))
       OR regexp_matches(ip, '^[0-9A-Fa-f]{0,4}(:[0-9A-Fa-f]{0,4}){1,7}$'))
"""


# --------------------------------------------------------------------------- table-level jobs


def _req(fn):
    return table_job(fn, ['api_requests'])


def _req_lists(fn):
    return table_job(fn, ['api_requests', 'ip_list_actions'])


def security_event_ingest_report(spark: SparkSession, base: str) -> DataFrame:
    return ingest_security_events(read_table(spark, base, "api_requests"))[0]


def ip_lists_report(spark: SparkSession, base: str) -> DataFrame:
    return apply_ip_actions(read_table(spark, base, "ip_list_actions"))


ip_status_report = _req_lists(ip_status)
abuse_response_report = _req_lists(abuse_response)
rate_limit_decisions_report = _req_lists(rate_limit_decisions)
flood_detection_report = _req_lists(detect_floods)
rate_limit_resets_report = _req(rate_limit_resets)
rate_limit_stats_report = _req(rate_limit_stats)
flood_windows_report = _req(flood_windows)
concurrent_sources_report = _req(concurrent_sources)
abuse_patterns_report = _req(abuse_patterns)
traffic_anomalies_report = _req(traffic_anomalies)
behavior_flags_report = _req(behavior_flags)
security_stats_report = _req(security_stats)
top_offenders_report = _req(top_offenders)
request_signatures_report = _req(request_signatures)
incident_breakdown_report = _req(incident_breakdown)


# Countries whose requests are refused unless their address is on the allow list.
BLOCKED_COUNTRIES = ["QM", "XA"]


def geo_policy_report(spark: SparkSession, base: str) -> DataFrame:
    """Every security event allowed or denied by its country and the IP lists of its time."""
    return geo_policy(read_table(spark, base, "api_requests"), read_table(spark, base, "ip_ranges"), blocked=BLOCKED_COUNTRIES,
                      actions=read_table(spark, base, "ip_list_actions"))


activity_gaps_report = _req(activity_gaps)
approx_distinct_sources_report = _req(approx_distinct_sources)


def block_decisions_report(spark: SparkSession, base: str) -> DataFrame:
    r = read_table(spark, base, "api_requests")
    return block_decisions(abuse_patterns(r), r)


RATE_LIMIT_RESETS_SQL = RATE_LIMIT_RESETS_SQL.replace("{ingest}", SECURITY_EVENT_INGEST_SQL)
RATE_LIMIT_DECISIONS_SQL = RATE_LIMIT_DECISIONS_SQL.replace("{ingest}", SECURITY_EVENT_INGEST_SQL).replace("{status}", IP_STATUS_SQL)


normalise_module(globals())
