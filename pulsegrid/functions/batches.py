"""Per-group scans that run inside Python workers on Arrow batches.

These functions depend only on pandas, and the module is registered with
cloudpickle to be shipped by value, so executors need not have this package
installed.
"""

from __future__ import annotations

import math
import sys

import pandas as pd

try:
    from pyspark import cloudpickle as _cp

    _cp.register_pickle_by_value(sys.modules[__name__])
except Exception:  # an older cloudpickle without by-value registration
    pass


def _ts(us):
    return None if us is None else pd.Timestamp(int(us), unit="us")


EPISODE_STATE = "in_run boolean, pending_us long, fired_us long, samples long, last_us long, last_id string"
EPISODE_OUT = ("rule string, component string, metric_name string, pending_since timestamp, fired_at timestamp, "
               "ended_at timestamp, samples long")


def episode_step(key, pdfs, state):
    """``applyInPandasWithState`` step of one sustained rule on one series.

    Rows carry ``on`` (the rule's condition) and ``hold_us``.  Samples are taken
    in (ts, id) order; a sample not after the last one processed is a repeat or
    arrived too late and is skipped.  Closed episodes and the open one are
    emitted on every batch (update mode).
    """
    if state.exists:
        in_run, pending, fired, samples, last_us, last_id = state.get
    else:
        in_run, pending, fired, samples, last_us, last_id = False, None, None, 0, None, None
    rows = pd.concat(list(pdfs), ignore_index=True)
    out = []
    if len(rows):
        hold_us = int(rows["hold_us"].iloc[0])
        rows = rows.drop_duplicates("id").sort_values(["ts_us", "id"], kind="mergesort")
        for t, i, on in zip(rows["ts_us"].tolist(), rows["id"].tolist(), rows["on"].tolist()):
            if last_us is not None and (t, i) <= (last_us, last_id):
                continue
            last_us, last_id = t, i
            if on:
                if not in_run:
                    in_run, pending, fired, samples = True, t, None, 0
                samples += 1
                if fired is None and t - pending >= hold_us:
                    fired = t
            elif in_run:
                out.append((*key, _ts(pending), _ts(fired), _ts(t), samples))
                in_run, pending, fired, samples = False, None, None, 0
    if in_run:
        out.append((*key, _ts(pending), _ts(fired), None, samples))
    state.update((bool(in_run), pending, fired, int(samples), last_us, last_id))
    yield pd.DataFrame(out, columns=["rule", "component", "metric_name", "pending_since", "fired_at", "ended_at", "samples"])


DEDUP_ROW = ["created_us", "id", "alert_level", "start_status", "resolved_us"]
DEDUP_STATE = "kept_t array<long>, kept_r array<double>, seen array<string>, seen_t array<long>"
KEPT_OUT = ("id string, component string, alert_level string, alert_type string, message string, created_at timestamp, "
            "status string, start_status string, resolved_at timestamp")


def dedup_step(key, pdfs, state, window_us: int):
    """``applyInPandasWithState`` step of alert deduplication for one (component, type, message) key.

    Most keys have one or two alerts, so plain lists cost less than data frame operations.  The time of an alert
    that is not resolved is NaN.
    """
    if state.exists:
        kept_t, kept_r, seen, seen_t = (list(x) for x in state.get)
    else:
        kept_t, kept_r, seen, seen_t = [], [], [], []
    known, rows, out = set(seen), [], []
    for p in pdfs:
        for r in zip(*(p[c].tolist() for c in DEDUP_ROW)):
            if r[1] not in known:  # a repeated id is a copy
                known.add(r[1])
                rows.append(r)
    rows.sort(key=lambda r: (r[0], r[1] is None, r[1]))
    for t, i, level, status, resolved in rows:
        seen.append(i)
        seen_t.append(t)
        while kept_t and t - kept_t[0] >= window_us:
            kept_t.pop(0)
            kept_r.pop(0)
        if any(math.isnan(kr) or kr > t for kr in kept_r):
            continue
        kept_t.append(t)
        kept_r.append(resolved)
        out.append((i, key[0], level, key[1], key[2], _ts(t), "active", status, None if math.isnan(resolved) else _ts(resolved)))
    newest = max(seen_t, default=0)
    recent = [j for j, st in enumerate(seen_t) if newest - st < window_us]
    state.update((kept_t, kept_r, [seen[j] for j in recent], [seen_t[j] for j in recent]))
    if out:
        yield pd.DataFrame(out, columns=["id", "component", "alert_level", "alert_type", "message", "created_at", "status", "start_status", "resolved_at"])


LIMIT_ROW = ["identifier", "us", "id", "status", "limit", "own"]
LIMIT_STATE = ("identifier array<string>, us array<long>, id array<string>, status array<string>, limit array<int>, own array<boolean>, "
               "prior array<long>")
LIMIT_OUT = "identifier string, ts timestamp, id string, status string, limit int, prior long"


def limit_step(key, pdfs, state, window_us: int, bucket_us: int):
    """``applyInPandasWithState`` step of the rate limits of a share of all identifiers in one bucket of time.

    The state holds the requests of the bucket and those of the last window before it (``own`` is false), so
    late ones find their place.  Requests whose count is new or has changed are put out.  A timer removes the
    state when no request of the bucket can arrive any more.
    """
    if state.hasTimedOut:
        state.remove()
        return
    known = {r[2]: r for r in zip(*state.get)} if state.exists else {}
    for p in pdfs:
        for r in zip(*(p[c].tolist() for c in LIMIT_ROW)):
            known.setdefault(r[2], (*r, -1))  # a request that came before is a copy
    rows = sorted(known.values(), key=lambda r: r[:3])
    kept, out, counted, first = [], [], 0, 0  # requests that count between rows[first] and this one
    for *r, told in rows:
        while rows[first][0] != r[0] or rows[first][1] <= r[1] - window_us:
            counted -= rows[first][3] != "BLOCKED"
            first += 1
        kept.append((*r, counted))
        if r[5] and counted != told:
            out.append((*r[:5], counted))
        counted += r[3] != "BLOCKED"
    state.update(tuple(map(list, zip(*kept))))
    state.setTimeoutTimestamp(max((int(key[1]) + 1) * bucket_us // 1000, state.getCurrentWatermarkMs() + 1))
    if out:
        yield pd.DataFrame(out, columns=["identifier", "ts", "id", "status", "limit", "prior"]).astype({"ts": "datetime64[us]"})


SEGMENT_OUT = "prefix long, starts array<long>, codes array<string>"


def flatten_ranges(pdf, prefix_size: int):
    """Disjoint segments of one address prefix: the sorted first address of each, and the code of the narrowest range around it.

    Rows hold the ranges that reach into the prefix (``first_ip, last_ip, code``).  A segment outside all
    ranges has no code.  One pass over the sorted ends with a heap of the open ranges.
    """
    from heapq import heappop, heappush

    prefix = int(pdf["prefix"].iloc[0])
    low, high = prefix * prefix_size, (prefix + 1) * prefix_size
    ranges = sorted(zip(pdf["first_ip"].clip(lower=low).tolist(), pdf["last_ip"].tolist(), (pdf["last_ip"] - pdf["first_ip"]).tolist(), pdf["code"].tolist()))
    ends = sorted({low, *(r[0] for r in ranges), *(r[1] + 1 for r in ranges if r[1] + 1 < high)})
    starts, codes, active, i = [], [], [], 0
    for at in ends:
        while i < len(ranges) and ranges[i][0] == at:
            _, last, width, code = ranges[i]
            heappush(active, (width, code, last))
            i += 1
        while active and active[0][2] < at:
            heappop(active)
        code = active[0][1] if active else None
        if not codes or codes[-1] != code:
            starts.append(at)
            codes.append(code)
    return pd.DataFrame({"prefix": [prefix], "starts": [starts], "codes": [codes]})


AUDIT_OUT = "path string, length long, modificationTime timestamp, ok boolean, problem string"


def audit_batches(batches):
    """Integrity of file contents: non-empty, gzip decompresses, JSON (lines) well formed."""
    import gzip
    import json
    import zlib

    for pdf in batches:
        oks, problems = [], []
        for path, content in zip(pdf["path"].tolist(), pdf["content"].tolist()):
            ok, problem = True, None
            data = content if content is not None else None
            if data is None:
                ok, problem = False, "unreadable"
            elif len(data) == 0:
                ok, problem = False, "empty"
            else:
                text = None
                if path.endswith(".gz"):
                    try:
                        text = gzip.decompress(data)
                    except (OSError, EOFError, zlib.error):
                        ok, problem = False, "gzip"
                else:
                    text = data
                name = path[:-3] if path.endswith(".gz") else path
                if ok and name.endswith(".json"):
                    try:
                        decoded = text.decode("utf-8")
                        try:
                            json.loads(decoded)
                        except ValueError:  # not one document: every line has to be one
                            for line in decoded.splitlines():
                                if line.strip():
                                    json.loads(line)
                    except (ValueError, UnicodeDecodeError):
                        ok, problem = False, "json"
            oks.append(ok)
            problems.append(problem)
        yield pd.DataFrame({"path": pdf["path"], "length": pdf["length"], "modificationTime": pdf["modificationTime"],
                            "ok": oks, "problem": problems})
