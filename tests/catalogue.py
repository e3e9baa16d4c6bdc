"""The library's table-level reports and their reference SQL, found by naming convention."""

from __future__ import annotations

import importlib
import inspect

MODULES = [
    "pulsegrid.operators.metrics", "pulsegrid.operators.runs", "pulsegrid.operators.notes", "pulsegrid.operators.dbstats",
    "pulsegrid.operators.logs", "pulsegrid.operators.alerts", "pulsegrid.operators.health", "pulsegrid.operators.traffic",
    "pulsegrid.operators.ingest", "pulsegrid.operators.rules", "pulsegrid.operators.dashboard", "pulsegrid.operators.incidents",
    "pulsegrid.operators.fleet", "pulsegrid.operators.conditions", "pulsegrid.plans.reports",
    "pulsegrid.streaming.jobs", "pulsegrid.streaming.kept",
]


def _is_job(fn) -> bool:
    """A table-level job takes (spark, base) and optional keywords only."""
    try:
        params = list(inspect.signature(fn).parameters.values())
    except (TypeError, ValueError):
        return False
    names = [p.name for p in params]
    return names[:2] == ["spark", "base"] and all(p.default is not inspect.Parameter.empty for p in params[2:])


def pairs():
    """(name, report function, sql) for every ``<name>_report`` with a ``<NAME>_SQL`` beside it."""
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in dir(mod):
            if attr.endswith("_report") and _is_job(getattr(mod, attr)):
                name = attr[: -len("_report")]
                sql = getattr(mod, name.upper() + "_SQL", None)
                if isinstance(sql, str):
                    out.append((f"{m.rsplit('.', 1)[1]}.{name}", getattr(mod, attr), sql))
    return out


def reports():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in dir(mod):
            if attr.endswith("_report") and _is_job(getattr(mod, attr)):
                out.append((f"{m.rsplit('.', 1)[1]}.{attr[:-7]}", getattr(mod, attr)))
    return out
