"""Reference SQL helpers: make DuckDB reference queries independent of the session time zone.

The tables store UTC instants.  ``utc_sql`` shadows each referenced table by a
CTE of the same name whose timestamp columns are naive UTC wall times, and
turns ``TIMESTAMPTZ '... +00'`` literals into naive literals, so every bucket,
date and comparison is taken in UTC and the results carry naive timestamps,
as Spark returns them in a UTC session.
"""

from __future__ import annotations

import re

from pulsegrid.sources.tables import SCHEMAS

MARK = "-- utc wall times\n"


def _timestamp_columns(schema: str) -> list[str]:
    cols = []
    depth = 0
    field = ""
    for ch in schema + ",":
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            name, _, typ = field.strip().partition(" ")
            if typ.strip() == "timestamp":
                cols.append(name)
            field = ""
        else:
            field += ch
    return cols


TIME_COLUMNS = {t: _timestamp_columns(s) for t, s in SCHEMAS.items()}


def utc_sql(sql: str) -> str:
    if sql.startswith(MARK):
        return sql
    body = re.sub(r"TIMESTAMPTZ '([0-9: -]+?)\+00'", r"TIMESTAMP '\1'", sql)
    shadows = []
    for table, cols in TIME_COLUMNS.items():
        if cols and re.search(rf"\b{table}\b", body):
            repl = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in cols)
            shadows.append(f"{table} AS (SELECT * REPLACE ({repl}) FROM {table})")
    if not shadows:
        return MARK + body
    stripped = body.lstrip()
    if re.match(r"(?i)WITH\s", stripped):
        return MARK + "WITH " + ",\n".join(shadows) + ",\n" + stripped[5:]
    return MARK + "WITH " + ",\n".join(shadows) + "\n" + stripped


def normalise_module(namespace: dict) -> None:
    """Apply :func:`utc_sql` to every ``*_SQL`` string constant of a module namespace."""
    for name in [n for n in namespace if n.endswith("_SQL")]:
        if isinstance(namespace[name], str):
            namespace[name] = utc_sql(namespace[name])
