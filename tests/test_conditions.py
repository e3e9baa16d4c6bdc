"""Rules over several series against a replay of made-up samples, moment by moment."""

import datetime as dt
import random
from decimal import Decimal

from pulsegrid.operators.conditions import Condition, Group, Rule, all_of, any_of, rule_backtest, rule_tree_episodes
from pulsegrid.sources.tables import SCHEMAS

START = dt.datetime(2024, 3, 29, 22)
AS_OF = dt.datetime(2024, 4, 1)

failed = lambda kind: Condition("export_status", "=", 1, (("status", kind),))
check = lambda name: Condition("validation_status", "=", 0, (("validation", name),))
RULES = (
    Rule("export_failed", 15, any_of(failed("unknown"), failed("failed"))),
    Rule("one_check", 5, any_of(check("MON-001"), check("MON-002"))),
    Rule("both_checks", 2, all_of(check("MON-001"), check("MON-002"))),
    Rule("no_logs", 60, all_of(*(Condition(f"{j}_last_execution_seconds", "=", 0, (("status", "log_unavailable"),)) for j in ("etl", "export")))),
    Rule("nested", 3, all_of(Condition("load", ">", 5), any_of(check("MON-001"), all_of(failed("failed"), Condition("load", ">", 8))))),
    Rule("single", 30, Condition("load", ">", 5)),
    Rule("never", 1, Condition("absent", ">", 5)),
)


def samples():
    rng = random.Random(6)
    out = []
    for i in range(3000):
        name, labels, values = rng.choice([
            ("export_status", ["status=unknown", "status=failed,host=a", " status = failed ", "host=a"], [0, 1]),
            ("validation_status", ["validation=MON-001", "validation=MON-002", "validation=MON-003", None], [0, 1, 1]),
            ("etl_last_execution_seconds", ["status=log_unavailable", "status=ok"], [0, 0, 5]),
            ("export_last_execution_seconds", ["status=log_unavailable"], [0, 0, 5]),
            ("load", [None, "x"], [1, 6, 9, None]),
        ])
        ts = START + dt.timedelta(minutes=rng.randint(0, 3200), microseconds=rng.choice([0, 0, 5]))
        out.append((f"{i:05}", rng.choice(["api", "wms"]), name, rng.choice(values), None, ts, rng.choice(labels)))
    return [*out, *out[:50]]


def tags(labels):
    return {k.strip(): v.strip() for k, _, v in (x.partition("=") for x in (labels or "").split(",")) if _}


def holds(tree, latest):
    if isinstance(tree, Group):
        return (all if tree.every else any)(holds(p, latest) for p in tree.parts)
    v = latest.get(tree)
    return v is not None and {">": v > tree.value, "<": v < tree.value, "=": v == tree.value}[tree.comparison]


def conditions(tree):
    return [tree] if isinstance(tree, Condition) else [c for p in tree.parts for c in conditions(p)]


def replay(rows):
    kept = {(r[5], r[0]): r for r in rows if r[3] is not None and r[5] < AS_OF}
    rows = [(ts, i, r[2], r[3], tags(r[6])) for (ts, i), r in sorted(kept.items())]
    out = []
    for rule in RULES:
        latest, since = {}, None
        for i, (ts, _, name, value, labels) in enumerate(rows):
            latest |= {c: value for c in conditions(rule.when) if c.metric == name and all(labels.get(k) == v for k, v in c.labels)}
            if i + 1 < len(rows) and rows[i + 1][0] == ts:
                continue
            on = holds(rule.when, latest)
            if on and since is None:
                since = ts
            elif since is not None and not on:
                out.append((rule.name, since, ts))
                since = None
        if since is not None:
            out.append((rule.name, since, None))
    minutes = {r.name: dt.timedelta(minutes=r.minutes) for r in RULES}
    return [(r, a, a + minutes[r] if a + minutes[r] <= (b or AS_OF) else None, b) for r, a, b in out]


def test_episodes_and_backtest_equal_a_replay(spark):
    rows = samples()
    want = replay(rows)
    df = spark.createDataFrame([(*r[:3], None if r[3] is None else Decimal(r[3]), *r[4:]) for r in rows], SCHEMAS["metric_samples"])
    assert sorted(map(tuple, rule_tree_episodes(df, RULES).collect()), key=str) == sorted(want, key=str)
    assert {r for r, *_ in want} == {r.name for r in RULES} - {"never"}
    for r in rule_backtest(df, RULES).collect():
        mine = [(f, b or AS_OF) for name, _, f, b in want if name == r.rule]
        fired = [(f, b) for f, b in mine if f]
        assert (r.episodes, r.fired, r.last_fired_at) == (len(mine), len(fired), max((f for f, _ in fired), default=None))
        assert abs(r.firing_seconds - sum((b - f).total_seconds() for f, b in fired)) < 1e-6


def test_no_samples(spark):
    got = rule_backtest(spark.createDataFrame([], SCHEMAS["metric_samples"]), RULES).collect()
    assert {tuple(r) for r in got} == {(r.name, 0, 0, 0.0, None) for r in RULES}
